"""URL filtering by written rules and, where none fits, by the reputation of the host.

Pages that a rule allows or blocks are labelled outcomes. Each host's share of blocked pages is
shrunk towards its registered domain's, that towards its suffix's, and that towards the overall
share, each through a beta prior whose strength is estimated from how much the groups differ
(beta-binomial moments). A page without a rule is blocked when the lower bound of its host's
posterior share lies above the limit, so hosts with little or mixed evidence stay allowed.

Everything is built from DataFrame functions. Pages are reduced to one row per host before any
further step.

Odd input: a NULL url, or one without ``://``, has an empty host and path, fits no rule and gets the
overall reputation; repeated and NULL page ids are judged row by row; an empty table gives an
empty result.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.tables import pages, stored

# Host and path prefix, with the verdict for the pages they fit. The longest rule that fits wins.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
BLOCK_ABOVE = 0.5
# Standard deviations between the posterior mean and the bound that is compared with the limit.
BOUND = 1.64

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to the path, query or fragment, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL. A rule fits its host and every subdomain of it."""

    def fits(rule: str) -> Column:
        name, slash, prefix = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + prefix)

    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=len, reverse=True)), F.lit(None).cast("string"))


def _shrink(groups: DataFrame, parents: DataFrame, key: str, parent: str) -> DataFrame:
    """Posterior ``alpha`` and ``beta`` of every group's blocked share, given its parent's posterior mean.

    The prior's strength is one number for the level: the extra spread of the groups' shares beyond
    binomial noise gives the correlation within groups, and that the strength. A prior always weighs as
    much as two pages, so one outcome alone settles nothing.
    """
    joined = groups.join(parents.select(parent, (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("prior")), parent)
    noise = F.col("n") * F.col("prior") * (1 - F.col("prior"))
    rho = joined.agg(F.try_divide(F.sum(F.pow(F.col("blocked") - F.col("n") * F.col("prior"), 2) - noise), F.sum(noise * (F.col("n") - 1)))).first()[0]
    strength = 1 / min(max(1 / 3 if rho is None else rho, 0.01), 1 / 3) - 1
    return joined.select(
        *groups.columns,
        (F.col("prior") * strength + F.col("blocked")).alias("alpha"),
        ((1 - F.col("prior")) * strength + F.col("n") - F.col("blocked")).alias("beta"),
    )


def host_reputation(judged: DataFrame) -> DataFrame:
    """Per ``host``: pages with a label, blocked ones, and the posterior ``alpha`` and ``beta``.

    ``judged`` has ``host`` and ``label`` (allow, block or NULL). The registered domain is the last
    two parts of the host, the suffix the last one.
    """
    counts = judged.groupBy("host").agg(
        F.count("label").alias("n"), F.count_if(F.col("label") == "block").alias("blocked")
    ).withColumns({
        "domain": F.substring_index("host", ".", -2),
        "suffix": F.substring_index("host", ".", -1),
        "everything": F.lit(1),
    })
    hosts = stored(counts, "host_outcomes")
    sums = lambda *keys: hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
    top = sums("everything").select("everything", (F.col("blocked") + 1).alias("alpha"), (F.col("n") - F.col("blocked") + 1).alias("beta"))
    suffixes = _shrink(sums("suffix", "everything"), top, "suffix", "everything")
    domains = _shrink(sums("domain", "suffix"), suffixes, "domain", "suffix")
    return _shrink(hosts.drop("suffix", "everything"), domains, "host", "domain").drop("domain")


def judge_urls(
    web: DataFrame, rules: dict[str, str] = RULES, block_above: float = BLOCK_ABOVE, bound: float = BOUND
) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``blocked_at_least``."""
    parts = web.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = reduce(lambda so_far, x: so_far.when(F.col("rule") == x[0], x[1]), rules.items(), F.when(F.lit(False), ""))
    judged = ruled.withColumn("label", by_rule)
    total = F.col("alpha") + F.col("beta")
    deviation = F.sqrt(F.col("alpha") * F.col("beta") / (total * total * (total + 1)))
    known = host_reputation(judged).select(
        "host", F.greatest(F.col("alpha") / total - bound * deviation, F.lit(0.0)).alias("blocked_at_least")
    )
    by_host = F.when(F.col("blocked_at_least") > block_above, "block").otherwise("allow")
    return judged.join(known, "host").select(
        "page_id", "host", "path", "rule", F.coalesce("label", by_host).alias("verdict"), "blocked_at_least"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages to keep, judged by their addresses alone."""
    return judge_urls(pages(spark, folder))
