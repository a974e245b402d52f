"""Finding secrets in texts by known forms and by a battery of randomness tests.

Known forms are assignments to names such as ``password``, access keys and long hexadecimal
strings. Beyond them, every unbroken string of 20 or more key characters is a candidate. Its
alphabet (digits, hexadecimal, letters of one case, letters and digits, base 64) is inferred, and
three tests ask whether it looks drawn at random from that alphabet: chi-squared uniformity of its
characters, the runs test around the middle of the alphabet, and serial correlation. A candidate
that fails none of them gets the probability that ordinary writing of the same length would look as
uniform. Short strings give weak evidence, so they get large probabilities. Over all candidates of
the corpus the Benjamini-Hochberg rule then holds the expected share of false finds at a set rate.

Odd input: NULL text counts as empty; rows are independent, so repeated and NULL ids are kept; an
empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.tables import documents, id_and_text, stored

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

# An alphabet and its unevenness in ordinary writing: its size times the sum of squared character
# shares, less one. Letters follow their frequencies in prose; digits those in dates and counts.
ALPHABETS = (
    (digits, 0.6),
    (digits + "abcdef", 0.9),
    (digits + "ABCDEF", 0.9),
    (ascii_lowercase, 0.73),
    (ascii_uppercase, 0.73),
    (digits + ascii_lowercase, 1.3),
    (digits + ascii_uppercase, 1.3),
    (digits + ascii_uppercase + ascii_lowercase, 2.0),
    (digits + ascii_uppercase + ascii_lowercase + "+/_=-", 2.1),
)
FALSE_RATE = 0.01
REJECT = 0.01
# Probabilities are counted on this many steps for each factor of ten, each rounded upwards.
STEPS = 20
SMALLEST = 1e-12

_SPANS = "array<struct<start:int,kind:int,end:int>>"
_FOUND = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
_TESTED = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("step", pa.int32())])


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of the known forms in code points, by start and then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def outside(matches: Iterable[re.Match], spans: list[tuple[int, int, int]]) -> list[re.Match]:
    """The matches that meet no span; both come in order, so each is looked at once."""
    out, at, reach = [], 0, 0
    for m in matches:
        while at < len(spans) and spans[at][0] < m.end():
            reach = max(reach, spans[at][2])
            at += 1
        if reach <= m.start():
            out.append(m)
    return out


def _above(z: float) -> float:
    """The probability that a standard normal value exceeds ``z``."""
    return math.erfc(z / math.sqrt(2)) / 2


def randomness(string: str) -> dict[str, float]:
    """P-values of the battery: how often a random string of the inferred alphabet looks less random."""
    letters = set(string)
    alphabet, uneven = next(((a, u) for a, u in ALPHABETS if letters <= set(a)), ALPHABETS[-1])
    n, size = len(string), len(alphabet)
    at = [alphabet.index(c) for c in string]
    chi = sum(at.count(i) ** 2 for i in set(at)) * size / n - n
    # The cube root of a chi-squared value is nearly normal.
    df = size - 1
    uniform = _above(((chi / df) ** (1 / 3) - 1 + 2 / (9 * df)) / math.sqrt(2 / (9 * df))) if chi > 0 else 1.0
    high = [2 * i >= size for i in at]
    up = sum(high)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    mean = 1 + 2 * up * (n - up) / n
    spread = (mean - 1) * (mean - 2) / (n - 1)
    run = 2 * _above(abs(runs - mean) / math.sqrt(spread)) if spread > 0 else 0.0
    middle = sum(at) / n
    square = sum((i - middle) ** 2 for i in at)
    serial = sum((a - middle) * (b - middle) for a, b in zip(at, at[1:], strict=False)) / square if square else 1.0
    # Under ordinary writing the statistic is a noncentral chi-squared value, nearly normal.
    extra = n * uneven
    written = _above((df + extra - chi) / math.sqrt(2 * (df + 2 * extra)))
    return {"uniform": uniform, "runs": run, "serial": 2 * _above(abs(serial) * math.sqrt(n)), "written": written}


def step_of(string: str) -> int | None:
    """The step of the probability that ordinary writing looks as random; None if a test rejects."""
    p = randomness(string)
    if min(p["uniform"], p["runs"], p["serial"]) < REJECT:
        return None
    return math.ceil(STEPS * math.log10(max(p["written"], SMALLEST)))


def scan(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``known`` spans, ``tested`` candidates outside them, and how many ``ordinary`` ones failed."""

    def run(batches):
        for batch in batches:
            known, tested, ordinary = [], [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                spans = known_forms(text)
                steps = [(m.start(), m.end(), step_of(m[0])) for m in outside(CANDIDATE.finditer(text), spans)]
                known.append(spans)
                tested.append([x for x in steps if x[2] is not None])
                ordinary.append(len(steps) - len(tested[-1]))
            rows = lambda found, kind: pa.array([[dict(zip(kind.names, x, strict=True)) for x in r] for r in found], pa.list_(kind))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), rows(known, _FOUND), rows(tested, _TESTED), pa.array(ordinary, pa.int64())],
                names=["doc_id", "known", "tested", "ordinary"],
            )

    return id_and_text(docs).mapInArrow(run, f"doc_id long, known {_SPANS}, tested array<struct<start:int,end:int,step:int>>, ordinary long")


def discovery_step(scanned: DataFrame, rate: float = FALSE_RATE) -> int:
    """The largest step at which the expected share of false finds stays within ``rate``.

    Only the number of candidates on each step reaches the driver: a few hundred at most.
    """
    counts = scanned.select(F.explode("tested.step").alias("step")).groupBy("step").count().collect()
    total = sum(r["count"] for r in counts) + (scanned.agg(F.sum("ordinary")).first()[0] or 0)
    best, found = -(1 << 30), 0
    for step, n in sorted(map(tuple, counts)):
        found += n
        if 10 ** (step / STEPS) * total <= rate * found:
            best = step
    return best


def find_secrets(docs: DataFrame, rate: float = FALSE_RATE) -> DataFrame:
    """Per row: ``doc_id`` and ``spans``, an array of (start, kind, end) in order; kinds count from 0 as in KINDS."""
    scanned = stored(scan(docs), "secret_candidates")
    limit = discovery_step(scanned, rate)
    random = F.transform(
        F.filter("tested", lambda x: x["step"] <= limit),
        lambda x: F.struct(x["start"], F.lit(KINDS.index("random")).alias("kind"), x["end"]),
    )
    return scanned.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, their digest, and all spans."""
    found = find_secrets(documents(spark, folder))
    known = F.filter("spans", lambda x: x["kind"] < KINDS.index("random"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(spans_text(known), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans")
    )
