"""Text cleaning expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace removed from both ends of a field: space, tab, LF, CR, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\x0b"


def strip_ws(col: Column | str) -> Column:
    """Remove outer whitespace; case and inner text are kept, NULL stays NULL."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def clean_text(col: Column | str) -> Column:
    """Text field as a string without outer whitespace."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_ws(c.cast("string"))


def is_blank(col: Column | str) -> Column:
    """True when a value is NULL or empty after stripping; never NULL itself."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def file_name_of(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def normalize_header(name: str) -> str:
    """Header normalisation used to match drifting headers against aliases.

    Lower-case, each run of characters outside a-z0-9 becomes '_', outer '_' are dropped:
    'CMS Certification Number (CCN)' -> 'cms_certification_number_ccn'.
    """
    return _NON_ALNUM.sub("_", name.lower()).strip("_")
