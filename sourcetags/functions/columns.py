"""Built-in column expressions for source lists and tag labels.

They compile to JVM expressions inside whole-stage code generation; none needs a
Python UDF or a higher-order lambda.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: the Unicode separators (Zs, Zl, Zp),
# the ASCII controls TAB..CR, the information separators U+001C..U+001F and NEL.
UNICODE_SPACE = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)

# A word character as Python's re understands \w: Unicode letters, digits and '_'.
WORD_CHAR = r"[\p{L}\p{N}_]"

# Characters a label may not contain: space, '-' and '/' become '_'; '.' and ',' go.
_LABEL_FROM = " -/.,"
_LABEL_TO = "___"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def source_pieces(c: str | Column, sep: str = ";") -> Column:
    """Distinct stripped pieces of a separated list, in first-seen order.

    Stripping the whole string and then splitting on the separator together with
    the white space around it gives the same pieces as split-then-strip, without
    a per-element lambda. Pieces compare case-sensitively; an empty piece is ''.
    NULL input gives NULL.
    """
    sep_re = re.escape(sep)
    return F.array_distinct(
        F.split(strip_unicode(c), f"{UNICODE_SPACE}*{sep_re}{UNICODE_SPACE}*")
    )


def split_exact(c: str | Column, sep: str = "; ") -> Column:
    """Split on an exact separator, keeping every piece as is (no strip, no dedup)."""
    return F.split(_col(c), re.escape(sep))


def clean_label(c: str | Column) -> Column:
    """A value made safe as a column or tag name: ' ', '-', '/' -> '_', '.' and ',' dropped."""
    return F.translate(_col(c), _LABEL_FROM, _LABEL_TO)


def majority_label(c: str | Column) -> Column:
    """The tag label of a value: its clean form plus '_majority'."""
    return F.concat(clean_label(c), F.lit("_majority"))


def clean_name(value: str) -> str:
    """Python twin of :func:`clean_label`, for naming pivot columns on the driver."""
    out = value
    for ch in " -/":
        out = out.replace(ch, "_")
    for ch in ".,":
        out = out.replace(ch, "")
    return out
