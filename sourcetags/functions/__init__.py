"""Column expressions shared by the operators; all are Spark built-ins."""

from sourcetags.functions.columns import (
    UNICODE_SPACE,
    WORD_CHAR,
    clean_label,
    majority_label,
    source_pieces,
    split_exact,
    strip_unicode,
)

__all__ = [
    "UNICODE_SPACE",
    "WORD_CHAR",
    "clean_label",
    "majority_label",
    "source_pieces",
    "split_exact",
    "strip_unicode",
]
