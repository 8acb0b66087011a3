"""A filter of fixed size over the keys of a table, to leave out most other rows before a join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcetags.session import read_once

# Words of 64 bits: 8 MB, however large the table.
FILTER_WORDS = 1 << 20


def key_filter(table: DataFrame, key: str):
    """A function for use inside tasks that is true for every key in ``table`` and for few others.

    The keys set bits in a filter of fixed size. The larger the table, the less it holds back.
    """
    rows = read_once(table.select(F.col(key).alias("k")).groupBy(F.pmod("k", F.lit(FILTER_WORDS)).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(shiftright(k, {FILTER_WORDS.bit_length() - 1}), 64) AS int))")).alias("bits"))).toArrow()
    words = np.zeros(FILTER_WORDS, np.int64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    shared = table.sparkSession.sparkContext.broadcast(words)

    def maybe(keys: np.ndarray) -> np.ndarray:
        bits = shared.value[keys % FILTER_WORDS] >> ((keys >> (FILTER_WORDS.bit_length() - 1)) % 64)
        return (bits & 1).astype(bool)

    return maybe


def maybe_in(table: DataFrame, key: str):
    """:func:`key_filter` as a UDF, to filter before a join, which settles what passes wrongly."""
    maybe = key_filter(table, key)

    @F.arrow_udf("boolean")
    def filtered(keys: pa.Array) -> pa.Array:
        return pa.array(maybe(keys.to_numpy(zero_copy_only=False)))

    return filtered
