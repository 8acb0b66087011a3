"""Finds which sets of shingles are alike, without comparing all with all.

MinHash signatures are cut into bands; sets that agree in a band meet in a group, and a
function given by the caller searches each group exactly. There are as many bands as it takes
for a pair at the threshold to miss every group with a small given probability.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcetags.llm.components import components
from sourcetags.llm.keys import maybe_in
from sourcetags.llm.words import byte_slices, mix, run_hashes, shingle_sets, split_words
from sourcetags.session import saved

MISS = 1e-7
# Shingles that one task searches at a time, in bytes. Larger groups are split into blocks,
# and every two blocks of a group meet.
BLOCK_BYTES = 16 << 20
FIRST_BANDS = 2
MOST_BANDS = 64
# Parts in which later bands are searched, one after the other, so that the sets of all their groups
# are never on disk together.
LATER_PARTS = 3

SIGNATURE = "struct<n_shingles:bigint,set_id:bigint,bands:array<bigint>>"


def n_bands(percent: int, rows: int, miss: float) -> int:
    """Bands of ``rows`` minima needed for a Jaccard similarity of ``percent`` hundredths."""
    return math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** rows))


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """Band hashes of non-empty sets, one line each. The low bits hold the band's number."""
    rng = np.random.default_rng(99)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    flat = np.concatenate(sets)
    keys = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band + 1, np.uint64)
        for _ in range(rows):
            factor, plus = rng.integers(1, 1 << 63, 2, dtype=np.uint64)
            hashed = (flat ^ plus) * (factor | np.uint64(1))
            key = mix(key ^ np.minimum.reduceat(hashed ^ (hashed >> np.uint64(32)), starts))
        keys[:, band] = (key & ~np.uint64(MOST_BANDS - 1)) | np.uint64(band)
    return keys


def signatures(size: int, percent: int, rows: int, miss: float, same_start: bool = False):
    """A UDF from texts to their number of distinct shingles of ``size`` words, a hash of that
    set (texts with equal sets share it; null where there are no words) and the band keys.

    Sets too small to resemble an unequal set have no band keys. With ``same_start``, only texts that
    begin with the same shingle share any."""
    bands, least = n_bands(percent, rows, miss), percent / (100 - percent)

    @F.arrow_udf(SIGNATURE)
    def signed(texts: pa.Array) -> pa.Array:
        n, ids, keys = [], [], []
        for _, _, data, offsets in byte_slices(texts):
            words = split_words(data, offsets)
            sets = shingle_sets(words, size)
            n += [len(s) for s in sets]
            ids += [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) if len(s) else None for s in sets]
            large = [s for s in sets if len(s) >= least]
            found = band_keys(large, bands, rows) if large else np.zeros((0, bands), np.uint64)
            if same_start and large:
                starts = run_hashes(words, size)[words.first[:-1][[len(s) >= least for s in sets]]]
                found ^= (starts & ~np.uint64(MOST_BANDS - 1))[:, None]  # the low bits stay the band's number
            found = iter(found.view(np.int64))
            keys += [next(found) if len(s) >= least else None for s in sets]
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(ids, pa.int64()), pa.array(keys, pa.list_(pa.int64()))], ["n_shingles", "set_id", "bands"])

    return signed


def sets_of(size: int):
    """A UDF from texts to their sorted distinct shingles, as 64-bit integers in one binary."""

    @F.arrow_udf("binary")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for _, _, data, offsets in byte_slices(texts) for s in shingle_sets(split_words(data, offsets), size)], pa.binary())

    return shingles


def each_group(search: Callable[[list[np.ndarray]], list[tuple[int, int]]]):
    """``search``, which takes the sets of one group, as a function of many groups for :func:`links_between`."""

    def searched(sets: list[np.ndarray], ends: np.ndarray) -> list[tuple[int, int]]:
        return [(a + i, a + j) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True) for i, j in search(sets[a:b])]

    return searched


def links_between(signed: DataFrame, texts: DataFrame, size: int, search: Callable[[list[np.ndarray], np.ndarray], list[tuple[int, int]]]) -> DataFrame:
    """``(a, b)``: links between sets, enough to connect those that hang together by what ``search`` finds.

    ``signed`` has ``text_key``, ``n_shingles``, ``set_id`` and ``bands``, saved; ``texts`` has
    ``text_key`` and ``text``. ``search`` gets the sets of consecutive groups and where each group begins, with the
    end of the last, and returns enough linked pairs of positions to connect whatever is connected in a group.
    Sets without links may be left out.
    """
    nodes = signed.filter("set_id is not null").groupBy("set_id").agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    # Both uses of the members below read the same columns and rows (a join would leave out null
    # bands by itself), so they share this one shuffle.
    members = nodes.select("set_id", F.explode("bands").alias("band")).filter("band is not null").repartition("band")
    # Groups of the same sets are searched once.
    number = F.pmod("band", F.lit(MOST_BANDS))
    groups = (
        members.groupBy("band").agg(F.count("*").alias("sets"), F.bit_xor(F.xxhash64("set_id")).alias("which"))
        .filter("sets > 1").groupBy("sets", "which").agg(F.min_by("band", number).alias("band")).select("band")
    )
    members = saved(members.join(groups, "band").select("set_id", "band"))
    wanted = saved(members.select("set_id").distinct().join(nodes.select("set_id", "text_key", "n"), "set_id"))
    contents = saved(
        texts.filter(maybe_in(wanted, "text_key")("text_key")).join(wanted, "text_key").groupBy("set_id").agg(F.first("text").alias("text"))
        .select("set_id", sets_of(size)("text").alias("shingles"))
    )
    blocks = members.join(wanted, "set_id").groupBy("band").agg(F.ceil(F.sum("n") * 8 / BLOCK_BYTES).cast("int").alias("blocks"))
    members = members.join(blocks, "band")

    def searched(batches):
        for batch in batches:
            groups = batch.column("sets")
            members = groups.flatten()
            ends = np.concatenate([[0], np.cumsum(groups.value_lengths().to_numpy())])
            found = search([np.frombuffer(x.as_buffer(), np.uint64) for x in members.field("shingles")], ends)
            pairs = members.field("set_id").to_numpy()[np.array(found, np.int64).reshape(-1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def links(members: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
        return (
            members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("set_id", "band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
            .join(contents, "set_id").groupBy("band", "i", "j").agg(F.collect_list(F.struct("set_id", "shingles")).alias("sets"))
            .select("sets").mapInArrow(searched, "a bigint, b bigint")
        )

    # Most similar sets already meet in the first bands. A later group is searched only if it
    # has sets that hang together with different ones so far.
    first = [saved(links(members.filter(number == k))) for k in range(FIRST_BANDS)]
    found = components(reduce(DataFrame.unionByName, first))
    later = members.filter(number >= FIRST_BANDS)
    known = F.coalesce("component", "set_id")
    open_ = (
        later.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").groupBy("band")
        .agg(F.min(known).alias("least"), F.max(known).alias("most")).filter("least != most").select("band")
    )
    later = saved(later.join(open_, "band"))
    parts = [saved(links(later.filter(F.pmod(number, F.lit(LATER_PARTS)) == k))) for k in range(LATER_PARTS)]
    return reduce(DataFrame.unionByName, parts, found.select(F.col("node").alias("a"), F.col("component").alias("b")))


def classes(
    docs: DataFrame, size: int, percent: int, search, key: str = "doc_id", rows: int = 4, miss: float = MISS, same_start: bool = False
) -> DataFrame:
    """Adds ``n_shingles`` and ``component_id``, the smallest ``key`` that a row of ``docs``
    (``key``, ``text`` and others) reaches by links, itself included.

    ``miss`` bounds the probability that two sets at the threshold never meet, with ``rows``
    minima in a band; ``same_start`` only compares texts that begin alike. Rows without words are linked with nothing. The text is replaced by its hash, ``text_key``.
    """
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    others = [c for c in docs.columns if c != "text"]
    signed = saved(docs.select(*others, F.xxhash64("text").alias("text_key"), signatures(size, percent, rows, miss, same_start)("text").alias("s")).select(*others, "text_key", "s.*"))
    found = components(links_between(signed, texts, size, each_group(search)))
    smallest = signed.filter("set_id is not null").groupBy("set_id").agg(F.min(key).alias("doc"))
    labelled = saved(
        smallest.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", "doc", F.coalesce("component", "set_id").alias("component"))
    )
    roots = labelled.groupBy("component").agg(F.min("doc").alias("component_id"))
    ids = labelled.join(roots, "component").select("set_id", "component_id")
    columns = [*others, "text_key", "n_shingles", "component_id"]
    return signed.join(ids, "set_id").select(*columns).unionByName(
        signed.filter("set_id is null").withColumn("component_id", F.col(key)).select(*columns))
