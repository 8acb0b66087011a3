"""Finds passages of benchmark questions and answers inside documents.

All windows of consecutive benchmark words form one Aho-Corasick automaton. Each document is
normalised (A-Z in lower case, words separated by one space) and scanned once; a hit is given
back as a range of characters of the original text.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
# Benchmark text that goes into one automaton. A larger benchmark is split into several.
AUTOMATON_BYTES = 32 << 20

# Words are runs of letters, digits and everything outside ASCII.
_WORD_BYTES = [b for b in range(256) if b >= 0x80 or chr(b).isalnum()]
_NORMAL = bytes(ord(chr(b).lower()) if b < 0x80 else b for b in range(256)).translate(
    bytes(b if b in _WORD_BYTES else 0x20 for b in range(256))
)
HITS = "struct<n_words:bigint, hit_words:array<int>, spans:array<struct<start:int,end:int>>, items:array<string>>"

# The automata that this Python worker has built, by the key of their broadcast.
_automata: dict = {}


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, A-Z in lower case; null has none."""
    return (text or "").encode().translate(_NORMAL).split()


def build_automaton(items: list[tuple[str, str | None]], window: int):
    """Automaton over all windows of the items; a hit yields the window's words and its items."""
    import ahocorasick

    windows: dict[tuple[bytes, ...], set[str]] = {}
    for item_id, text in items:
        words = normal_words(text)
        for k in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[k : k + window]), set()).add(item_id)
    automaton = ahocorasick.Automaton()
    for words, ids in windows.items():
        automaton.add_word(f" {b' '.join(words).decode('latin-1')} ", (len(words), tuple(sorted(ids))))
    if windows:
        automaton.make_automaton()
    return automaton if windows else None


def scan(automaton, text: str | None) -> dict:
    """Words of one text that lie in an occurring window, their character ranges and the items."""
    words = normal_words(text)
    found = {"n_words": len(words), "hit_words": [], "spans": [], "items": []}
    if automaton is None or not words:
        return found
    hits = list(automaton.iter(f" {b' '.join(words).decode('latin-1')} "))
    if not hits:
        return found
    ends = np.cumsum([len(w) + 1 for w in words])  # place of the space after each word
    last = np.searchsorted(ends, [end for end, _ in hits])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last + 1, -1)
    np.add.at(change, last + 1 - np.array([n for _, (n, _) in hits]), 1)
    hit = np.cumsum(change[:-1]) > 0
    # Normalising keeps each byte's place, so the words' places in it are those in the text.
    raw = np.frombuffer(text.encode(), np.uint8)
    inside = np.concatenate([[False], np.isin(raw, _WORD_BYTES), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    runs = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    starts, stops = edges[::2][runs[::2]], edges[1::2][runs[1::2] - 1]
    return found | {
        "hit_words": np.flatnonzero(hit).tolist(),
        "spans": [{"start": int(a), "end": int(b)} for a, b in zip(characters[starts], characters[stops], strict=True)],
        "items": sorted({i for _, (_, ids) in hits for i in ids}),
    }


def benchmark_hits(text: Column, benchmark: DataFrame, window: int = WINDOW) -> Column:
    """What of ``text`` also stands in ``benchmark`` (``item_id``, ``text``), as one struct:
    ``n_words``, ``hit_words`` (numbers of the words inside an occurring window), ``spans``
    (their character ranges in the original text) and ``items``.

    A window is ``window`` consecutive words of an item, or the whole item if it has fewer.
    Texts and items that are null or without words hit nothing. The benchmark is broadcast
    in blocks of at most ``AUTOMATON_BYTES`` of text, an automaton for each.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("item_id is not null and text is not null")
    n_blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // AUTOMATON_BYTES
    blocks = [_scanner(spark, items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == b), window)(text) for b in range(n_blocks)]
    if n_blocks == 1:
        return blocks[0]

    def merged(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.array(*[b[name] for b in blocks]))))

    return F.struct(blocks[0]["n_words"].alias("n_words"), merged("hit_words").alias("hit_words"), merged("spans").alias("spans"), merged("items").alias("items"))


def _scanner(spark: SparkSession, items: DataFrame, window: int):
    shared = spark.sparkContext.broadcast([tuple(r) for r in items.collect()])
    key = uuid.uuid4().hex

    @F.arrow_udf(HITS)
    def hits(texts: pa.Array) -> pa.Array:
        if key not in _automata:
            _automata[key] = build_automaton(shared.value, window)
        return pa.array([scan(_automata[key], t.as_py()) for t in texts], pa.struct([
            ("n_words", pa.int64()), ("hit_words", pa.list_(pa.int32())),
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))]))

    return hits


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that share no window of words with ``benchmark``."""
    return docs.filter(F.size(benchmark_hits(F.col("text"), benchmark, window)["hit_words"]) == 0)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, in windows of ten words.

    One row per document: words, words inside an occurring window, number of items that
    occur, SHA-256 of their sorted ids joined by commas, and whether anything was hit.
    """
    hits = benchmark_hits(F.col("text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", hits.alias("h")).select(
        "doc_id",
        F.col("h.n_words").alias("n_words"),
        F.size("h.hit_words").cast("long").alias("n_hit"),
        F.size("h.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("h.items", ","), 256).alias("items_sha256"),
        (F.size("h.hit_words") > 0).alias("contaminated"),
    )
