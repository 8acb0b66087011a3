"""Removes long passages that stand more than once in a collection, to the byte.

A byte goes if a string of ``SPAN`` bytes that covers it also starts anywhere else.

1. Every string of that length has an anchor: the place in it whose 32 bytes have the smallest
   hash. Equal strings have equal anchors, so only texts around the same anchor are compared.
   Consecutive strings share one, which leaves few anchors for each text.
2. Anchors seen once, and whole surroundings that repeat, are settled by counts. Of the others,
   the surroundings are gathered by anchor, each distinct one once.
3. There, the surroundings are cut into blocks counted from the anchor, and a suffix array over
   the blocks (see :mod:`~sourcetags.llm.suffixes`) shows where enough of them follow each other
   in two places. Only strings around such places can repeat; their bytes are then compared
   by hash, which also settles the parts of blocks at both ends.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcetags.llm.keys import maybe_in
from sourcetags.llm.suffixes import suffix_array
from sourcetags.llm.words import byte_slices, mix, powers, running_hash, substring_hash
from sourcetags.session import saved

SPAN = 400
ANCHOR = 32
BLOCK = 32
# Whole blocks that every string of SPAN bytes holds, wherever it starts.
FULL_BLOCKS = (SPAN - BLOCK + 1) // BLOCK
# Bytes in which anchors are searched at a time; a longer text is taken in overlapping parts.
PART_BYTES = 1 << 18
# Bytes of surroundings that one task compares at a time; larger groups meet in pairs of parts.
TASK_BYTES = 8 << 20

ANCHORS = "array<struct<anchor:bigint,context:bigint,first:bigint,before:int,strings:int>>"
KEPT = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>"


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of consecutive texts: ``text``, hashes of the ``anchor`` and of its whole
    ``context`` (all bytes of the strings that have it), the ``first`` of these strings, how far
    it starts ``before`` the anchor, and the number of ``strings``, one starting at each byte."""
    names = ("text", "anchor", "context", "first", "before", "strings")
    if len(data) < SPAN:
        return {n: np.zeros(0, np.int64) for n in names}
    sums = running_hash(data)
    starts = np.arange(len(data) - ANCHOR + 1)
    grams = substring_hash(sums, starts, starts + ANCHOR)
    # The place in the low bits: of equal hashes the last one counts.
    low = np.uint64((1 << 24) - 1)
    keys = (grams & ~low) | (low - (starts.astype(np.uint64) & low))
    # Minimum of each window: of the tail of one row and the head of the next.
    width = SPAN - ANCHOR + 1
    rows = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(keys)] = keys
    rows = rows.reshape(-1, width)
    head = np.minimum.accumulate(rows, axis=1).ravel()
    tail = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    first = np.arange(len(data) - SPAN + 1)
    lowest = np.minimum(tail[first], head[first + width - 1])
    place = first + ((low - (lowest & low)).astype(np.int64) - first) % (1 << 24)
    text = np.searchsorted(offsets, first, "right") - 1
    inside = first + SPAN <= offsets[text + 1]
    first, place, text = first[inside], place[inside], text[inside]
    if not len(first):
        return {n: np.zeros(0, np.int64) for n in names}
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])))
    last = np.append(new[1:], len(first)) - 1
    before, strings = place[new] - first[new], first[last] - first[new] + 1
    context = substring_hash(sums, first[new], first[last] + SPAN)
    return {
        "text": text[new], "anchor": grams[place[new]].view(np.int64), "context": mix(context ^ (before * SPAN + strings).astype(np.uint64)).view(np.int64),
        "first": first[new] - offsets[text[new]], "before": before.astype(np.int32), "strings": strings.astype(np.int32),
    }


def anchors(texts: pa.Array) -> pa.Array:
    """The anchors of each text as an array of structs; ``first`` counts from the text's start."""
    parts = []
    for _, _, data, offsets in byte_slices(texts, PART_BYTES):
        if len(offsets) > 2 or len(data) <= PART_BYTES:
            found = find_anchors(data, offsets)
        else:
            # Each string starts in one part. The strings of an anchor may be split between two.
            some = []
            for start in range(0, len(data) - SPAN + 1, PART_BYTES):
                part = data[start : start + PART_BYTES + SPAN - 1]
                some.append(find_anchors(part, np.array([0, len(part)])))
                some[-1]["first"] += start
            found = {name: np.concatenate([s[name] for s in some]) for name in some[0]}
        ends = np.searchsorted(found.pop("text"), np.arange(len(offsets)))
        parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(v) for v in found.values()], list(found))))
    kind = pa.list_(pa.struct([("anchor", pa.int64()), ("context", pa.int64()), ("first", pa.int64()), ("before", pa.int32()), ("strings", pa.int32())]))
    return pa.concat_arrays([p.cast(kind) for p in parts]) if parts else pa.array([], kind)


def repeated_strings(contexts: list[np.ndarray], before: np.ndarray, strings: np.ndarray) -> list[np.ndarray]:
    """For each of the surroundings of one anchor, which of its strings also start in another.

    ``contexts`` are distinct; string k starts at byte k, and the anchor at byte ``before``.
    """
    # Blocks counted from the anchor, so equal strings are cut alike. A block that stands only
    # once repeats nowhere and separates what is left and right of it, like the end of a context.
    data, ends = np.concatenate(contexts), np.cumsum([len(c) for c in contexts])
    starts = ends - [len(c) for c in contexts]
    sums = running_hash(data)
    skip = before % BLOCK
    counts = (ends - starts - skip) // BLOCK
    owner = np.repeat(np.arange(len(contexts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = starts[owner] + skip[owner] + number * BLOCK
    _, symbol, times = np.unique(substring_hash(sums, at, at + BLOCK), return_inverse=True, return_counts=True)
    run = np.cumsum((times[symbol] == 1) | np.append(True, owner[1:] != owner[:-1])) if len(owner) else symbol
    kept = np.flatnonzero((times[symbol] > 1) & (np.bincount(run, times[symbol] > 1)[run] >= FULL_BLOCKS)) if len(owner) else symbol
    if not len(kept):
        return [kept] * len(contexts)
    cuts = np.flatnonzero(np.diff(run[kept])) + 1
    sequence = np.insert(symbol[kept] + len(contexts) + len(kept), cuts, np.arange(len(cuts)))
    block_of = np.insert(kept, cuts, -1)
    order = np.array(suffix_array(sequence.tolist()))
    # Neighbours in the suffix array that agree in enough blocks.
    places = np.arange(len(sequence))
    running = np.zeros(len(sequence) + 1, np.uint64)
    scale, inverse = powers(len(sequence) + 1)
    np.cumsum(mix(sequence.astype(np.uint64) + np.uint64(1)) * scale[:-1], out=running[1:])
    key = (running[np.minimum(places + FULL_BLOCKS, len(sequence))] - running[places]) * inverse[:-1]
    same = (key[order[1:]] == key[order[:-1]]) & (np.maximum(order[1:], order[:-1]) + FULL_BLOCKS <= len(sequence))
    found = np.zeros(len(sequence), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    # Strings whose first whole block is one of these.
    maybe = [np.zeros(n, bool) for n in strings]
    blocks = block_of[found]
    for b in blocks[blocks >= 0]:
        c = owner[b]
        first = at[b] - starts[c]
        maybe[c][max(0, first - BLOCK + 1) : first + 1] = True
    string = np.concatenate([np.flatnonzero(m) for m in maybe])
    which = np.repeat(np.arange(len(contexts)), [m.sum() for m in maybe])
    begin = starts[which] + string
    _, same, times = np.unique(substring_hash(sums, begin, begin + SPAN), return_inverse=True, return_counts=True)
    again = times[same] > 1
    return np.split(string[again], np.searchsorted(which[again], np.arange(1, len(contexts))))


def _compare(batches):
    """``(anchor, context, start, end)``: the range around an anchor that repeated strings cover."""
    for batch in batches:
        rows = []
        for anchor, group in zip(batch.column("anchor").to_pylist(), batch.column("contexts"), strict=True):
            context, before, strings, data = (group.values.field(n) for n in ("context", "before", "strings", "bytes"))
            before = before.to_numpy()
            found = repeated_strings([np.frombuffer(x.as_buffer(), np.uint8) for x in data], before, strings.to_numpy())
            rows += [(anchor, c, int(s[0] - b), int(s[-1] - b + SPAN)) for c, b, s in zip(context.to_pylist(), before, found, strict=True) if len(s)]
        columns = zip(*rows, strict=True) if rows else ([],) * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)], ["anchor", "context", "start", "end"])


def _surroundings(texts: pa.Array, first: pa.Array, strings: pa.Array) -> pa.Array:
    out = []
    for text, starts, counts in zip(texts, first, strings, strict=True):
        data = text.as_py().encode()
        out.append([data[s : s + n + SPAN - 1] for s, n in zip(starts.as_py(), counts.as_py(), strict=True)])
    return pa.array(out, pa.list_(pa.binary()))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``(text_key, spans)`` of every text with repeated strings: ranges of bytes that they cover.

    ``texts`` has ``text_key``, a hash of ``text``, and a row for each time that a text occurs.
    Ranges may overlap.
    """
    signed = texts.filter(F.octet_length("text") >= SPAN).select("text_key", F.arrow_udf(anchors, ANCHORS)("text").alias("anchors"))
    rows = saved(
        signed.groupBy("text_key").agg(F.count("*").alias("copies"), F.first("anchors").alias("anchors"))
        .select("text_key", "copies", F.inline("anchors"))
    )
    contexts = rows.groupBy("anchor", "context").agg(F.sum("copies").alias("n"), F.min(F.struct("text_key", "first", "before", "strings")).alias("one"))
    open_ = contexts.groupBy("anchor").agg(F.count("*").alias("contexts"), F.min("n").alias("least"), F.max("n").alias("most"), F.sum(F.col("one.strings") + SPAN).alias("bytes"))
    contexts = saved(
        contexts.join(open_.filter("contexts > 1 or most > 1"), "anchor")
        .withColumn("open", (F.col("contexts") > 1) & (F.col("least") == 1)).select("anchor", "context", "n", "one", "open", "bytes")
    )
    whole = contexts.filter("n > 1").select("anchor", "context", (-F.col("one.before")).alias("start"), (F.col("one.strings") - 1 + SPAN - F.col("one.before")).alias("end"))

    wanted = saved(
        contexts.filter("open").select("one.*", "anchor", "context", F.ceil(F.col("bytes") / TASK_BYTES).cast("int").alias("parts"))
        .groupBy("text_key").agg(F.collect_list(F.struct("anchor", "context", "first", "before", "strings", "parts")).alias("c"))
    )
    surroundings = (
        texts.filter(maybe_in(wanted, "text_key")("text_key")).join(wanted, "text_key").select("c", F.arrow_udf(_surroundings, "array<binary>")("text", "c.first", "c.strings").alias("bytes"))
        .select(F.inline(F.arrays_zip("c", "bytes"))).select("c.*", "bytes").dropDuplicates(["anchor", "context"])
    )
    part = F.pmod("context", "parts").cast("int")
    compared = (
        surroundings.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("anchor", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
        .agg(F.collect_list(F.struct("context", "before", "strings", "bytes")).alias("contexts"))
        .select("anchor", "contexts").mapInArrow(_compare, "anchor bigint, context bigint, start int, end int")
    )
    covered = whole.unionByName(compared).groupBy("anchor", "context").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    place = F.col("first") + F.col("before")
    return rows.join(covered, ["anchor", "context"]).groupBy("text_key").agg(
        F.collect_list(F.struct((place + F.col("start")).alias("start"), (place + F.col("end")).alias("end"))).alias("spans"))


def join_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one, in order."""
    joined: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    return [tuple(s) for s in joined]


def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text (null: empty) without the given ranges of bytes."""
    out = []
    for text, ranges in zip(texts, spans, strict=True):
        data, removed = (text.as_py() or "").encode(), join_spans(ranges.as_py() or [])
        edges = [0, *(x for r in removed for x in r), len(data)]
        out.append({"n_bytes": len(data), "n_removed": sum(b - a for a, b in removed), "n_spans": len(removed), "kept": b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Replaces ``text`` of ``docs`` by ``kept``, its bytes without any repeated string, and adds
    ``n_bytes``, ``n_removed`` and ``n_spans``, the number of ranges removed.

    Strings are judged on the texts as given, and every place where one stands loses it. A null
    text is an empty one. Removal may leave part of a character, so ``kept`` is binary.
    """
    texts = docs.withColumn("text_key", F.xxhash64("text"))
    others = [c for c in docs.columns if c != "text"]
    found = saved(repeated_spans(texts.select("text_key", "text")))
    # Texts that surely have no spans aren't shuffled.
    maybe = maybe_in(found, "text_key")("text_key")
    spanned = texts.filter(maybe).join(found, "text_key", "left")
    return spanned.unionByName(texts.filter(~maybe).withColumn("spans", F.lit(None).cast(found.schema["spans"].dataType))).select(*others, F.arrow_udf(without_spans, KEPT)("text", "spans").alias("r")).select(*others, "r.*")


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of all documents that repeated strings of 400 bytes cover, and a hash of the rest."""
    docs = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
