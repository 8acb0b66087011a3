"""Packs tokenised documents into as few training sequences of fixed length as possible.

Only the histogram of piece lengths, one count per possible length, decides how to pack. A configuration
linear program over it (how often to use each way of filling a sequence) is solved by multiplicative
weights: every length has a price that falls while it is covered, and a knapsack dynamic program finds the
fillings worth most at the current prices. All lengths are covered in equal shares and, as long as
possible, by full sequences only. The solution is rounded, and best-fit packs the pieces that remain,
so they still have all lengths to choose from. No plan needs fewer sequences than the tokens fill;
where this one exceeds that by more than ``GAP``, the program is also solved with fillings that leave
room, and the shorter plan counts. Spark then deals the actual
pieces into the places of the plan, so the driver never sees more than the histogram.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcetags.llm.numbering import in_parts, number_within
from sourcetags.llm.tokens import byte_bpe

SEQUENCE = 1024
END = 2
# Share of a length's pieces that one round covers, at most. Covered lengths leave the program, so
# it ends after at most 1 / STEP rounds for each length.
STEP = 0.5
# Equal shares in which all lengths are covered by full sequences, rounds for each, and how fast prices fall.
SHARES = 10
ROUNDS = 30
RATE = 3
# Part of a sequence that may stay empty in a full one, and of all sequences that a plan may need beyond the least.
GAP = 0.002
PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: all are full but the first."""
    first = n_tokens % capacity
    starts = list(range(first, n_tokens, capacity))
    return ([(0, first)] if first else []) + [(s, capacity) for s in starts]


def knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each room up to ``capacity``, the length (by index) that the filling worth most takes next; -1: leave one free."""
    value, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right").tolist()
    for room in range(int(lengths[0]), capacity + 1):
        fits = fitting[room]
        worth = value[room - lengths[:fits]] + prices[:fits]
        best = fits - 1 - int(worth[::-1].argmax())  # of equal ones the largest: small pieces fill gaps later
        if worth[best] > value[room - 1]:
            value[room], chosen[room] = worth[best], best
        else:
            value[room] = value[room - 1]
    return chosen


def filling_of(chosen: list[int], lengths: list[int], room: int) -> Counter:
    """The multiset of lengths that :func:`knapsack` chose for ``room``."""
    filling = Counter()
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            filling[chosen[room]] += 1
            room -= lengths[chosen[room]]
    return filling


def cover_evenly(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> dict[tuple, float]:
    """How often to use which full filling (``(index, count)`` pairs), so that no length is covered more than
    once and, where full fillings allow, each to the same share."""
    used, covered = Counter(), np.zeros(len(lengths))
    enough = GAP / SHARES * (lengths @ demand) / capacity  # A round that covers less ends its share.
    for share in np.arange(1, SHARES + 1) / SHARES:
        for _ in range(ROUNDS):
            open_ = np.flatnonzero(covered < share - 1e-9)
            if not len(open_):
                break
            own, before = lengths[open_].tolist(), sum(used.values())
            chosen = knapsack(lengths[open_], lengths[open_] * np.exp(-RATE * covered[open_]), capacity).tolist()
            # The best filling around each length, the largest first, as they are the hardest to place.
            for i in reversed(range(len(own))):
                if covered[open_[i]] >= share - 1e-9:
                    continue
                filling = filling_of(chosen, own, capacity - own[i])
                filling[i] += 1
                if sum(own[k] * c for k, c in filling.items()) < (1 - GAP) * capacity:
                    continue
                which, counts = open_[list(filling)], np.array(list(filling.values()), float)
                times = max(0, (demand[which] * (share - covered[which]) / counts).min())
                used[tuple(sorted(zip(which.tolist(), filling.values(), strict=True)))] += times
                covered[which] += times * counts / demand[which]
            if sum(used.values()) - before <= enough:
                break
    return used


def cover(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> dict[tuple, float]:
    """How often to use which filling (``(index, count)`` pairs) so that every length is covered."""
    # Prices per piece, at first in proportion to the length; covered lengths get cheaper.
    used, covered = Counter(), np.zeros(len(lengths))
    while len(open_ := np.flatnonzero(covered < 1 - 1e-9)):
        chosen = knapsack(lengths[open_], np.exp(-covered[open_]) * lengths[open_], capacity)
        filling = filling_of(chosen.tolist(), lengths[open_].tolist(), capacity)
        which, counts = open_[list(filling)], np.array(list(filling.values()), float)
        times = (demand[which] * np.minimum(STEP, 1 - covered[which]) / counts).min()
        used[tuple(sorted(zip(which.tolist(), filling.values(), strict=True)))] += times
        covered[which] += times * counts / demand[which]
    return used


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """``(times, {length: count})``: fillings that together hold exactly the histogram."""
    left = {n: c for n, c in histogram.items() if c > 0}
    plan = []
    if full := left.pop(capacity, 0):
        plan.append((full, {capacity: 1}))
    if not left:
        return plan
    return plan + solve(left, capacity)


def _sequences(plan: list[tuple[int, dict[int, int]]]) -> int:
    return sum(times for times, _ in plan)


def solve(left: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """The shortest plan that comes from the linear program by rounding, with the rest packed best-fit."""
    lengths = np.array(sorted(left))
    demand = np.array([left[n] for n in lengths], float)
    used = cover_evenly(lengths, demand, capacity)
    shortest = min((rounded(left, used, capacity, up) for up in (True, False)), key=_sequences)
    if _sequences(shortest) > -(-int(lengths @ demand) // capacity) * (1 + GAP) + 1:
        shortest = min(shortest, rounded(left, cover(lengths, demand, capacity), capacity), key=_sequences)
    return shortest


def rounded(left: dict[int, int], used: dict[tuple, float], capacity: int, up: bool = False) -> list[tuple[int, dict[int, int]]]:
    """Whole numbers of the fillings in ``used``, as long as there are pieces; the rest is packed best-fit."""
    plan, lengths = [], sorted(left)
    rest = [left[n] for n in lengths]
    for filling, times in sorted(used.items(), key=lambda x: (-x[1], x[0])):
        times = min([int(np.ceil(times - 1e-6) if up else times + 1e-6), *(rest[i] // c for i, c in filling)])
        if times > 0:
            plan.append((times, {lengths[i]: c for i, c in filling}))
            for i, c in filling:
                rest[i] -= times * c
    return plan + best_fit({n: c for n, c in zip(lengths, rest, strict=True) if c}, capacity)


def fill_room(left: dict[int, int], room: int) -> Counter:
    """Pieces of ``left`` that leave the least of ``room``, no more than there are; rather few large ones."""
    # Bit k of a number is set if some of the pieces so far fill exactly k.
    sums, steps, within = 1, [], (1 << (room + 1)) - 1
    for n in sorted(left, reverse=True):
        count, size = min(left[n], room // n), 1
        while count > 0 and not sums >> room:
            size = min(size, count)
            steps.append((n, size, sums))
            sums |= (sums << (n * size)) & within
            count, size = count - size, 2 * size
    filled, filling = sums.bit_length() - 1, Counter()
    for n, size, before in reversed(steps):
        if not before >> filled & 1:
            filling[n] += size
            filled -= n * size
    return filling


def best_fit(left: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Packs what is left: the largest length opens a sequence and the pieces that leave the
    least room complete it; the same filling is used as often as the counts allow."""
    plan = []
    while left:
        largest = max(left)
        filling = Counter({largest: 1}) + fill_room(left | {largest: left[largest] - 1}, capacity - largest)
        times = min(left[n] // c for n, c in filling.items())
        plan.append((times, dict(filling)))
        for n, c in filling.items():
            left[n] -= times * c
            if not left[n]:
                del left[n]
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Each sequence is filled from 0 without gaps. ``pieces`` comes from
    :func:`~sourcetags.llm.numbering.in_parts`. An empty table stays empty.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # Places in the order in which the pieces of one length take them: those numbered from
    # `rank` on go to sequences from `sequence` on, `count` to each, the first at `offset`.
    taken, rows, sequence = Counter(), [], 0
    for times, filling in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in sorted(filling.items()):
            rows.append((length, taken[length], count, sequence, offset))
            taken[length] += times * count
            offset += length * count
        sequence += times
    table = np.array(sorted(rows) or [(0, 0, 1, 0, 0)], np.int64)
    keys = (table[:, 0] << 48) + table[:, 1]
    shared = pieces.sparkSession.sparkContext.broadcast((keys, table))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        keys, table = shared.value
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        row = table[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
        copy, within = np.divmod(rank - row[:, 1], row[:, 2])
        return pa.StructArray.from_arrays([pa.array(row[:, 3] + copy), pa.array(row[:, 4] + within * length)], ["sequence_id", "offset"])

    return number_within(pieces, "length", "_rank").withColumn("_place", place("length", "_rank")).select(
        *[c for c in pieces.columns if c not in ("part", "row")], "_place.sequence_id", "_place.offset")


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE, tokenizer_dir: str | None = None) -> DataFrame:
    """All pieces of each document (``doc_id``, ``text``): its ids and an end id, cut only if
    there are more than ``capacity``. A null or empty text is the end id alone.

    Columns: ``doc_id``, ``piece`` from 0, ``start`` (ids of the document before it), ``length``, and
    ``ids``, the piece's ids as little-endian unsigned 32-bit numbers."""
    encode = byte_bpe(docs.sparkSession, tokenizer_dir)

    @F.arrow_udf(PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            ids = np.append(encode(text.as_py()), np.uint32(END)).astype("<u4")
            out.append([
                {"piece": k, "start": start, "length": n, "ids": ids[start : start + n].tobytes()}
                for k, (start, n) in enumerate(cut(len(ids), capacity))
            ])
        return pa.array(out, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])))

    return docs.select("doc_id", F.inline(pieces("text")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens: one row per piece with its place and a checksum of its ids."""
    pieces = token_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pack(in_parts(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))))
