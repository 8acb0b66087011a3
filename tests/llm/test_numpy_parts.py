"""The parts that run inside tasks, against plain Python."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sourcetags.llm import packing, quality, repeats, sharding, shingle_join
from sourcetags.llm.suffixes import suffix_array
from sourcetags.llm.words import byte_slices, shingle_sets, split_words
from tests.llm.rows import odd_texts, words


def test_words_are_those_of_a_regular_expression():
    texts = [t for _, t, *_ in odd_texts()] + ["a", "b c", "", "d"]
    seen = []
    for _, _, data, offsets in byte_slices(pa.array(texts), 1000):
        found = split_words(data, offsets)
        for a, b in zip(found.first[:-1], found.first[1:], strict=True):
            seen.append([data[s:e].tobytes() for s, e in zip(found.starts[a:b], found.ends[a:b], strict=True)])
    assert seen == [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for t in texts]


def test_shingles_do_not_depend_on_place_or_case():
    data, offsets = np.frombuffer(b"A b  c d" b"x a B c" b"a b" b"", np.uint8), np.array([0, 8, 15, 18, 18])
    first, second, short, none = shingle_sets(split_words(data, offsets), 3)
    assert len(first) == len(second) == 2 and len(np.intersect1d(first, second)) == 1
    assert len(short) == 1 and not len(none)


def test_suffix_array_is_sorted():
    chosen = random.Random(1)
    for _ in range(1500):
        sequence = [chosen.randint(0, chosen.randint(0, 4)) for _ in range(chosen.randint(0, 20))]
        assert suffix_array(sequence) == sorted(range(len(sequence)), key=lambda i: sequence[i:])


def test_schedule_gives_the_largest_to_the_least_loaded():
    placed = sharding.schedule({"a": 9, "b": 5, "c": 4, "d": 3}, 2)
    assert placed == {"a": 0, "b": 1, "c": 1, "d": 0} or sorted(placed.values()).count(0) in (1, 2)
    assert placed["a"] != placed["b"] == placed["c"]


def test_plans_hold_exactly_the_histogram():
    chosen = random.Random(4)
    for histogram in ({}, {100: 3}, {100: 1}, {7: 1, 60: 5, 41: 900}, {n: chosen.randint(1, 50) for n in range(1, 101)}):
        plan = packing.plan_sequences(histogram, 100)
        held = {}
        for times, filling in plan:
            assert times > 0 and sum(n * c for n, c in filling.items()) <= 100
            for n, c in filling.items():
                held[n] = held.get(n, 0) + times * c
        assert held == histogram
        least = -(-sum(n * c for n, c in histogram.items()) // 100)
        assert sum(t for t, _ in plan) <= max(least * 1.25, least + 2)


@pytest.mark.parametrize("histogram", [
    dict.fromkeys(range(100, 300), 1), dict.fromkeys(range(1, 1024), 3), {n: 1 + 20_000 // n for n in range(1, 1025)}, dict.fromkeys(range(150, 400, 7), 5000),
])
def test_long_sequences_are_nearly_full(histogram):
    plan = packing.plan_sequences(histogram, 1024)
    held = Counter()
    for times, filling in plan:
        assert times > 0 and sum(n * c for n, c in filling.items()) <= 1024
        held.update({n: times * c for n, c in filling.items()})
    assert held == histogram
    least = -(-sum(n * c for n, c in histogram.items()) // 1024)
    assert sum(t for t, _ in plan) <= least * 1.01 + 1


def test_the_program_fills_sequences_where_best_fit_alone_would_do():
    histogram = {n: 1 + 3000 // n for n in range(5, 256)}
    lengths, demand = np.array(sorted(histogram)), np.array([histogram[n] for n in sorted(histogram)], float)
    used = packing.cover_evenly(lengths, demand, 256)
    held = np.zeros(len(lengths))
    for filling, times in used.items():
        assert 256 * (1 - packing.GAP) <= sum(int(lengths[i]) * c for i, c in filling) <= 256
        for i, c in filling:
            held[i] += times * c
    assert (held <= demand + 1e-6).all() and lengths @ held > 0.9 * (lengths @ demand)
    # Most sequences of the plan are fillings of the program, and there are about as few as the tokens fill.
    plan = packing.plan_sequences(histogram, 256)
    known = {tuple(sorted((int(lengths[i]), c) for i, c in filling)) for filling in used}
    total = sum(t for t, _ in plan)
    assert sum(t for t, filling in plan if tuple(sorted(filling.items())) in known) > 0.8 * total
    assert total <= -(-int(lengths @ demand) // 256) * (1 + packing.GAP) + 1


def test_line_marginals_equal_those_over_all_labellings():
    rng = np.random.default_rng(3)
    scores, follow, text = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([0, 0, 0, 0, 2, 2, 5])
    good, _ = quality.forward_backward(scores, follow, text)
    for t in np.unique(text):
        own = scores[text == t]
        weight = {}
        for k in range(2 ** len(own)):
            labels = [(k >> i) & 1 for i in range(len(own))]
            weight[tuple(labels)] = np.exp(sum(s * x for s, x in zip(own, labels, strict=True)) + sum(follow[a, b] for a, b in zip(labels, labels[1:])))
        total = sum(weight.values())
        want = [sum(w for x, w in weight.items() if x[i]) / total for i in range(len(own))]
        assert np.allclose(good[text == t], want)


def test_a_query_alone_reaches_the_threshold_exactly():
    # Nine of ten and 19 of 20 shared shingles around a similarity of 0.9.
    a = np.arange(19, dtype=np.uint64)
    assert shingle_join.connect([a, np.arange(1, 20, dtype=np.uint64)], 90) == [(0, 1)]
    assert shingle_join.connect([a[:9], np.arange(1, 10, dtype=np.uint64)], 90) == []
    assert words(1, 3) == words(1, 3)


def test_anchors_of_a_long_text_take_little_memory():
    text = pa.array([words(40, 3_000_000)])
    repeats.anchors(pa.array(["x" * 1000]))  # fills the tables of powers
    tracemalloc.start()
    found = repeats.anchors(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    first, strings = (found.flatten().field(n).to_numpy() for n in ("first", "strings"))
    size = len(text[0].as_py().encode())
    assert size > 15_000_000 and peak < 150 << 20
    assert (first[1:] == first[:-1] + strings[:-1]).all() and first[-1] + strings[-1] == size - 399


def test_anchors_do_not_depend_on_how_texts_are_cut(monkeypatch):
    texts = pa.array([words(41, 900), None, "short", words(42, 70), words(43, 300)])

    def of_each_string():
        return [sorted((a["first"] + k, a["anchor"], a["before"] - k) for a in found for k in range(a["strings"])) for found in repeats.anchors(texts).to_pylist()]

    whole = of_each_string()
    monkeypatch.setattr(repeats, "PART_BYTES", 1000)
    assert of_each_string() == whole and len(whole[0]) > 4000
