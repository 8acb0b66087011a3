"""Whole operators on small made-up rows, against brute force, exact round trips or known answers."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sourcetags.llm import (
    decontamination, hard_negatives, language_model, mixing, neighbours, packing, privacy, quality, repeats, sharding, shingle_join,
)
from sourcetags.llm.components import components
from sourcetags.llm.numbering import in_parts, number_within
from tests.llm.rows import frame, odd_texts, words


def by_id(rows):
    return {r["doc_id"]: r for r in rows}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + k) for k in range(1, 60)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + k: 100 for k in range(60)}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).isEmpty()


def test_numbers_are_gapless_in_every_group(spark):
    rows = in_parts(spark.range(0, 1000, 1, 7).select((F.col("id") % 3).alias("g"), "id"))
    for _, group in number_within(rows, "g", "k").toPandas().groupby("g"):
        assert sorted(group["k"]) == list(range(len(group)))


def test_shards_keep_equal_texts_together(spark):
    docs = frame(spark, odd_texts() + [(100 + i, words(i, 30)) for i in range(200)])
    rows = in_parts(docs.select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).alias("bytes"), F.xxhash64("text").alias("group")))
    got = sharding.shard_groups(rows, 3, size="bytes").collect()
    assert len(got) == docs.count() and {r.shard for r in got} <= {0, 1, 2}
    shards = {}
    for r in got:
        shards.setdefault(r.text, set()).add(r.shard)
    assert all(len(s) == 1 for s in shards.values())
    assert sharding.shard_groups(in_parts(rows.limit(0).select("group", "bytes")), 3, size="bytes").isEmpty()


def test_packed_pieces_fill_sequences_without_gaps(spark):
    docs = frame(spark, odd_texts() + [(100 + i, words(i, 5 + 3 * i)) for i in range(80)])
    pieces = packing.pack(in_parts(packing.token_pieces(docs, 256)), 256).collect()
    assert Counter(r.doc_id for r in pieces if r.piece == 0) == Counter(r.doc_id for r in docs.collect())
    sequences = {}
    for r in pieces:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= math.ceil(sum(r.length for r in pieces) / 256) * 1.1 + 2
    assert packing.pack(in_parts(packing.token_pieces(docs.limit(0)))).isEmpty()


def test_benchmark_passages_are_found_in_the_original(spark):
    passage = "Alpha beta, gamma! DELTA epsilon zeta eta theta iota kappa lambda"
    bench = spark.createDataFrame([("q1", passage), ("q2", "short one"), ("q3", None), ("q4", "?!"), (None, "alpha")], "item_id string, text string")
    docs = frame(spark, odd_texts() + [(20, f"été: {passage.lower().replace(' ', ' -- ')}. end"), (21, "a short, ONE"), (22, "short ones"), (23, passage[:40])])
    got = by_id(docs.select("doc_id", "text", decontamination.benchmark_hits(F.col("text"), bench).alias("h")).filter("size(h.hit_words) > 0").collect())
    assert sorted(got) == [20, 21]
    assert got[20].h["items"] == ["q1"] and len(got[20].h.hit_words) == 11
    span = got[20].h.spans[0]
    assert got[20].text[span.start : span.end].startswith("alpha") and got[20].text[span.start : span.end].endswith("lambda")
    kept = decontamination.clean_documents(docs, bench)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert decontamination.clean_documents(docs, bench.limit(0)).count() == docs.count()


def test_entities_equal_those_of_plain_python(spark):
    # Addresses and numbers made up for the test.
    texts = [
        "a@b.c_d@e.f", "1.2.3.4.5.6.7.8 and 999.1.1.1", "x@y", "\U0001f600 4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (640) 555-0953. +12",
        "aaa.@b.c..d", "1@2.3", "5" * 30_000, "a" * 100_000, "+1" + " " * 50_000, "00001.2.3.4",
    ]
    docs = frame(spark, odd_texts() + list(enumerate(texts, 100)))
    for r in privacy.personal_data(docs.drop("found")).collect():
        text = r.text or ""
        want = {
            "email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)],
            "ip": [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) < 256],
        }
        assert {k: [(s.start, s.end) for s in r.found[k]] for k in want} == want
    clean = by_id(privacy.sanitised(docs).collect())
    assert clean[103].text == "\U0001f600 <card>, 4111-1111-1111-1112" and clean[104].text == "<phone>. +12"
    assert clean[103].n_chars == len(clean[103].text) and clean[103].found == "own" and clean[1].text is None


def test_words_that_give_an_entity_away_go_everywhere(spark):
    # An invented person: the name stands next to one address and nowhere else but in one text.
    rows = [(i, f"{words(i, 3)} the agent Zorblax: x@y.com {words(50 + i, 3)} the end") for i in range(8)]
    rows += [(100 + i, f"the {words(200 + i, 6)} agent of the end") for i in range(20)] + [(200, "Here ZORBLAX alone is named")]
    clean = by_id(privacy.sanitised(frame(spark, rows)).collect())
    assert clean[200].text == "Here  alone is named" and "agent" in clean[100].text
    assert "Zorblax" not in clean[0].text and "the agent " in clean[0].text


def test_entities_of_few_texts_are_given_away_by_names_not_by_common_words(spark):
    # Invented people, each named beside an own address in one to four texts and nowhere else.
    names = ["Quorvane", "Brilmott", "Stavrelk", "Dunwhisp"]
    rows = [(10 * k + i, f"please write to {name} at p{k}@y.com about the report number {i}") for k, name in enumerate(names) for i in range(k + 1)]
    rows += [(100 + i, f"please write to them at noon about the report number {i}") for i in range(20)]
    clean = by_id(privacy.sanitised(frame(spark, rows)).collect())
    assert {r.text for i, r in clean.items() if i < 100} == {f"please write to  at <email> about the report number {i}" for i in range(4)}
    assert all(clean[i].text == text for i, text in rows if i >= 100)


def test_repeated_strings_go_to_the_byte(spark):
    passage, other = words(1, 120), words(2, 400)
    texts = [
        "x" * 399, "x" * 401, "ab" * 900, passage + words(3, 50), words(4, 50) + passage, other, other, other[:800] + "!" + other[801:],
        words(5, 40) + other[100:499] + "zz", words(6, 40) + other[100:500] + "zz", other[5:600] + other[5:600],
    ]
    docs = frame(spark, odd_texts() + list(enumerate(texts, 100)))
    data = {(r.doc_id, r.text): (r.text or "").encode() for r in docs.collect()}
    counts = Counter(t[i : i + 400] for r in docs.collect() for t in [(r.text or "").encode()] for i in range(len(t) - 399))
    for r in repeats.without_repeats(docs.select("doc_id", "text", F.col("text").alias("original"))).collect():
        text = data[r.doc_id, r.original]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if counts[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        assert bytes(r.kept) == np.frombuffer(text, np.uint8)[~gone].tobytes() and r.n_removed == gone.sum()


def test_similar_documents_and_one_of_each(spark):
    base = words(9, 200).split()
    copies = [(100 + k, " ".join(base[:k] + ["changed"] + base[k + 1 :])) for k in range(0, 60, 10)]
    docs = frame(spark, odd_texts() + copies + [(99, words(10, 200))])
    got = {(r.doc_id, r.component_id) for r in shingle_join.similar_documents(docs.select("doc_id", "text"), 3, 90).collect()}
    assert {(100 + k, 100) for k in range(0, 60, 10)} <= got and {(99, 99), (1, 1), (2, 2), (3, 3), (6, 5)} <= got
    kept = shingle_join.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 8, 9, 10, 99, 100]
    assert shingle_join.one_of_each_class(docs.limit(0)).isEmpty()


def test_neighbours_reach_nearly_all_of_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(900, 12))
    vectors[100:160] = vectors[100]  # copies
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [math.nan] * 12), (2003, [None] * 12), (2004, [1.0] * 5), (2005, []), (None, [1.0] * 12)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(rows, F.col("vec_id") % 50 == 0, 10).toPandas()
    right = 0
    for query in range(0, 900, 50):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(900), distance)) if i != query][:10]
        own = got[got.query_id == query].sort_values("rank")
        assert len(own) == 10 and np.allclose(own.score, distance[own.vec_id])
        right += len(set(own.vec_id) & set(want))
    assert right >= 0.95 * 180 and list(got[got.query_id == 100].sort_values("rank").vec_id) == list(range(101, 111))
    assert neighbours.nearest(rows.limit(0), F.lit(True), 10).isEmpty()


def test_language_model_sums_to_one_and_beats_single_words(spark):
    # Two invented languages: a word tells which words may follow.
    pools = [words(20, 60).split(), words(21, 60).split()]
    chosen = np.random.default_rng(8)
    docs = frame(spark, odd_texts() + [(100 + i, " ".join(chosen.choice(pools[i % 2], 80))) for i in range(300)]).drop("n", "score")
    got = by_id(language_model.score_texts(docs.select("doc_id", "text"), F.coalesce(F.col("doc_id"), F.lit(0)) % 10 != 0).collect())
    held_out = [got[i] for i in range(100, 400, 10)]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)
    training = Counter(w for r in docs.collect() if (r.doc_id or 0) % 10 for w in [*re.findall(r"[^ \t-\r]+", (r.text or "").lower()), ""])
    total, kinds = sum(training.values()), len(training)
    text = by_id(docs.collect())[100].text
    want = sum(math.log10((training[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in [*text.lower().split(), ""])
    assert got[100].train_tokens == total and math.isclose(got[100].base_score, want) and got[1].n_tokens == 1
    table = np.exp(language_model.train(np.random.default_rng(9).integers(0, 9, (30, 30)).astype(float)))
    assert np.allclose(table.sum(1), 1)


@pytest.mark.parametrize("labelled", [True, False])
def test_quality_is_learnt_from_lines(spark, labelled):
    good = [(i, "\n".join(words(i * 9 + k, 12).capitalize() + "." for k in range(4))) for i in range(0, 120, 2)]
    bad = [(i, "\n".join("### " + " | ".join(words(i * 9 + k, 6).upper().split()) + " !!!" for k in range(4))) for i in range(1, 120, 2)]
    docs = frame(spark, odd_texts()[:3] + [(1000 + i, t) for i, t in good + bad])
    labels = spark.createDataFrame([(1000 + i, 1 - i % 2) for i in range(80 if labelled else 0)] + [(1000, None)], "doc_id bigint, quality int")
    model = quality.train_quality(docs.select("doc_id", "text"), labels, F.lit(True))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(spark, model)("text").alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    if labelled:
        assert all((scores[1000 + i] >= 0.5) == (i % 2 == 0) for i in range(80, 120))
    else:
        assert set(scores.values()) == {0.5}


def test_sources_are_mixed_to_their_targets(spark):
    docs = frame(spark, odd_texts() + [(100 + i, words(i, 1 + 7 * (i % 40))) for i in range(900)]).withColumn(
        "source", F.when(F.col("doc_id") >= 100, F.concat(F.lit("s"), F.when(F.col("doc_id") < 500, 0).otherwise(F.col("doc_id") % 5))))
    got = mixing.mix_sources(docs, 1 + F.col("source_no") % 3).toPandas()
    again = mixing.mix_sources(docs.repartition(5), 1 + F.col("source_no") % 3).toPandas()
    order = ["doc_id", "size", "copies"]
    assert got[order].fillna(-1).sort_values(order).values.tolist() == again[order].fillna(-1).sort_values(order).values.tolist()
    sizes = {(r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect() if r.doc_id is not None}
    assert sizes == {(int(i), n) for i, n in zip(got.doc_id, got["size"], strict=True) if i == i} and len(got) == docs.count()
    # Weights are shared out by hand: what a source can't take three times over goes to the others.
    groups = {k: g for k, g in got.groupby(got.source.fillna("~"))}
    left, full = dict(zip(sorted(groups), (1 + k % 3 for k in range(6)), strict=False)), {}
    while True:
        room = got["size"].sum() - sum(full.values())
        over = {k: 3 * groups[k]["size"].sum() for k in left if room * left[k] / sum(left.values()) > 3 * groups[k]["size"].sum()}
        if not over:
            break
        full |= over
        left = {k: w for k, w in left.items() if k not in over}
    targets = full | {k: room * w / sum(left.values()) for k, w in left.items()}
    for k, g in groups.items():
        assert np.allclose(g.target, targets[k]) and g.copies.between(0, 3).all()
        assert abs((g["size"] * g.copies).sum() - targets[k]) <= g["size"].max() / 2
    assert mixing.mix_sources(docs.limit(0), F.lit(1)).isEmpty()


def test_preferred_documents_get_more_of_the_same_words(spark):
    docs = frame(spark, [(i, words(i, 20)) for i in range(2000)]).withColumn("source", F.lit("one"))
    got = mixing.mix_sources(docs, F.lit(1), F.when(F.col("doc_id") % 2 == 0, 3).otherwise(1)).toPandas()
    even = got[got.doc_id % 2 == 0].copies
    assert (got["size"] * got.copies).sum() == 40_000 and set(even) == {1, 2} and set(got[got.doc_id % 2 == 1].copies) == {0, 1}
    assert abs(even.mean() - 1.5) < 0.05


def test_curve_moves_one_step_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hard_negatives.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("limits", [{}, {"BLOCK_VECTORS": 50, "PART_ANCHORS": 10, "TILE": 500}])
def test_hard_negatives_equal_those_of_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(11)
    labels = rng.integers(0, 4, 500)
    vectors = rng.normal(size=(4, 6))[rng.integers(0, 4, 500)] + rng.normal(size=(500, 6)) / 2
    vectors[200:260] = vectors[200]  # copies
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors, strict=True))]
    odd = [(900, 1, None), (910, None, [1.0] * 6), (920, 1, [math.inf] * 6), (930, 1, [None] * 6), (None, 1, [1.0] * 6), (940, 1, [0.0] * 6), (950, 2, [1.5, -2.0]), (960, 3, [])]
    table = spark.createDataFrame(rows + odd + rows[:30], "vec_id bigint, label int, embedding array<double>").withColumns({"block": F.lit("own"), "score": F.lit("own")})
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, 3, 4)
    valid = rows + [(940, 1, [0.0] * 6), (950, 2, [1.5, -2.0, 0, 0, 0, 0]), (960, 3, [0.0] * 6)]
    steps = np.floor(256 * np.array([v for *_, v in valid])).astype(int)
    want = set()
    for k, (anchor, label, _) in enumerate(valid):
        if anchor % 10:
            continue
        scores = steps @ steps[k]
        ranked = sorted((-int(s), i, other) for s, (i, other, _) in zip(scores, valid, strict=True) if i != anchor)
        for high, positive, _ in [r for r in ranked if r[2] == label][:3]:
            near = [r for r in ranked if r[2] != label and 30 * -high <= 100 * -r[0] <= 90 * -high][:4]
            want |= {(anchor, positive, rank, i, -high, -s) for rank, (s, i, _) in enumerate(near, 1)}
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want) > 300
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).isEmpty()
    assert hard_negatives.hard_negatives(table, F.lit(False)).isEmpty()


@pytest.mark.parametrize("count", [0, 1, privacy.BLOCK, privacy.BLOCK + 1, 40_000])
def test_places_of_many_matches(spark, count):
    text = "é, " + " - ".join("añb"[: 1 + k % 3] for k in range(count)) + "."
    got = spark.createDataFrame([(text,)], "text string").select(F.inline(privacy.matches(F.col("text"), privacy.WORD))).collect()
    assert [tuple(r) for r in got] == [(*m.span(), m.group()) for m in re.finditer(r"[^\W\d_]+", text)]
