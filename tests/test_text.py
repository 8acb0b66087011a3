import os
import re
import string
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation

from sourcetags.operators import text as ops
from sourcetags.plans import text as plans
from tests.conftest import tables
from tests.oracle import assert_matches



def in_word(char):
    return char.isalnum() or char == "_"


def py_clean(note, stops):
    """Tokens of a note, read a character at a time."""
    text, kept, at = note.lower(), [], 0
    while at < len(text):
        closing = text.find("]", at) if text[at] == "[" else -1
        if closing >= 0:
            at = closing + 1
            continue
        kept.append(text[at])
        at += 1
    chars = []
    for char in kept:
        if char != "\u2026":
            chars.append(char)
            continue
        while chars and in_word(chars[-1]):  # a cut-off word goes with its ellipsis
            chars.pop()
        chars.append("\u2026")
    chars = [c for c in chars if c != "\u2026"]
    words = [""]
    for k, char in enumerate(chars):
        joins = char == "-" and 0 < k < len(chars) - 1 and in_word(chars[k - 1]) and in_word(chars[k + 1])
        if char.isspace() or joins:
            words.append("")
        elif char not in string.punctuation:
            words[-1] += char
    return [w for w in words if len(w) > 1 and not w.isdecimal() and w not in stops]


def py_entities(note, phrases):
    out = []
    i = 0
    while i < len(note):
        best = None
        if i == 0 or not re.match(r"\w", note[i - 1]):
            for p in phrases:
                end = i + len(p)
                if note.startswith(p, i) and (end == len(note) or not re.match(r"\w", note[end])):
                    if best is None or len(p) > len(best):
                        best = p
        if best:
            out.append(best)
            i += len(best)
        else:
            i += 1
    return out


@pytest.fixture(scope="module")
def notes():
    t = pq.read_table(f"{tables('0.01')}/incidents.parquet", columns=["data_id", "notes"]).to_pylist()
    return [(r["data_id"], r["notes"]) for r in t if r["notes"] is not None]


def test_clean_example(spark):
    # Note text made up for the test.
    df = spark.createDataFrame([(1, "On 9 June, anti-lockdown marchers met COVID-19 police. [size=no report]")], "data_id long, notes string")
    got = ops.clean_tokens(df, ["on"]).collect()[0]["tokens"]
    assert got == ["june", "anti", "lockdown", "marchers", "met", "covid", "police"]


def test_clean_tokens_match_python(spark, notes):
    d = tables("0.01")
    stops = {r["word"] for r in pq.read_table(f"{d}/stop_words.parquet").to_pylist()}
    want = Counter((i, n, tuple(py_clean(n, stops))) for i, n in notes)
    got = Counter((r[0], r[1], tuple(r[2])) for r in plans.clean_tokens(spark, d).collect())
    assert got == want


def test_joined_stop_words_match_inlined(spark, notes):
    d = tables("0.01")
    stops = spark.read.parquet(f"{d}/stop_words.parquet")
    # Odd rows made up for the test: a repeated row, a note of stop words only, an
    # empty note, a NULL id and a NULL note.
    odd = [(7, "the and of"), (7, "the and of"), (8, ""), (None, "Police met marchers"), (9, None)]
    df = spark.createDataFrame(notes[:2000] + odd, "data_id long, notes string")
    words = [r["word"] for r in stops.collect()]
    want = Counter((r[0], r[1], tuple(r[2])) for r in ops.clean_tokens(df, words).collect())
    joined = ops.clean_tokens_with(df, stops, max_inline=0)
    got = Counter((r[0], r[1], tuple(r[2])) for r in joined.collect())
    assert got == want
    assert want[(7, "the and of", ())] == 2


def test_ellipsis_and_odd_rows(spark):
    # Notes made up for the test: an ellipsis word, an unclosed bracket, a tab and a digit run.
    rows = [(1, "Crowds gath… near the… square"), (2, "x [unclosed y\t\tz 123 ab-cd"), (3, None)]
    df = spark.createDataFrame(rows, "data_id long, notes string")
    got = {r[0]: r[2] for r in ops.clean_tokens(df, []).collect()}
    assert got == {1: py_clean(rows[0][1], set()), 2: py_clean(rows[1][1], set())}


def test_dedup_corpus_keeps_first(spark):
    d = tables("0.01")
    sizes = Observation("sizes")
    out = plans.dedup_corpus(spark, d, sizes)
    rows = out.collect()
    assert rows and all(len(r["tokens"]) > 0 for r in rows)
    assert out.select("tokens").distinct().count() == len(rows)
    notes = spark.read.parquet(f"{d}/incidents.parquet").filter("notes is not null").count()
    assert sizes.get["rows_before"] == notes >= sizes.get["rows_with_tokens"] >= sizes.get["rows_after"] == len(rows)


@pytest.mark.parametrize(
    "job,sql",
    [
        (plans.term_frequencies, plans.TERM_FREQUENCIES_SQL),
        (plans.content_term_frequencies, plans.CONTENT_TERM_FREQUENCIES_SQL),
        (plans.top_terms, plans.TOP_TERMS_SQL),
    ],
)
def test_terms_match_sql(spark, job, sql):
    d = tables("0.01")
    assert assert_matches(job(spark, d), sql, d) > 0


def test_entities_match_python_scan(spark, notes):
    d = tables("0.01")
    phrases = pq.read_table(f"{d}/entity_phrases.parquet").to_pylist()
    label = {p["phrase"]: p["label"] for p in phrases}
    want = Counter()
    for _, n in notes:
        for p in py_entities(n, list(label)):
            want[label[p]] += 1
    got = {r["label"]: r["count"] for r in plans.entity_label_counts(spark, d).collect()}
    assert got == dict(want) and got


def test_longest_phrase_wins(spark):
    # Phrases and note made up for the test.
    phrases = spark.createDataFrame([("Port Aurel", "GPE"), ("Port Aurel-Sud", "LOC"), ("Sud", "X")], "phrase string, label string")
    df = spark.createDataFrame([("In Port Aurel-Sud and Port Aurel, Sudden Sud.",)], "notes string")
    got = {r[0]: r[1] for r in ops.entity_label_counts(df, phrases).collect()}
    assert got == {"LOC": 1, "GPE": 1, "X": 1}


def test_joined_entities_match_python_scan(spark, notes):
    d = tables("0.01")
    phrases_df = spark.read.parquet(f"{d}/entity_phrases.parquet")
    label = {r["phrase"]: r["label"] for r in phrases_df.collect()}
    want = Counter()
    for _, n in notes:
        for p in py_entities(n, list(label)):
            want[label[p]] += 1
    df = spark.createDataFrame(notes, "data_id long, notes string")
    got = {r["label"]: r["count"] for r in ops.entity_label_counts(df, phrases_df, max_inline=0).collect()}
    assert got == dict(want) and got


def test_joined_entities_odd_notes(spark):
    # Phrases and notes made up for the test: short and long phrases, one inside
    # another, at the start and end of a note, inside a word, and a repeated note.
    phrases = [("Port Aurel", "GPE"), ("Port Aurel-Sud", "LOC"), ("Sud", "X"), ("Po", "Y"), ("Aurel", "Z")]
    notes = [
        "In Port Aurel-Sud and Port Aurel, Sudden Sud.",
        "Sud Po Port Aurel",
        "Sud Po Port Aurel",
        "PoPo Aurelia Po",
        "",
    ]
    phrases_df = spark.createDataFrame(phrases, "phrase string, label string")
    df = spark.createDataFrame([(n,) for n in notes] + [(None,)], "notes string")
    label = dict(phrases)
    want = Counter(label[p] for n in notes for p in py_entities(n, list(label)))
    inline = {r[0]: r[1] for r in ops.entity_label_counts(df, phrases_df).collect()}
    joined = {r[0]: r[1] for r in ops.entity_label_counts(df, phrases_df, max_inline=0).collect()}
    assert inline == joined == dict(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedup_corpus_matches_python(spark, folder):
    from tests.conftest import DATA_ROOT

    d = os.path.join(DATA_ROOT, folder)
    stops = {r["word"] for r in pq.read_table(f"{d}/stop_words.parquet").to_pylist()}
    rows = pq.read_table(f"{d}/incidents.parquet", columns=["data_id", "timestamp", "notes"]).to_pylist()
    best = {}
    for r in rows:
        if r["notes"] is None:
            continue
        toks = tuple(py_clean(r["notes"], stops))
        if not toks:
            continue
        key = (r["data_id"], r["timestamp"], r["notes"])
        if toks not in best or key < best[toks]:
            best[toks] = key
    want = {t: k[2] for t, k in best.items()}
    got = {tuple(r["tokens"]): r["text"] for r in plans.dedup_corpus(spark, d).collect()}
    assert got == want


def test_corpus_sizes_count_rows_before_and_after(spark):
    # Notes made up for the test: a repeated note, two notes that clean alike, and
    # notes left with no tokens.
    rows = [
        (1, 1, "Police met marchers."),
        (1, 1, "Police met marchers."),
        (2, 5, "police, met marchers"),
        (3, 1, "the of 12"),
        (4, 1, ""),
        (5, 1, "Farmers rallied"),
    ]
    df = spark.createDataFrame(rows, "data_id long, timestamp long, notes string")
    tokens = ops.clean_tokens(df, ["the", "of"], keep=("data_id", "timestamp"))
    lists = ops.token_lists(tokens)
    sizes = lists.agg(*ops.corpus_sizes()).first()
    assert (sizes["rows_before"], sizes["rows_with_tokens"], sizes["rows_after"]) == (6, 4, 2)
    got = {tuple(r["tokens"]): r["text"] for r in ops.dedup_lists(lists).collect()}
    assert got == {("police", "met", "marchers"): "Police met marchers.", ("farmers", "rallied"): "Farmers rallied"}


def test_text_jobs_match_python_on_odd_rows(spark):
    # The odd tables hold NULL notes, repeated rows and repeated ids.
    from tests.conftest import DATA_ROOT

    d = os.path.join(DATA_ROOT, "odd")
    rows = pq.read_table(f"{d}/incidents.parquet", columns=["data_id", "notes"]).to_pylist()
    notes = [(r["data_id"], r["notes"]) for r in rows if r["notes"] is not None]
    stops = {r["word"] for r in pq.read_table(f"{d}/stop_words.parquet").to_pylist()}
    want = Counter((i, n, tuple(py_clean(n, stops))) for i, n in notes)
    got = Counter((r[0], r[1], tuple(r[2])) for r in plans.clean_tokens(spark, d).collect())
    assert got == want

    phrases_df = spark.read.parquet(f"{d}/entity_phrases.parquet")
    label = {r["phrase"]: r["label"] for r in phrases_df.collect()}
    want_labels = Counter(label[p] for _, n in notes for p in py_entities(n, list(label)))
    events = spark.read.parquet(f"{d}/incidents.parquet")
    for max_inline in (100_000, 0):
        got_labels = {r[0]: r[1] for r in ops.entity_label_counts(events, phrases_df, max_inline=max_inline).collect()}
        assert got_labels == dict(want_labels)
