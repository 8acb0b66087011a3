"""Scores texts with a log-bilinear language model trained on the corpus itself.

The model predicts each token from the one before it: score(a, w) = c[a] . r[w] + bias[w], with
learned vectors c and r. Its outputs are the most frequent words and classes of rarer words;
within a class a word has its smoothed unigram share, so every word, also one never seen, has
a probability and they sum to one.

Training is noise-contrastive. The counts of all neighbouring outputs in the whole training
corpus, summed by Spark, say everything that the objective needs, so each step uses all data
and the exact expectation of the noise instead of samples. Matrix products over all contexts
give the normalised log-probabilities as one table, and scoring a token is a look-up.

Words are known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcetags.llm.words import LOWER, byte_slices, mix, split_words
from sourcetags.session import saved

# Outputs of the model: the end token, frequent words, and classes of the other words.
FREQUENT = 895
CLASSES = 128
OUTPUTS = 1 + FREQUENT + CLASSES
# Counts of this many words travel with the tasks (16 bytes each); the others are joined.
CARRIED = 1 << 20
DIMENSIONS = 48
NOISE = 10
STEPS = 300
SMOOTHING = 0.1
END = 0  # both the hash and the output number of the end token


def word_class(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Class of a rare word, from its last two bytes: they tell inflection, language and punctuation."""
    last, before = data[ends - 1].astype(np.uint64), data[np.maximum(ends - 2, starts)].astype(np.uint64)
    return (mix(last * np.uint64(256) + before) % np.uint64(CLASSES)).astype(np.int64)


def _texts(batches: Iterator[pa.RecordBatch]):
    """``(words, class of each word)`` of consecutive texts."""
    for batch in batches:
        for _, _, data, offsets in byte_slices(batch.column("text")):
            words = split_words(data, offsets)
            yield words, word_class(LOWER[data], words.starts, words.ends)


def _sums(keys: np.ndarray, values: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, the sum of the values of each, and what ``more`` holds at its first place."""
    keys, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return keys, np.bincount(inverse, values, len(keys)).astype(np.int64), *(m[first] for m in more)


def count_words(docs: DataFrame) -> DataFrame:
    """``(hash, class, n)`` of every distinct token of ``text``, the end tokens included."""

    def counted(batches):
        for batch in batches:
            parts = [
                _sums(words.hashes, np.ones(len(words.hashes)), classes) for words, classes in _texts([batch])
            ]
            if not parts:
                continue
            hashes, n, classes = _sums(*(np.concatenate([p[k] for p in parts]) for k in range(3)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(hashes, np.uint64(END)).view(np.int64)), pa.array(np.append(classes, 0)), pa.array(np.append(n, batch.num_rows))],
                ["hash", "class", "n"],
            )

    return docs.select("text").mapInArrow(counted, "hash bigint, class bigint, n bigint").groupBy("hash", "class").agg(F.sum("n").alias("n"))


def outputs_of(hashes: np.ndarray, classes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Output number of each word. ``frequent``: sorted hashes of the words with an own output."""
    if not len(frequent):
        return 1 + FREQUENT + classes
    place = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return np.where(frequent[place] == hashes, 1 + place, 1 + FREQUENT + classes)


def transitions(words, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(before, after, text)`` for each token: the words, then the end of each text. The first
    token of a text stands after an end token."""
    n_texts = len(words.first) - 1
    before = np.concatenate([[END], outputs])[:-1] if len(outputs) else outputs
    filled = words.first[1:] > words.first[:-1]
    before[words.first[:-1][filled]] = END
    final = np.full(n_texts, END)
    final[filled] = outputs[words.first[1:][filled] - 1]
    return np.append(before, final), np.append(outputs, np.full(n_texts, END)), np.append(words.text, np.arange(n_texts))


def count_transitions(docs: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each output follows each other one, over all texts: a square matrix."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def counted(batches):
        total = np.zeros(OUTPUTS * OUTPUTS, np.int64)
        for words, classes in _texts(batches):
            before, after, _ = transitions(words, outputs_of(words.hashes, classes, shared.value))
            total += np.bincount(before * OUTPUTS + after, minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["cell", "n"])

    rows = docs.select("text").mapInArrow(counted, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(OUTPUTS * OUTPUTS)
    matrix[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return matrix.reshape(OUTPUTS, OUTPUTS)


def train(counts: np.ndarray, dimensions: int = DIMENSIONS, noise: int = NOISE, steps: int = STEPS, rate: float = 0.05) -> np.ndarray:
    """Natural log-probabilities of each output (column) after each other one (row).

    ``noise`` samples from the unigram distribution stand against each observed token; their
    expectation is taken exactly. Adam with a falling rate, from a fixed seed.
    """
    total = max(counts.sum(), 1.0)
    unigram = (counts.sum(0) + SMOOTHING) / (total + SMOOTHING * len(counts))
    context = counts.sum(1, keepdims=True) / total
    seen = (counts / total).astype(np.float32)
    against = (noise * context * unigram).astype(np.float32)
    rng = np.random.default_rng(7)
    weights = [rng.normal(0, 0.1, (len(counts), dimensions)).astype(np.float32) for _ in range(2)] + [np.log(unigram).astype(np.float32)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    threshold = np.log(noise * unigram).astype(np.float32)
    for step in range(1, steps + 1):
        before, after, bias = weights
        odds = 1 / (1 + np.exp(-np.clip(before @ after.T + bias - threshold, -30, 30)))
        slope = seen * (1 - odds) - against * odds
        for w, (m, v), g in zip(weights, moments, (slope @ after, slope.T @ before, slope.sum(0)), strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w += np.float32(rate * (1 - step / (steps + 1))) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    before, after, bias = weights
    scores = (before @ after.T + bias).astype(np.float64)
    top = scores.max(1, keepdims=True)
    return scores - top - np.log(np.exp(scores - top).sum(1, keepdims=True))


SCORED = "array<struct<hash:bigint,times:bigint,n_tokens:bigint,n_known:bigint,base:double,model:double>>"


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Scores ``text`` of every row by models of the rows where ``training`` holds.

    Returns the other columns with ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under the smoothed unigram model) and
    ``score`` (under the log-bilinear model). A null or empty text is its end token alone;
    without training rows every word is unseen.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c != "text"]
    known = docs.filter(training)
    counts = saved(count_words(known))
    n, v = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    scale = n + SMOOTHING * (v + 1)
    carried = counts.orderBy(F.desc("n"), "hash").limit(CARRIED).toArrow()
    hashes, classes, times = (carried[c].to_numpy() for c in ("hash", "class", "n"))
    hashes = hashes.view(np.uint64)
    is_word = hashes != END
    frequent = np.sort(hashes[is_word][:FREQUENT])

    # Share of the unigram model that each class holds, with one unseen word for each class.
    rare = np.full(CLASSES, SMOOTHING)
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        rare[r["class"]] += r["n"] + SMOOTHING * r["v"]
    own = np.isin(hashes, frequent) | ~is_word
    np.subtract.at(rare, classes[own], times[own] + SMOOTHING)

    table = train(count_transitions(known, frequent)) / np.log(10)
    table[:, 1 + FREQUENT :] -= np.log10(rare / scale)
    order = np.argsort(hashes)
    shared = spark.sparkContext.broadcast((frequent, hashes[order], np.log10((times[order] + SMOOTHING) / scale), table.astype(np.float32)))

    @F.arrow_udf(SCORED)
    def scored(texts: pa.Array) -> pa.Array:
        frequent, carried, base, table = shared.value
        blocks = []
        for words, classes in _texts([pa.RecordBatch.from_arrays([texts], ["text"])]):
            outputs = outputs_of(words.hashes, classes, frequent)
            before, after, text = transitions(words, outputs)
            n_texts = len(words.first) - 1
            tokens = np.append(words.hashes, np.full(n_texts, END, np.uint64))
            place = np.minimum(np.searchsorted(carried, tokens), max(len(carried) - 1, 0))
            found = carried[place] == tokens if len(carried) else np.zeros(len(tokens), bool)
            model = np.bincount(text, table[before, after], n_texts)
            log_p = np.where(found, base[place] if len(carried) else 0.0, 0.0)
            in_class = after > FREQUENT
            model += np.bincount(text, log_p * in_class, n_texts)
            # Words whose counts aren't carried, each once for every text that has it.
            left = np.flatnonzero(~found)
            order = left[np.lexsort((tokens[left], text[left]))]
            new = np.ones(len(order), bool)
            new[1:] = (tokens[order][1:] != tokens[order][:-1]) | (text[order][1:] != text[order][:-1])
            first = np.flatnonzero(new)
            rest, rest_text = order[first], text[order][first]
            zero, none = np.zeros(len(rest), np.int64), np.zeros(len(rest))
            # The text's own row comes first, under a hash that spreads the rows and matches no word's.
            columns = [
                np.append(np.full(n_texts, END), tokens[rest].view(np.int64)), np.append(np.zeros(n_texts, np.int64), np.diff(np.append(first, len(order)))),
                np.append(np.bincount(text, minlength=n_texts), zero), np.append(np.bincount(text, found, n_texts).astype(np.int64), zero),
                np.append(np.bincount(text, log_p, n_texts), none), np.append(model, none),
            ]
            owner = np.append(np.arange(n_texts), rest_text)
            order = np.argsort(owner, kind="stable")
            sizes = np.bincount(owner, minlength=n_texts)
            names = ["hash", "times", "n_tokens", "n_known", "base", "model"]
            blocks.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.StructArray.from_arrays([pa.array(c[order]) for c in columns], names)))
        return pa.concat_arrays(blocks) if blocks else pa.array([], pa.list_(pa.struct([(n, pa.float64() if n in ("base", "model") else pa.int64()) for n in ("hash", "times", "n_tokens", "n_known", "base", "model")])))

    rows = docs.withColumn("_row", F.monotonically_increasing_id()).select("_row", *kept, F.inline(scored("text")))
    is_text = F.col("times") == 0
    rows = rows.select("_row", *[F.when(is_text, F.col(c)).alias(c) for c in kept], "times", "n_tokens", "n_known", "base", "model",
                       F.when(is_text, F.xxhash64("_row")).otherwise(F.col("hash")).alias("hash"))
    seen = F.coalesce(F.col("n"), F.lit(0))
    rest = F.when(F.col("times") > 0, F.col("times") * F.log10((seen + SMOOTHING) / F.lit(float(scale)))).otherwise(0.0)
    return (
        rows.join(counts.select("hash", "n"), "hash", "left").groupBy("_row").agg(
            *[F.max(c).alias(c) for c in kept], F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.col("base") + rest).alias("base_score"), F.sum(F.col("model") + rest).alias("score"),
        ).select(*kept, "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored; those whose id's CRC-32 is a multiple of ten are held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out"))
