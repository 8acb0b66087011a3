"""Rates the quality of documents by labelling each of their lines good or bad.

A linear-chain conditional random field reads a line's features together with those of the
lines before and after it, and knows how often good and bad lines follow each other. The
forward-backward algorithm gives each line's probability of being good; their mean, weighted by
the lines' lengths, is the document's score.

Features are counts over bytes, so a batch of texts is measured without a loop over its lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcetags.llm.words import byte_slices, running_hash, split_words, substring_hash

# Labelled documents that the model is fitted on, at most: chosen by a hash of their id.
TRAINING_DOCUMENTS = 6000
# A document's score starts from the usual share of good lines, as if that many bytes of such
# lines had been read, so a handful of characters can't condemn a text.
PRIOR_BYTES = 50
STEPS = 150
PENALTY = 1e-4

# Bytes whose share of a line is a feature.
_SHARES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:", b"|", b"#$%&*@^~=+_/\\", b"<>{}[]()", b"'\"", b" \t", bytes(range(128, 256)),
]
_IN_SHARE = np.array([np.isin(np.arange(256), list(chars)) for chars in _SHARES])


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte range and text number of every line; a text without line breaks is one line."""
    breaks = np.flatnonzero(data == 10)
    text = np.append(np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1)
    starts = np.append(offsets[:-1], breaks + 1)
    order = np.lexsort((starts, text))
    text, starts = text[order], starts[order]
    ends = np.append(starts[1:] - 1, 0)
    last = np.append(text[1:] != text[:-1], True)
    ends[last] = offsets[1:]
    return starts, ends, text


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, length in bytes and text number of every line."""
    starts, ends, text = split_lines(data, offsets)
    length = np.maximum(ends - starts, 1)

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums

    columns = []
    for inside in _IN_SHARE:
        sums = total(inside[data])
        columns.append((sums[ends] - sums[starts]) / length)
    words = split_words(data, offsets)
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    n_words = np.maximum(last - first, 1)
    for back in (1, 2):
        same = np.zeros(len(words.hashes), bool)
        same[back:] = words.hashes[back:] == words.hashes[:-back]
        sums = total(same)
        columns.append((sums[last] - sums[np.minimum(first + back, last)]) / n_words)
    columns += [np.log1p(ends - starts), np.log1p(last - first), length / n_words / 10]
    # Lines that stand more than once in their text.
    keys = substring_hash(running_hash(data), starts, ends) ^ (text.astype(np.uint64) << np.uint64(40))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    columns += [(times[which] > 1) & (ends > starts)]
    return np.column_stack(columns).astype(float), ends - starts, text


def with_neighbours(features: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after it in its text (0 at the ends),
    and a constant."""
    same = (text[1:] == text[:-1])[:, None]
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1] * same, features[1:] * same
    return np.column_stack([features, before, after, np.ones(len(features))])


def forward_backward(scores: np.ndarray, follow: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and how often each label is expected to follow each.

    ``scores`` holds the log-odds of good from a line's own features, ``follow[a, b]`` the score
    of label b after a. All texts advance together, a line at a time.
    """
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.zeros(0, int)
    lengths = np.diff(np.append(starts, len(text)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    own = np.column_stack([np.exp(-np.logaddexp(0, scores)), np.exp(-np.logaddexp(0, -scores))])
    step = np.exp(follow)
    forward, backward = np.empty_like(own), np.ones_like(own)
    steps = int(lengths.max()) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left")  # texts with more lines than k
    for k in range(steps):
        at = starts[: active[k]] + k
        now = own[at] * (forward[at - 1] @ step if k else 1.0)
        forward[at] = now / now.sum(1, keepdims=True)
    for k in range(steps - 1, 0, -1):
        at = starts[: active[k]] + k
        now = (own[at] * backward[at]) @ step.T
        backward[at - 1] = now / now.sum(1, keepdims=True)
    both = forward * backward
    good = both[:, 1] / both.sum(1)
    inner = np.flatnonzero(text[1:] == text[:-1]) + 1
    pairs = forward[inner - 1][:, :, None] * step * (own[inner] * backward[inner])[:, None, :]
    return good, (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


def fit(features: np.ndarray, text: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Model of lines, each with the label of its document. Likelihood by gradient steps (Adam);
    both labels weigh the same however rare one is. Without lines of both labels all scores are 0.5.
    """
    inputs = with_neighbours(features, text)
    model = {"mean": np.zeros(inputs.shape[1]), "scale": np.ones(inputs.shape[1]), "weights": np.zeros(inputs.shape[1]), "follow": np.zeros((2, 2)), "prior": np.array(0.5)}
    if not len(label) or label.min() == label.max():
        return model
    model["mean"][:-1], model["scale"][:-1] = inputs[:, :-1].mean(0), inputs[:, :-1].std(0) + 1e-6
    inputs = (inputs - model["mean"]) / model["scale"]
    share = model["prior"] = label.mean()
    weight = np.where(label == 1, 0.5 / share, 0.5 / (1 - share)) / len(label)
    same = text[1:] == text[:-1]
    seen = np.diag([(weight[1:] * same * (label[1:] == k)).sum() for k in (0, 1)])
    parts = [label == k for k in (0, 1)]
    state = [[np.zeros_like(model[k]), np.zeros_like(model[k])] for k in ("weights", "follow")]
    for t in range(1, STEPS + 1):
        scores = inputs @ model["weights"]
        good, expected = np.empty(len(label)), np.zeros((2, 2))
        for k, part in enumerate(parts):
            good[part], pairs = forward_backward(scores[part], model["follow"], text[part])
            expected += pairs * weight[part][0]
        slopes = ((label - good) * weight) @ inputs - PENALTY * model["weights"], seen - expected - PENALTY * model["follow"]
        for name, slope, (m, v) in zip(("weights", "follow"), slopes, state, strict=True):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            model[name] = model[name] + 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return model


def rate(model: dict[str, np.ndarray], features: np.ndarray, length: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Score of each text: the mean of its lines' probabilities, weighted by length,
    and of the prior."""
    scores = (with_neighbours(features, text) - model["mean"]) / model["scale"] @ model["weights"]
    good, _ = forward_backward(scores, model["follow"], text)
    return (np.bincount(text, good * length) + model["prior"] * PRIOR_BYTES) / (np.bincount(text, length) + PRIOR_BYTES)


def train_quality(docs: DataFrame, labels: DataFrame, training: Column) -> dict[str, np.ndarray]:
    """A model of ``docs`` (``doc_id``, ``text``) with a ``quality`` of 0 or 1 in ``labels``, where
    ``training`` (over ``doc_id``) holds.

    At most :data:`TRAINING_DOCUMENTS` of them are measured, and only the features of their
    lines come to the driver. A null text is an empty one.
    """
    chosen = (
        labels.filter(training & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    )

    def measured(batches):
        for batch in batches:
            labels = batch.column("quality").to_numpy()
            for first, _, data, offsets in byte_slices(batch.column("text")):
                features, _, text = line_features(data, offsets)
                begins = np.append(True, text[1:] != text[:-1])
                flat = pa.array(features.astype(np.float32).ravel())
                rows = pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1) * features.shape[1], pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([rows, pa.array(begins), pa.array(labels[first + text].astype(np.int64))], ["features", "first", "quality"])

    lines = docs.join(F.broadcast(chosen), "doc_id").select("text", "quality").mapInArrow(measured, "features array<float>, first boolean, quality bigint").toArrow()
    if not lines.num_rows:
        return fit(np.zeros((0, len(_SHARES) + 6)), np.zeros(0, int), np.zeros(0, int))
    features = lines["features"].combine_chunks().flatten().to_numpy().reshape(lines.num_rows, -1).astype(float)
    return fit(features, np.cumsum(lines["first"].to_numpy()), lines["quality"].to_numpy())


def quality_score(spark: SparkSession, model: dict[str, np.ndarray]):
    """A UDF from a text (null: empty) to its score between 0 and 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(rate(shared.value, *line_features(data, offsets)) for _, _, data, offsets in byte_slices(texts))]))

    return scored


def _held_out() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1


def learnt_score(docs: DataFrame, labels: DataFrame) -> Column:
    """The score of ``text`` by a model of the labelled rows of ``docs`` that aren't held out:
    those whose id's CRC-32 leaves 1 when divided by three never train."""
    model = train_quality(docs.select("doc_id", "text"), labels, ~_held_out())
    return quality_score(docs.sparkSession, model)("text")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are rated good, at 0.5 or more."""
    return docs.filter(learnt_score(docs, labels) >= 0.5)


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their quality score, whether they were held out, and the label at 0.5."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("score", learnt_score(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return docs.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
