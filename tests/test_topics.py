import numpy as np
from pyspark.sql import functions as F

from sourcetags.functions.columns import source_pieces
from sourcetags.operators import topics
from sourcetags.operators.text import clean_tokens_with
from sourcetags.plans import tagging, text
from tests.conftest import tables


def agreement(rows, tags):
    """Share of tagged sources whose nearest other one has the same tag."""
    rows = [r for r in rows if r.vector is not None and tags.get(r.source_singular)]
    v = np.array([r.vector for r in rows])
    apart = ((v[:, None] - v) ** 2).sum(2)
    np.fill_diagonal(apart, np.inf)
    return np.mean([tags[r.source_singular] == tags[rows[k].source_singular] for r, k in zip(rows, apart.argmin(1), strict=True)])


def test_groups_follow_learnt_vectors(spark):
    d = tables("0.01")
    got = text.cluster_sources(spark, d).collect()
    placed = [r for r in got if r.cluster]
    v, groups = np.array([r.vector for r in placed]), np.array([r.cluster for r in placed])
    assert set(groups) == set(range(1, 11)) and all(r.vector is None for r in got if not r.cluster)
    means = np.stack([v[groups == k].mean(0) for k in range(1, 11)])
    assert (((v[:, None] - means) ** 2).sum(2).argmin(1) + 1 == groups).mean() >= 0.99
    # Sources cited by exactly the same rows.
    cited = {}
    for r in spark.read.parquet(f"{d}/incidents.parquet").select(F.explode(source_pieces("source")).alias("s"), F.xxhash64("*").alias("row")).collect():
        cited.setdefault(r.s, []).append(r.row)
    same = {}
    for r in got:
        same.setdefault(tuple(sorted(cited[r.source_singular])), set()).add(tuple(r.vector or ()))
    assert len(same) < len(got) and all(len(vectors) == 1 for vectors in same.values())

    tags = {r.source_singular: r.country for r in tagging.catalog(spark, d).collect() if r.country}
    rows = clean_tokens_with(spark.read.parquet(f"{d}/incidents.parquet"), spark.read.parquet(f"{d}/stop_words.parquet"), keep=("source",)).select("source", "tokens")
    chance = rows.select(F.explode("tokens").alias("token")).groupBy("token").count().filter("count >= 5").select(
        "token", F.array(*[F.when(F.getbit(F.xxhash64("token"), F.lit(k)) == 1, 1).otherwise(-1) for k in range(topics.DIMENSIONS)]).alias("v"))
    assert agreement(got, tags) > agreement(topics.source_vectors(rows, chance).collect(), tags) + 0.05


def test_neighbours_are_at_most_the_window_apart(spark):
    row = spark.createDataFrame([(["a", "b", "c", "d"],), ([],), (["x"],)], "tokens array<string>")
    got = [sorted(map(tuple, r[0])) for r in row.select(topics.neighbour_pairs(F.col("tokens"), 2)).collect()]
    assert got == [[("a", "b"), ("a", "c"), ("b", "c"), ("b", "d"), ("c", "d")], [], []]


def test_sources_without_words_have_no_group(spark):
    # Invented notes: B's only row has no text.
    rows = spark.createDataFrame([("A", ["u", "v"] * 6), ("B", [])], "source string, tokens array<string>").checkpoint()
    got = topics.group_sources(topics.source_vectors(rows, topics.token_vectors(rows)).checkpoint(), 2)
    assert {r.source_singular: r.cluster is None for r in got.collect()}["B"]
    assert topics.group_sources(topics.source_vectors(rows.limit(0), topics.token_vectors(rows)).checkpoint()).isEmpty()
