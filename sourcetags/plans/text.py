"""Text jobs over the notes of ``incidents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sourcetags.operators import text, topics
from sourcetags.operators.profile import top_k
from sourcetags.session import saved
from sourcetags.sources.tables import read_events, read_table, spread


def _notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event rows' ids, version stamps and notes, spread for the regular-expression work."""
    return spread(read_events(spark, tables_dir).select("data_id", "timestamp", "notes"))


def clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned token lists of every note, one row per event row."""
    return text.clean_tokens_with(_notes(spark, tables_dir), read_table(spark, tables_dir, "stop_words"))


def dedup_corpus(spark: SparkSession, tables_dir: str, sizes: Observation | None = None) -> DataFrame:
    """One document per distinct non-empty cleaned token list.

    ``sizes`` receives the rows before deduplication, those with tokens, and the documents
    after it, once the result has been computed; counting them takes no pass of its own.
    """
    stops = read_table(spark, tables_dir, "stop_words")
    tokens = text.clean_tokens_with(_notes(spark, tables_dir), stops, keep=("data_id", "timestamp"))
    return text.dedup_lists(text.token_lists(tokens).observe(sizes or Observation("corpus sizes"), *text.corpus_sizes()))


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus counts of lemmatised word tokens, case kept."""
    return text.term_frequencies(_notes(spark, tables_dir), read_table(spark, tables_dir, "lemma_forms"))


_TOKENS_CTE = r"""
tok AS (SELECT unnest(regexp_extract_all(notes, '[\pL\pN_]+')) AS token FROM incidents WHERE notes IS NOT NULL)"""

TERM_FREQUENCIES_SQL = "WITH " + _TOKENS_CTE + """
SELECT coalesce(l.lemma, t.token) AS term, count(*) AS count
FROM tok t LEFT JOIN lemma_forms l ON l.form = t.token GROUP BY 1"""


def content_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of lemmatised content words, stop words removed: the word-cloud weights."""
    return text.term_frequencies(
        _notes(spark, tables_dir),
        read_table(spark, tables_dir, "lemma_forms"),
        read_table(spark, tables_dir, "stop_words"),
    )


CONTENT_TERM_FREQUENCIES_SQL = "WITH " + _TOKENS_CTE + """
SELECT coalesce(l.lemma, t.token) AS term, count(*) AS count
FROM tok t LEFT JOIN lemma_forms l ON l.form = t.token
WHERE lower(t.token) NOT IN (SELECT word FROM stop_words) GROUP BY 1"""


def top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen most frequent content terms."""
    return top_k(content_term_frequencies(spark, tables_dir), "term", 15)


TOP_TERMS_SQL = "WITH c AS (" + CONTENT_TERM_FREQUENCIES_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY count DESC, term) AS INTEGER) AS rank, term, count
FROM c ORDER BY count DESC, term LIMIT 15"""


def entity_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named-entity mentions per label from the phrase list."""
    return text.entity_label_counts(_notes(spark, tables_dir), read_table(spark, tables_dir, "entity_phrases"))


def cluster_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten groups of sources that write about similar things, with each source's mean word vector."""
    rows = spread(read_events(spark, tables_dir).select("source", F.coalesce("notes", F.lit("")).alias("notes")))
    texts = saved(text.clean_tokens_with(rows, read_table(spark, tables_dir, "stop_words"), keep=("source",)).select("source", "tokens"))
    vectors = saved(topics.source_vectors(texts, topics.token_vectors(texts)))
    return topics.group_sources(vectors).select("source_singular", "cluster", "vector")
