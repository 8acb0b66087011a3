"""Text statistics over event notes: cleaned tokens, term and entity counts.

Cleaning is a chain of JVM regular-expression replacements on each note. Corpus
counts aggregate tokens first and only then join the small lookup tables (stop
words, lemma forms), so each join sees one row per distinct token, not per mention.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcetags.functions.columns import UNICODE_SPACE, WORD_CHAR
from sourcetags.operators import substrings

# Most entries a lookup list may hold when it is inlined into an expression.
MAX_LOOKUP = 100_000
# Most phrases inlined into one regular expression. The JVM tries the alternatives
# of an alternation one after another at every position, so the cost per note grows
# with the phrase count; past this many the exact join path is cheaper.
MAX_INLINE_PHRASES = 1_000
WORD_RUN = WORD_CHAR + "+"
_ELLIPSIS = "\\u2026"


def small_lookup(df: DataFrame, column: str, limit: int = MAX_LOOKUP) -> list[str] | None:
    """The distinct non-NULL values of a lookup column, sorted, or None when there are more than ``limit``."""
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(r[0] for r in rows)


def normalise_text(c: Column) -> Column:
    """Lower-case, drop '[...]' spans, one space per white-space run, drop ellipsis words,
    split hyphenated words, delete ASCII punctuation."""
    s = F.lower(c)
    s = F.regexp_replace(s, r"\[[^\]]*\]", "")
    s = F.regexp_replace(s, UNICODE_SPACE + "+", " ")
    s = F.regexp_replace(s, WORD_RUN + _ELLIPSIS + "|" + _ELLIPSIS, "")
    s = F.regexp_replace(s, f"(?<={WORD_CHAR})-(?={WORD_CHAR})", " ")
    s = F.regexp_replace(s, r"\p{Punct}", "")
    return s


def _note_words(text_col: str) -> Column:
    return F.array_remove(F.split(F.trim(normalise_text(F.col(text_col))), " +"), "")


def _plain_token(t: Column) -> Column:
    """Tokens kept before the stop-word test: not all digits, at least two characters."""
    return ~t.rlike(r"^\p{Nd}+$") & (F.length(t) >= 2)


def clean_tokens(
    events: DataFrame, stop_words: Sequence[str], text_col: str = "notes", keep: Sequence[str] = ("data_id",)
) -> DataFrame:
    """One row per non-NULL note: ``keep`` columns, the note and its cleaned tokens in order.

    Tokens that are stop words, all digits or shorter than two characters are
    dropped; the list may be empty.
    """
    stops = sorted(set(stop_words))

    def keep_token(t: Column) -> Column:
        # A literal IN list this long compiles to a hash-set lookup, not a scan.
        return _plain_token(t) & ~t.isin(stops) if stops else _plain_token(t)

    kept = F.filter(_note_words(text_col), keep_token)
    return events.where(F.col(text_col).isNotNull()).select(*keep, text_col, kept.alias("tokens"))


def clean_tokens_joined(
    events: DataFrame, stop_words: DataFrame, text_col: str = "notes", keep: Sequence[str] = ("data_id",)
) -> DataFrame:
    """:func:`clean_tokens` with the stop words as a table that is joined, not inlined.

    For stop-word lists too long to inline. Every row gets an id; each token carries it with its
    position through a left join to the stop words, and the kept tokens are gathered back in
    position order. The row's note and other columns go along with its first token only. A row
    whose tokens are all dropped keeps an empty list.
    """
    cols = [*keep, text_col]
    rows = (
        events.where(F.col(text_col).isNotNull())
        .select(F.monotonically_increasing_id().alias("_row"), F.struct(*cols).alias("_own"), F.col(text_col).alias("_text"))
        .select("_row", "_own", F.posexplode_outer(_note_words("_text")).alias("_pos", "_tok"))
        .select("_row", F.when(F.coalesce("_pos", F.lit(0)) == 0, F.col("_own")).alias("_own"), "_pos", "_tok")
    )
    stops = stop_words.where(F.col("word").isNotNull()).select(F.col("word").alias("_stop")).distinct()
    flagged = rows.join(stops, rows["_tok"] == stops["_stop"], "left")
    item = F.when(
        F.col("_tok").isNotNull() & F.col("_stop").isNull() & _plain_token(F.col("_tok")),
        F.struct("_pos", "_tok"),
    )
    lists = flagged.groupBy("_row").agg(F.first("_own", ignorenulls=True).alias("_own"), F.sort_array(F.collect_list(item)).alias("_t"))
    return lists.select("_own.*", F.transform("_t", lambda x: x["_tok"]).alias("tokens"))


def clean_tokens_with(
    events: DataFrame,
    stop_words: DataFrame,
    text_col: str = "notes",
    keep: Sequence[str] = ("data_id",),
    max_inline: int = MAX_LOOKUP,
) -> DataFrame:
    """:func:`clean_tokens` with a stop-word table: inlined up to ``max_inline`` words, joined beyond."""
    stops = small_lookup(stop_words, "word", max_inline)
    if stops is None:
        return clean_tokens_joined(events, stop_words, text_col, keep)
    return clean_tokens(events, stops, text_col, keep)


def token_lists(
    tokens: DataFrame, text_col: str = "notes", order: Sequence[str] = ("data_id", "timestamp")
) -> DataFrame:
    """One row per distinct token list, the empty one included: ``tokens``, ``n`` (rows holding
    it) and ``text`` (the text of its first row by ``order``, then text).

    ``min_by`` and ``count`` combine before the shuffle, so a note repeated in a
    third of all rows still sends one row per partition.
    """
    key = F.struct(*[F.col(c) for c in order], F.col(text_col))
    return tokens.groupBy("tokens").agg(
        F.count(F.lit(1)).alias("n"), F.min_by(F.col(text_col), key).alias("text")
    )


def corpus_sizes() -> list[Column]:
    """Aggregates over :func:`token_lists`: rows before deduplication, rows with tokens, and distinct non-empty lists."""
    return [
        F.sum("n").alias("rows_before"),
        F.sum(F.when(F.size("tokens") > 0, F.col("n")).otherwise(0)).alias("rows_with_tokens"),
        F.sum(F.when(F.size("tokens") > 0, 1).otherwise(0)).alias("rows_after"),
    ]


def dedup_lists(lists: DataFrame) -> DataFrame:
    """The deduplicated corpus from :func:`token_lists`: ``text, tokens`` per non-empty list."""
    return lists.where(F.size("tokens") > 0).select("text", "tokens")


def token_counts(events: DataFrame, text_col: str = "notes") -> DataFrame:
    """Occurrences of each maximal word-character run in the notes, case kept."""
    return (
        events.where(F.col(text_col).isNotNull())
        .select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(WORD_RUN), 0)).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def term_frequencies(
    events: DataFrame, lemmas: DataFrame, stop_words: DataFrame | None = None, text_col: str = "notes"
) -> DataFrame:
    """Counts per lemmatised term; with ``stop_words``, tokens whose lower case is a stop word go first.

    ``lemmas`` maps an exact, case-sensitive ``form`` to its ``lemma``; other tokens stay.
    """
    counts = token_counts(events, text_col)
    if stop_words is not None:
        stops = stop_words.select(F.col("word").alias("_stop")).distinct()
        counts = counts.join(stops, F.lower(counts["token"]) == stops["_stop"], "left_anti")
    forms = lemmas.select(F.col("form").alias("token"), "lemma")
    return (
        counts.join(forms, "token", "left")
        .groupBy(F.coalesce("lemma", "token").alias("term"))
        .agg(F.sum("count").cast("long").alias("count"))
    )


def phrase_pattern(phrases: Sequence[str]) -> str:
    """A regular expression matching any phrase, longest first, between non-word characters."""
    alts = "|".join("\\Q" + p + "\\E" for p in sorted(set(phrases), key=lambda p: (-len(p), p)))
    return f"(?<!{WORD_CHAR})(?:{alts})(?!{WORD_CHAR})"


def _label_counts(found: DataFrame, phrases: DataFrame) -> DataFrame:
    """Sum per label of ``found`` (``phrase, n``: mentions per matched phrase)."""
    return found.join(phrases.select("phrase", "label"), "phrase").groupBy("label").agg(
        F.sum("n").cast("long").alias("count")
    )


def entity_label_counts(
    events: DataFrame, phrases: DataFrame, text_col: str = "notes", max_inline: int = MAX_INLINE_PHRASES
) -> DataFrame:
    """Mentions per entity label from a (phrase, label) list, scanning notes left to right.

    At each position the longest phrase with word boundaries on both sides is taken
    and the scan resumes after it, so a phrase inside a longer match is not counted.
    Up to ``max_inline`` phrases are inlined into one JVM regular expression; a
    longer list goes through :func:`entity_label_counts_joined`. Matched texts are
    counted first and joined back to their labels afterwards. Empty phrases match
    nothing.
    """
    plist = small_lookup(phrases.where(F.col("phrase") != ""), "phrase", max_inline)
    if plist is None:
        return entity_label_counts_joined(events, phrases, text_col)
    if not plist:
        return phrases.select("label").limit(0).withColumn("count", F.lit(0).cast("long"))
    found = (
        events.where(F.col(text_col).isNotNull())
        .select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(phrase_pattern(plist)), 0)).alias("phrase"))
        .groupBy("phrase")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _label_counts(found, phrases)


def _is_word_char(c: Column) -> Column:
    return c.rlike(f"^{WORD_CHAR}$")


def entity_label_counts_joined(events: DataFrame, phrases: DataFrame, text_col: str = "notes", k: int = 4) -> DataFrame:
    """:func:`entity_label_counts` for phrase lists too long to inline, with the same matches.

    Identical notes are collapsed with their multiplicity. Every occurrence of every
    phrase with word boundaries on both sides is found by the exact substring join
    of :mod:`substrings`; then, per note, the occurrences sorted by start and longest
    first are folded left to right, keeping one when it starts after the last kept
    one ends: the same leftmost-longest, non-overlapping choice the regular
    expression makes. A note's candidates are bounded by its length.
    """
    docs = events.where(F.col(text_col).isNotNull()).groupBy(text_col).agg(F.count(F.lit(1)).alias("_n")).withColumn("_doc", F.md5(text_col))
    wanted = phrases.where(F.col("phrase").isNotNull() & (F.col("phrase") != "")).select("phrase").distinct()
    needles = substrings.keyed_needles(wanted, "phrase", k)
    hits = substrings.find_all(docs, text_col, needles, "phrase", substrings.needle_stats(wanted, "phrase", k))
    before, after = substrings.near(-1, 1), substrings.near(F.col("_len"), 1)
    bounded = ((F.col("start") == 1) | ~_is_word_char(before)) & (
        (F.col("start") + F.col("_len") > F.col("_size")) | ~_is_word_char(after))
    cands = hits.where(bounded).select(
        "_doc", "_n", F.struct(F.col("start").alias("s"), (-F.col("_len")).alias("neg_len"), F.col("phrase").alias("p")).alias("_c")
    )
    per_doc = cands.groupBy("_doc", "_n").agg(F.sort_array(F.collect_list("_c")).alias("_cs"))
    init = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("kept"))
    chosen = F.aggregate(
        "_cs",
        init,
        lambda acc, c: F.when(
            c["s"] > acc["end"],
            F.struct((c["s"] - c["neg_len"] - 1).alias("end"), F.concat(acc["kept"], F.array(c["p"])).alias("kept")),
        ).otherwise(acc),
    )
    found = (
        per_doc.select("_n", F.explode(chosen["kept"]).alias("phrase"))
        .groupBy("phrase")
        .agg(F.sum("_n").alias("n"))
    )
    return _label_counts(found, phrases)
