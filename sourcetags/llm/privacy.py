"""Finds personal data in texts, and the words that would give it away once it is removed.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. Each distinct one
is a protected entity. How strongly a word reveals an entity is estimated from the corpus: of
the texts that hold the word, the share p that hold it next to the entity leaves -log2(p) bits
of doubt about who is meant (the entity's information content less its pointwise mutual
information with the word). Words that leave at most ``DOUBT_BITS`` disclose it, and are
removed wherever they stand; the entities themselves are generalised to the name of their kind.
Most entities occur once or a few times, so p is smoothed instead of asking for many occurrences.

Everything runs as SQL expressions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcetags.session import saved

# Words on each side of an entity that count as next to it.
NEAR_WORDS = 5
NEAR_CHARS = 80
DOUBT_BITS = 0.5
# Texts without the entity that each word is taken to stand in besides those that were seen.
SMOOTHING = 0.25
# Disclosing words, or texts that hold some, that a broadcast may carry; more are joined by shuffle.
BROADCAST_ROWS = 200_000
# Matches whose places are summed up together.
BLOCK = 128

KINDS = ("email", "ip", "card", "phone")
# Possessive repetition never backtracks, so long runs neither overflow the stack nor take
# quadratic time; the look-behind starts a match only where its first run of characters starts.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Cheap conditions without which a text can't hold the kind.
HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
WORD = r"\p{L}+"
SPAN = "array<struct<start:int,end:int,value:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` in order, with their range of characters (end exclusive).

    Places are summed up within blocks of matches, then over the blocks, as an array that grows match
    by match is copied each time.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def add(state: Column, piece: Column) -> Column:
        begin = state["place"] + F.length(piece["between"])
        end = begin + F.length(piece["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("place"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def in_blocks(pieces: Column) -> Column:
        start = F.struct(F.lit(0).alias("place"), F.array().cast(SPAN).alias("spans"))
        firsts = F.sequence(F.lit(1), F.greatest(F.size(pieces), F.lit(1)), F.lit(BLOCK))
        return F.transform(firsts, lambda k: F.aggregate(F.slice(pieces, k, BLOCK), start, add))

    def moved(blocks: Column) -> Column:
        start = F.struct(F.lit(0).alias("place"), F.array().cast("array<int>").alias("places"))
        places = F.aggregate(
            blocks, start, lambda s, b: F.struct((s["place"] + b["place"]).alias("place"), F.concat(s["places"], F.array(s["place"])).alias("places")), lambda s: s["places"])
        return F.flatten(F.zip_with(blocks, places, lambda b, place: F.transform(b["spans"], lambda s: F.struct(
            (s["start"] + place).alias("start"), (s["end"] + place).alias("end"), s["value"].alias("value")))))

    pieces = F.filter(F.arrays_zip(between.alias("between"), found.alias("value")), lambda p: p["value"].isNotNull())
    return _with(_with(pieces, in_blocks), moved)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the check digit of a card number fits."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(F.reverse(digits), k, F.lit(1)).cast("int") * (F.lit(2) - k % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def entity_spans(text: Column) -> Column:
    """The personal data of one text, as one array of spans for each of :data:`KINDS`."""
    valid = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": lambda s: F.length(_digits(s["value"])).between(13, 19) & luhn(_digits(s["value"])),
        "phone": lambda s: F.length(_digits(s["value"])).between(9, 15),
    }
    none = F.array().cast(SPAN)
    return F.struct(*[
        F.when(text.rlike(HINTS[k]), F.filter(matches(text, PATTERNS[k]), valid[k])).otherwise(none).alias(k) for k in KINDS
    ])


def _all_spans(found: Column) -> Column:
    return F.flatten(F.array(*[found[k] for k in KINDS]))


def _words(text: Column) -> Column:
    """The distinct words of a text: runs of letters, in lower case."""
    return F.filter(F.array_distinct(F.split(F.lower(text), r"\P{L}+")), lambda w: w != "")


def _joined(large: DataFrame, small: DataFrame, on: str, how: str) -> DataFrame:
    """Joins a saved table, broadcast if a count shows that it is small."""
    return large.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, on, how)


def _discloses(texts: str) -> Column:
    """Whether ``together`` of ``texts`` texts leave too little doubt."""
    return F.log2((F.col(texts) + SMOOTHING) / F.col("together")) <= DOUBT_BITS


def disclosing_words(docs: DataFrame) -> DataFrame:
    """``(text_key, word)``: the words that reveal a protected entity, with a hash of each text
    that holds them. ``docs`` has ``text`` and ``found``. Copies of a text count once."""
    near = docs.filter(F.size(_all_spans(F.col("found"))) > 0).select("text", F.explode(F.array_distinct(_all_spans(F.col("found")))).alias("e"))
    before = F.split(F.lower(F.substring("text", F.greatest(F.lit(1), F.col("e.start") - NEAR_CHARS + 1), F.least(F.lit(NEAR_CHARS), F.col("e.start")))), r"\P{L}+")
    after = F.split(F.lower(F.substring(F.col("text"), F.col("e.end") + 1, F.lit(NEAR_CHARS))), r"\P{L}+")
    # The outermost piece may be part of a word.
    before = F.slice(F.reverse(before), 1, F.least(F.lit(NEAR_WORDS + 1), F.greatest(F.size(before) - 1, F.lit(0))))
    after = F.slice(after, 1, F.least(F.lit(NEAR_WORDS + 1), F.greatest(F.size(after) - 1, F.lit(0))))
    words = F.filter(F.array_distinct(F.concat(before, after)), lambda w: w != "")
    near = saved(near.select(F.xxhash64("text").alias("text_key"), F.lower("e.value").alias("entity"), F.explode(words).alias("word")))
    # A word next to many entities reveals none: the texts that have it next to any of them are
    # among those that hold it. This leaves out the common words before the texts are searched.
    beside_any = near.groupBy("word").agg(F.count_distinct("text_key").alias("beside_any"))
    together = saved(
        near.groupBy("entity", "word").agg(F.count_distinct("text_key").alias("together")).join(beside_any, "word")
        .filter(_discloses("beside_any")).groupBy("word").agg(F.max("together").alias("together"))
    )
    texts = docs.select(F.xxhash64("text").alias("text_key"), F.explode(_words(F.col("text"))).alias("word"))
    # Each text sets one of 64 bits, so a word stands in at least as many texts as it has bits.
    # Bits are combined before the shuffle, and few words are left whose texts must be listed.
    bits = F.bit_or(F.expr("shiftleft(1L, cast(pmod(text_key, 64) as int))"))
    searched = texts.join(F.broadcast(together), "word", "left_semi") if together.count() <= BROADCAST_ROWS else texts
    spread = searched.groupBy("word").agg(F.bit_count(bits).alias("at_least"))
    rare = saved(together.join(spread, "word").filter(_discloses("at_least")).select("word", "together"))
    holding = saved(_joined(texts, rare, "word", "inner").distinct())
    revealing = holding.groupBy("word", "together").agg(F.count("*").alias("texts")).filter(_discloses("texts"))
    return holding.join(revealing.select("word"), "word").select("text_key", "word")


def personal_data(docs: DataFrame, name: str = "found") -> DataFrame:
    """Adds ``name`` to ``docs``: a struct with the spans of each of :data:`KINDS` and of ``term``,
    the words that disclose one. Spans count characters, end exclusive; those of one kind never
    overlap. ``text`` null: it has none.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumn(name, entity_spans(text))
    holding = saved(
        disclosing_words(docs.select("text", F.col(name).alias("found")))
        .groupBy(F.col("text_key").alias("_text_key")).agg(F.collect_set("word").alias("_words"))
    )
    none = F.array().cast(SPAN)
    if holding.isEmpty():
        return docs.withColumn(name, F.col(name).withField("term", none))
    terms = F.filter(matches(text, WORD), lambda s: F.array_contains("_words", F.lower(s["value"])) & ~F.exists(
        _all_spans(F.col(name)), lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"])))
    return (
        _joined(docs.withColumn("_text_key", F.xxhash64("text")), holding, "_text_key", "left")
        .withColumn(name, F.col(name).withField("term", F.when(F.col("_words").isNotNull(), terms).otherwise(none)))
        .drop("_text_key", "_words")
    )


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data generalised to its kind (``<email>``) and disclosing words
    removed from ``text``. ``n_chars``, if there, is counted anew; other columns stay."""
    columns = docs.columns

    def replaced(kind: str, instead: str) -> Column:
        return F.transform(F.col("_found")[kind], lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(instead).alias("instead")))

    spans = F.array_sort(F.concat(*[replaced(k, f"<{k}>") for k in KINDS], replaced("term", "")))
    start = F.struct(F.lit(0).alias("place"), F.lit("").alias("text"))

    def put(state: Column, s: Column) -> Column:
        # A span inside or over the end of the one before it only extends that.
        new = s["start"] >= state["place"]
        kept = F.substring(F.col("text"), state["place"] + 1, F.greatest(s["start"] - state["place"], F.lit(0)))
        return F.struct(F.greatest(state["place"], s["end"]).alias("place"), F.concat(state["text"], kept, F.when(new, s["instead"]).otherwise("")).alias("text"))

    clean = F.aggregate(spans, start, put, lambda state: F.concat(state["text"], F.substring(F.col("text"), state["place"] + 1, F.length("text"))))
    docs = personal_data(docs, "_found").withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(F.col("text")))
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of all documents: counts by kind, a hash of the patterns' spans, and all spans.

    A span is written ``kind:start:end``; they are listed by kind, then start.
    """
    docs = personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))

    def written(kind: str) -> Column:
        return F.transform(F.col("found")[kind], lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    def listed(*kinds: str) -> Column:
        return F.array_join(F.concat(*map(written, kinds)), ",")

    return docs.select(
        "doc_id", *[F.size(F.col("found")[k]).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(*KINDS), 256).alias("base_sha256"), listed(*KINDS, "term").alias("spans"),
    )
