"""Odd texts for the tests of the text operators. All of them are made up."""

import random

from pyspark.sql import functions as F

TEXTS = "doc_id bigint, text string, lang string, n_chars int"


def words(seed: int, n: int) -> str:
    """``n`` invented words, the same for the same seed."""
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choice("abdeiklmnorstuvé") for _ in range(chosen.randint(2, 8))) for _ in range(n))


def odd_texts() -> list[tuple]:
    """Null, empty and blank texts, a null id, repeated rows, equal texts and a very long one."""
    texts = [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, words(5, 60)), (5, words(5, 60)), (6, words(5, 60)),
        (None, words(7, 40)), (8, words(8, 30_000)), (9, "x" * 50_000), (10, "\U0001f600 " + words(10, 20)),
    ]
    return [(i, t, None if i == 4 else "en", len(t or "")) for i, t in texts]


def frame(spark, rows: list[tuple]):
    """Documents with columns whose names an operator might use itself."""
    full = [(*r, *("en", len(r[1] or ""))[: 4 - len(r)]) if len(r) < 4 else r for r in rows]
    return spark.createDataFrame(full, TEXTS).withColumns({n: F.lit("own") for n in ("size", "shard", "score", "length", "part", "n", "found", "word", "band")})
