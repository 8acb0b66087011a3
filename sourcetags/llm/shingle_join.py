"""Joins documents whose sets of word n-grams have a high Jaccard similarity.

T-occurrence search: two similar sets share at least T shingles, so a similar document stands
on at least T of the inverted lists of a query's shingles. DivideSkip sets the longest lists
aside, merges the short ones through a heap, keeps documents that occur often enough there, and
looks these up in the long lists by binary search. A passage shared by many documents makes
long lists, which are then only probed, never walked.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sourcetags.llm.similar import classes

# Weighs a probe of a long list against a step in the merge of the short ones. In groups of more
# than MANY documents the lists are arrays: counting their entries is then cheap, probing isn't.
PROBE_COST = 0.01
PROBE_COST_MANY = 1.0
MANY = 128


def similar_to(lists: list[list[int]], n_query: int, sizes: list[int], percent: int) -> list[int]:
    """Documents whose Jaccard similarity with the query is at least ``percent`` hundredths.

    ``lists`` are the ascending inverted lists of the query's shingles that have any entry.
    """
    needed = -(-percent * n_query // 100)
    if len(lists) < needed:
        return []
    lists = sorted(lists, key=len, reverse=True)
    n_long = min(needed - 1, int(needed / (PROBE_COST * math.log2(len(lists[0]) + 1) + 1)))
    long, short = lists[:n_long], lists[n_long:]
    found = []
    for doc, entries in groupby(heapq.merge(*short)):
        shared = sum(1 for _ in entries)
        if shared < needed - n_long:
            continue
        # shared / (n_query + size - shared) >= percent / 100
        least = -(-percent * (n_query + sizes[doc]) // (100 + percent))
        for left, entries in zip(range(n_long, 0, -1), long, strict=True):
            if shared + left < least or shared >= least:
                break
            place = bisect_left(entries, doc)
            shared += place < len(entries) and entries[place] == doc
        if shared >= least:
            found.append(doc)
    return found


def similar_to_many(lists: list[np.ndarray], n_query: int, sizes: np.ndarray, percent: int) -> list[int]:
    """:func:`similar_to` over long lists, for all documents at a time."""
    needed = -(-percent * n_query // 100)
    if len(lists) < needed:
        return []
    lists = sorted(lists, key=len, reverse=True)
    n_long = min(needed - 1, int(needed / (PROBE_COST_MANY * math.log2(len(lists[0]) + 1) + 1)))
    shared = np.bincount(np.concatenate(lists[n_long:]))
    docs = np.flatnonzero(shared >= needed - n_long)
    shared, least = shared[docs], -(-percent * (n_query + sizes[docs]) // (100 + percent))
    for left, entries in zip(range(n_long, 0, -1), lists[:n_long], strict=True):
        possible = shared + left >= least
        docs, shared, least = docs[possible], shared[possible], least[possible]
        if not len(docs):
            return []
        shared += entries[np.minimum(np.searchsorted(entries, docs), len(entries) - 1)] == docs
    return docs[shared >= least].tolist()


def connect(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect every two of ``sets`` that a chain of similar sets connects.

    Each set is a query once, against those not reached so far; the inverted lists are built
    anew when half of their sets have been reached. The set with the most common shingles comes
    first: the original of a family of near copies reaches most of them at once.
    """
    sizes = np.array([len(s) for s in sets])
    waiting, reached, edges = set(range(len(sets))), [], []
    lists, first, indexed = {}, [], 0
    while waiting:
        if len(waiting) * 2 <= indexed or not indexed:
            lists, first = _inverted(sets, sorted(waiting))
            indexed = len(waiting)
        if reached:
            query = reached.pop()
        else:
            query = next(d for d in first if d in waiting)
            waiting.discard(query)
        own = [lists[s] for s in sets[query].tolist() if s in lists]
        search = similar_to_many if indexed > MANY else similar_to
        for doc in search(own, int(sizes[query]), sizes, percent):
            if doc in waiting:
                waiting.discard(doc)
                reached.append(doc)
                edges.append((query, doc))
    return edges


def _inverted(sets: list[np.ndarray], docs: list[int]) -> tuple[dict, list[int]]:
    """Ascending documents of every shingle, and the documents, those with the most common first."""
    shingles = np.concatenate([sets[d] for d in docs])
    counts = np.array([len(sets[d]) for d in docs])
    owner = np.repeat(docs, counts)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
    ends = np.append(starts[1:], len(owner))
    common = np.empty(len(owner))
    common[order] = np.repeat(ends - starts, ends - starts)
    first = np.argsort(-np.add.reduceat(common, np.cumsum(counts) - counts) / counts, kind="stable")
    owner = owner[order] if len(docs) > MANY else owner[order].tolist()
    lists = {s: owner[a:b] for s, a, b in zip(shingles[starts].tolist(), starts.tolist(), ends.tolist(), strict=True)}
    return lists, [docs[k] for k in first]


def similar_documents(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The class of each row of ``docs`` (``doc_id``, ``text``): see :func:`~sourcetags.llm.similar.classes`."""
    return classes(docs, size, percent, lambda sets: connect(sets, percent))


def one_of_each_class(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) with one row of each class of similar
    documents: that with the smallest id. Rows that repeat an id and its text count as one;
    documents without words resemble nothing and stay."""
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    place = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    found = classes(docs.select(place.alias("place"), "text"), size, percent, lambda sets: connect(sets, percent), key="place")
    kept = found.filter(F.col("place").eqNullSafe(F.col("component_id"))).select(F.col("place.doc_id").alias("_id"), F.col("place.text_key").alias("_key")).distinct()
    # Repeated rows go before the shuffle, as only the first of each is asked for.
    same = Window.partitionBy("doc_id", "_text_key").orderBy("doc_id")
    rows = keyed.withColumn("_copy", F.row_number().over(same)).filter("_copy = 1")
    return rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left_semi").select(*docs.columns)


def joined_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents linked by 3-word shingles at a Jaccard similarity of 0.9 or more.

    One row per document: number of distinct shingles, and the smallest id that it is linked with.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return similar_documents(docs, 3, 90).select("doc_id", "n_shingles", "component_id")
