"""The documents that match each query's words best.

Documents are indexed in segments: the lists of documents that hold a query
term, with how often.  A query is answered in each segment by a mix of two
ways to read these lists:

1. The short lists are read term at a time.  Their scores are summed into one
   list of documents, with the largest sum as its bound.
2. That list and the long lists are read document at a time, a stretch of
   documents after another.  The lists with the smallest bounds, which even
   together cannot lift a document to the ``k`` best found so far, bring up
   no documents of their own; they are only looked up for documents that the
   other lists bring up and that can still make it.

Scores are whole numbers, so any order of summing gives the same result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline.llm.texts import plain_words, read_corpus, slices, utf8
from surgeline.plans.io import write_and_read

#: Characters of queries answered in one pass over the documents; the queries of a pass are broadcast.
PART_CHARS = 5_000_000
#: Lists with at most this share of a segment's documents are summed first.
SHORT = 1 / 16
#: Documents looked at together.
STRETCH = 1_024

Lists = dict[int, tuple[np.ndarray, np.ndarray]]
_SEGMENT = pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("terms", pa.list_(pa.int32())),
                      ("docs", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))])


def _segments(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Documents with their number of words, and the (term, document, times) lists of the given terms."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 8_000, 16_000_000):
            words = [plain_words(t or b"") for t in utf8(part["text"])]
            lengths = np.array([len(w) for w in words], np.int64)
            numbers = np.concatenate([np.fromiter(map(shared.value.get, w, repeat(0)), np.int64, len(w)) for w in words])
            keys = numbers << 32 | np.repeat(np.arange(len(words)), lengths)
            keys, times = np.unique(keys[numbers > 0], return_counts=True)
            yield pa.record_batch({"doc_ids": [part["doc_id"].to_pylist()], "lengths": [lengths],
                                   "terms": [keys >> 32], "docs": [keys & 0xFFFFFFFF], "times": [times]}, _SEGMENT)

    return docs.select("doc_id", "text").mapInArrow(
        index, "doc_ids array<long>, lengths array<long>, terms array<int>, docs array<int>, times array<long>")


def _best(docs: np.ndarray, scores: np.ndarray, names: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest scores with their documents, ties by name."""
    if len(docs) > k:
        least = np.partition(scores, -k)[-k]
        docs, scores = docs[scores >= least], scores[scores >= least]
    order = np.lexsort((names[docs], -scores))[:k]
    return docs[order], scores[order]


def _looked_up(documents: np.ndarray, scores: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The score of each wanted document in a sorted list, or 0."""
    at = np.searchsorted(documents, wanted)
    at[at == len(documents)] = 0
    return np.where(documents[at] == wanted, scores[at], 0)


def search_segment(lists: Lists, query: list[int], names: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents of a segment, with their scores, for a query given as terms.

    ``lists`` holds for each term the documents with it, ascending, and what
    it adds to the score of each.  ``names`` orders documents of equal score.
    """
    found = [lists[t] for t in query if t in lists]
    short = [x for x in found if len(x[0]) <= SHORT * len(names)]
    cursors = [x for x in found if len(x[0]) > SHORT * len(names)]
    if short:
        documents, place = np.unique(np.concatenate([d for d, _ in short]), return_inverse=True)
        sums = np.zeros(len(documents), np.int64)
        np.add.at(sums, place, np.concatenate([s for _, s in short]))
        cursors.append((documents, sums))
    cursors.sort(key=lambda x: int(x[1].max()))
    bounds = np.cumsum([0, *(int(s.max()) for _, s in cursors)])  # of all lists before each
    best, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
    for start in range(0, len(names), STRETCH):
        first = int(np.searchsorted(bounds, least, "left")) - 1  # the lists before it cannot reach ``least`` together
        if first >= len(cursors):
            break
        spans = [(d, s, *np.searchsorted(d, (start, start + STRETCH)).tolist()) for d, s in cursors[first:]]
        total = np.zeros(STRETCH, np.int64)
        for documents, gains, a, b in spans:
            total[documents[a:b] - start] += gains[a:b]
        wanted = np.flatnonzero(total)
        total = total[wanted]
        for i in reversed(range(first)):
            able = total + bounds[i + 1] >= least
            wanted, total = wanted[able], total[able]
            total += _looked_up(*cursors[i], wanted + start)
        able = total >= least
        if able.any():
            best, scores = _best(np.concatenate((best, wanted[able] + start)), np.concatenate((scores, total[able])), names, k)
            if len(best) == k:
                least = int(scores[-1])
    return best, scores


def _search_part(docs: DataFrame, items: list[tuple[int | None, bytes]], k: int) -> DataFrame:
    """Best documents of each segment for the given queries, all in one pass over the texts."""
    spark = docs.sparkSession
    terms: dict[bytes, int] = {}
    queries: dict[int | None, set[int]] = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms.setdefault(w, len(terms) + 1) for w in plain_words(text))
    segments = write_and_read(spark, _segments(docs, terms), "segments")
    n_docs, n_words = (segments.select(F.explode("lengths").alias("n")).agg(
        F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first())
    weights = np.zeros(len(terms) + 1, np.int64)
    for r in segments.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[r["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))
    shared = spark.sparkContext.broadcast((weights, [(item, sorted(found)) for item, found in queries.items()]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = shared.value
        for segment in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            ids, lengths, of, documents, times = (segment[c].flatten() for c in ("doc_ids", "lengths", "terms", "docs", "times"))
            lengths, of, documents, times = (x.to_numpy() for x in (lengths, of, documents, times))
            names = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
            norm = 50 + 50 * lengths * n_docs // max(n_words, 1)
            gains = weights[of] * (1_000_000_000 * times // (1000 * times + 20 * norm[documents]))
            edges = np.flatnonzero(np.diff(of, prepend=0, append=len(weights)))
            lists = {int(of[a]): (documents[a:b].astype(np.int64), gains[a:b]) for a, b in zip(edges, edges[1:])}
            answers = [(item, *search_segment(lists, query, names, k)) for item, query in queries]
            if not answers:  # a part of the queries may be empty
                return
            counts = [len(best) for _, best, _ in answers]
            best = np.concatenate([best for _, best, _ in answers])
            yield pa.record_batch({
                "item_id": pa.array([item for item, _, _ in answers], pa.int64()).take(pa.array(np.repeat(np.arange(len(counts)), counts))),
                "doc_id": ids.take(pa.array(best)), "score": np.concatenate([scores for _, _, scores in answers])})

    return segments.mapInArrow(search, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int, part_chars: int = PART_CHARS) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` best documents for the words of each item.

    A term's weight falls with the number of documents that hold it, and its
    repeats in a document count less and less, the more so in a long one.
    Rows that share an item id are one item with the words of all.  Null
    texts have no words.  Repeated documents are ranked like others; those
    without an id come last among equal scores.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(F.col("text").isNotNull())
    chars = items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    parts = 1 + chars // part_chars
    found = None
    for k_part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k_part).collect()
        part = _search_part(docs, [(r["item_id"], r["text"].encode()) for r in rows], k)
        found = found.unionByName(part) if found else part
    by_item = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(by_item)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty documents that come closest to each benchmark item, to look for sources and paraphrases."""
    return search_documents(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"), 50)
