"""The stored vectors with the largest inner product, exactly.

Vectors are whole numbers.  Queries and candidates are dealt into blocks, and
each pair of blocks is searched in one task, so no task grows with the
table.  Inside it, candidates come longest first and in a basis in which
most of every product lies in the first dimensions (the singular vectors of
all rows).  The product of those dimensions, plus the lengths of what is left
(Cauchy-Schwarz), bounds the whole product: only candidates that can still
reach a query's best ``k`` are computed in full, and once the lengths alone
cannot reach them the search ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline.llm.texts import read_corpus
from surgeline.plans.io import write_and_read

QUERY_BLOCK = 4_096
CANDIDATE_BLOCK = 65_536
#: Candidates looked at together.
TILE = 1_024


def whole_vector(vector: Column | str, scale: int) -> Column:
    """floor(scale * x) of each component; null if the vector is null or has a null, infinite or NaN component."""
    column = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths, numbers = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = numbers
    return rows


def main_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal basis of the vectors' space, the direction with most of their length first.

    Each task sends one matrix of ``width`` by ``width`` numbers.
    """
    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch["vector"], width).astype(float)
            total += rows.T @ rows
        yield pa.record_batch({"i": np.repeat(np.arange(width), width), "j": np.tile(np.arange(width), width),
                               "x": total.ravel()})

    summed = vectors.select("vector").mapInArrow(squares, "i long, j long, x double").groupBy("i", "j").agg(F.sum("x").alias("x"))
    gram = np.zeros((width, width))
    for r in summed.collect():
        gram[r["i"], r["j"]] = r["x"]
    return np.linalg.svd(gram)[0]


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, basis: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of the query, id, score) of each query's ``k`` largest products with vectors of another id."""
    length = np.sqrt((vectors.astype(float) ** 2).sum(1))
    order = np.lexsort((ids, -length))
    ids, vectors, length = ids[order], vectors[order], length[order]
    turned, others = queries @ basis, vectors @ basis
    head = int(np.searchsorted(np.cumsum((others ** 2).sum(0)), 0.8 * (length ** 2).sum())) + 1
    reach, rest = np.sqrt((turned ** 2).sum(1)), np.sqrt((turned[:, head:] ** 2).sum(1))
    others_rest = np.sqrt((others[:, head:] ** 2).sum(1))
    least = np.full(len(queries), -np.inf)  # score that the k-th best has so far
    best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    start, tile = 0, 8 * k
    while start < len(ids):
        end, slack = start + tile, 1e-6 * (1 + reach * length[start])  # for rounding
        able = np.flatnonzero(reach * length[start] + slack >= least)
        if not len(able):
            break
        bound = turned[able, :head] @ others[start:end, :head].T
        bound += rest[able, None] * others_rest[None, start:end]
        q, v = np.nonzero(bound >= (least - slack)[able, None])
        q, v = able[q], v + start
        other = query_ids[q] != ids[v]
        q, v = q[other], v[other]
        score = np.concatenate([np.einsum("ij,ij->i", queries[q[i:i + 100_000]], vectors[v[i:i + 100_000]])
                                for i in range(0, len(q), 100_000)] or [np.empty(0, np.int64)])
        good = score >= least[q]
        best = tuple(np.concatenate(x) for x in zip(best, (q[good], ids[v[good]], score[good])))
        order = np.lexsort((best[1], -best[2], best[0]))
        best = tuple(x[order] for x in best)
        place = np.arange(len(order)) - np.searchsorted(best[0], best[0])
        last = place == k - 1
        least[best[0][last]] = best[2][last]
        best = tuple(x[place < k] for x in best)
        start, tile = end, TILE
    return best


def nearest(vectors: DataFrame, is_query: Column, k: int, query_block: int = QUERY_BLOCK,
            candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` largest products of each query; ties go to the smaller id.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers.
    Rows with a null in either take no part.  Of rows that share an id the
    one with the largest vector counts, and no row is its own answer.
    Missing components of shorter vectors count as zero.
    """
    spark = vectors.sparkSession
    known = (vectors.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
             .groupBy("vec_id").agg(F.max("vector").alias("vector")))
    known = write_and_read(spark, known.withColumn("is_query", is_query), "vectors")
    n, n_queries, width = known.agg(F.count(F.lit(1)), F.count_if("is_query"),
                                    F.greatest(F.max(F.size("vector")), F.lit(1))).first()
    basis = main_directions(known, width)
    blocks, query_blocks = 1 + n // candidate_block, 1 + n_queries // query_block
    dealt = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    candidates = known.select("vec_id", "vector", dealt(1, blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = (known.filter("is_query").select("vec_id", "vector", dealt(2, query_blocks).alias("query_block"),
                                               every(blocks).alias("block")))

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        names = asked["vec_id"].to_numpy()
        q, ids, score = best_products(names, _matrix(asked["vector"], width), stored["vec_id"].to_numpy(),
                                      _matrix(stored["vector"], width), basis, k)
        return pa.table({"query_id": names[q], "vec_id": ids, "score": score})

    keys = ["query_block", "block"]
    found = (queries.groupBy(*keys).cogroup(candidates.groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_query)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest stored vectors of every fiftieth embedding, by inner products of 1/256 steps."""
    vectors = read_corpus(spark, base_dir, "embeddings").select("vec_id", whole_vector("embedding", 256).alias("vector"))
    return nearest(vectors, F.col("vec_id") % 50 == 0, 5)
