"""Near-duplicate texts by SimHash, found by exact tiled comparison.

Fingerprints within ``radius`` bits of each other are linked.  Of
``radius + agree`` blocks of bits at least ``agree`` are equal in such a
pair, so fingerprints are grouped by every choice of that many blocks.  In
each group they are sorted by the number of their set bits and cut into
tiles.  Tiles are compared whole, with numpy's exclusive-or and bit counts,
and tile pairs whose bit counts lie further apart than the radius are
skipped.  No link is missed and none is approximate.

Equal fingerprints count once, and a group beyond ``GROUP_ROWS`` is cut into
slices that meet pairwise in separate tasks, so no task holds a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.llm.components import connected_components
from surgeline.llm.texts import read_corpus, slices, utf8
from surgeline.plans.io import write_and_read

SHINGLE = 4
RADIUS = 4
TILE = 256
GROUP_ROWS = 50_000

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles, repeats included; zero if it has no words."""
    words = text.lower().split()  # of bytes: A-Z only, and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = max(len(words) - shingle + 1, 1)
    parts = map(joined.__getitem__, map(slice, starts[:n].tolist(), (ends[-n:] - 1).tolist()))
    hashes = np.fromiter(map(_hash, parts), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 4096):
        bits = np.unpackbits(hashes[i:i + 4096].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def simhash(text: Column | str, shingle: int = SHINGLE) -> Column:
    """64-bit SimHash as a signed long.  A null text counts as empty and has the fingerprint zero."""
    @F.arrow_udf("long")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in slices(texts):
            found = [fingerprint(t or b"", shingle) for t in utf8(part)]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return of(text)


def _linked(prints: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Of rows sorted by group and bit count, each linked fingerprint with the first of its component."""
    n = len(prints)
    counts = np.bitwise_count(prints).astype(np.int64)
    root = np.arange(n)
    for i in range(0, n, TILE):
        last = min(i + TILE, n) - 1
        for j in range(i, n, TILE):
            if j > i and (groups[j] != groups[last] or
                          groups[i] == groups[last] and counts[j] - counts[last] > radius):
                break
            near = np.bitwise_count(prints[i:last + 1, None] ^ prints[None, j:j + TILE]) <= radius
            a, b = np.nonzero(near)
            a, b = root[a + i], root[b + j]
            while (apart := a != b).any():
                a, b = a[apart], b[apart]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (up := root[root]).tobytes() != root.tobytes():
                    root = up
                a, b = root[a], root[b]
    linked = np.flatnonzero(root != np.arange(n))
    return prints[linked], prints[root[linked]]


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within the groups of one partition, a few whole groups at a time."""
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    rows = 0

    def links(groups: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = _linked(prints.view(np.uint64), groups, radius)
        return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        kept.append((batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()))
        rows += batch.num_rows
        if rows >= 50_000:
            groups, prints = (np.concatenate(x) for x in zip(*kept))
            others = np.flatnonzero(groups != groups[-1])
            cut = int(others[-1]) + 1 if len(others) else 0
            if cut:
                yield links(groups[:cut], prints[:cut])
            kept, rows = [(groups[cut:], prints[cut:])], len(groups) - cut
    if kept:
        yield links(*(np.concatenate(x) for x in zip(*kept)))


def near_links(prints: DataFrame, radius: int = RADIUS, agree: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    Not every close pair is listed, but each is joined by a path of links.
    """
    edges = [64 * i // (radius + agree) for i in range(radius + agree + 1)]
    masks = [sum(((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in chosen)
             for chosen in combinations(range(radius + agree), agree)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    grouped = prints.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m))
                                                                  for m in signed])).alias("choice", "blocks"))
    large = (grouped.groupBy("choice", "blocks").count().filter(F.col("count") > GROUP_ROWS)
             .withColumn("slices", F.ceil(F.col("count") / GROUP_ROWS).cast("int")).drop("count"))
    pieces = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), pieces)
    cells = (grouped.join(large, ["choice", "blocks"], "left")
             .withColumn("other", F.explode(F.sequence(F.lit(0), pieces - 1)))
             .select(F.xxhash64("choice", "blocks", F.least(own, "other"), F.greatest(own, "other")).alias("cell"),
                     "fingerprint"))
    return (cells.repartition("cell").sortWithinPartitions("cell", F.bit_count("fingerprint"))
            .mapInArrow(partial(_compare, radius=radius), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  It is null only where no linked row has an id.  Texts without
    words share the fingerprint zero and are linked like any others.
    """
    spark = docs.sparkSession
    rows = write_and_read(spark, docs.select("doc_id", simhash("text", shingle).alias("fingerprint")), "simhash")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    members = connected_components(near_links(distinct.select("fingerprint"), radius))
    linked = distinct.join(members, F.col("fingerprint") == F.col("node"))
    firsts = linked.groupBy("root").agg(F.min("first").alias("of_component"))
    found = members.join(firsts, "root").select(F.col("node").alias("fingerprint"), "of_component")
    classes = (distinct.join(found, "fingerprint", "left")
               .select("fingerprint", F.coalesce("of_component", "first").alias("component_id")))
    return rows.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = near_duplicates(read_corpus(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
