"""Packing of tokenised documents into sequences of equal capacity.

Only the number of documents of each length matters to the packing, at most
``capacity`` numbers, so the plan is made on the driver however many
documents there are:

1. Dominance reduction.  Sets that provably belong to some best packing are
   fixed for good: two lengths that fill a sequence exactly, a length that
   nothing else fits beside, and a length beside which only one more fits,
   with the longest that does.
2. What is left goes, longest first, where it fits best.

Documents of one length are then dealt to its places in the plan in parallel.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline.llm.texts import read_corpus, slices
from surgeline.llm.tokens import shared_encoder, tokenizer_file
from surgeline.plans.io import write_and_read

CAPACITY = 2048
#: Pieces of one length are numbered in shares of about so many, as it may be the length of most pieces.
SHARE_ROWS = 100_000


@dataclass(frozen=True)
class Bins:
    """``count`` sequences with the same contents: (length, copies) in order."""

    contents: tuple[tuple[int, int], ...]
    count: int


def _fix_dominant(left: dict[int, int], capacity: int) -> list[Bins]:
    """Take sets out of ``left`` that some best packing is sure to hold."""
    fixed = []

    def fix(length: int, other: int | None, count: int) -> None:
        parts = ((length, 2),) if length == other else ((length, 1), (other, 1)) if other else ((length, 1),)
        fixed.append(Bins(parts, count))
        for part, copies in parts:
            left[part] -= copies * count
            if not left[part]:
                del left[part]

    for length in sorted(left, reverse=True):
        other = capacity - length
        if length in left and other in left and (other != length or left[length] > 1):
            fix(length, other, left[length] // 2 if other == length else min(left[length], left[other]))
    for length in sorted(left, reverse=True):
        while left.get(length):
            left[length] -= 1  # what is left beside one of this length
            beside = sorted(x for x, n in left.items() if n)
            left[length] += 1
            smallest = [x for x in beside[:2] for _ in range(min(left[x] - (x == length), 2))][:2]
            room = capacity - length
            if not smallest or smallest[0] > room:
                fix(length, None, left[length])
            elif len(smallest) == 1 or sum(smallest) > room:
                best = max(x for x in beside if x <= room)
                fix(length, best, left[length] // 2 if best == length else min(left[length], left[best]))
            else:
                return fixed
    return fixed


def _best_fit(left: dict[int, int], capacity: int) -> list[Bins]:
    """Longest first, each where the least room stays; equal sequences are handled together."""
    by_room: dict[int, list[Bins]] = defaultdict(list)
    for length in sorted(left, reverse=True):
        todo = left[length]
        while todo:
            room = min((r for r, bins in by_room.items() if r >= length and bins), default=capacity)
            fit = room // length
            bins = by_room[room].pop() if by_room[room] else Bins((), -(-todo // fit))
            full = min(bins.count, todo // fit)
            rest = min(todo - full * fit, fit - 1) if full < bins.count else 0
            for copies, count in ((fit, full), (rest, 1)):
                if copies and count:
                    by_room[room - copies * length].append(Bins((*bins.contents, (length, copies)), count))
            todo -= full * fit + rest
            if unused := bins.count - full - bool(rest):
                by_room[room].append(Bins(bins.contents, unused))
    return [b for bins in by_room.values() for b in bins if b.contents]


def plan_bins(lengths: dict[int, int], capacity: int = CAPACITY) -> list[Bins]:
    """Sequences that hold ``lengths`` (length: number of pieces), each from 1 to ``capacity``."""
    left = {length: n for length, n in lengths.items() if n}
    if left and not 1 <= min(left) <= max(left) <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    return _fix_dominant(left, capacity) + _best_fit(left, capacity)


def _places(plan: list[Bins]) -> np.ndarray:
    """Rows (length, number of its first piece, copies in a sequence, first sequence, offset), sorted."""
    rows, dealt, sequence = [], defaultdict(int), 0
    for bins in plan:
        offset = 0
        for length, copies in bins.contents:
            rows.append((length, dealt[length], copies, sequence, offset))
            dealt[length] += copies * bins.count
            offset += copies * length
        sequence += bins.count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, key: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, by their ``length``.

    ``key`` names columns that tell most pieces apart; repeated rows are
    packed like others.
    """
    spark = pieces.sparkSession
    share, number = "_share", "_number"
    pieces = write_and_read(spark, pieces, "pieces")
    shares = 1 + pieces.count() // SHARE_ROWS
    pieces = pieces.withColumn(share, F.pmod(F.xxhash64(*key), F.lit(shares)))
    counts = pieces.groupBy("length", share).count()
    plan = plan_bins({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()},
                     capacity)
    places = spark.sparkContext.broadcast(_places(plan))
    before = Window.partitionBy("length").orderBy(share).rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", share, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    numbered = pieces.withColumn(number, F.row_number().over(Window.partitionBy("length", share).orderBy(*key)) - 1)

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        table, length, n = places.value, lengths.to_numpy(), numbers.to_numpy()
        at = np.searchsorted(table[:, 0] * (1 << 48) + table[:, 1], length * (1 << 48) + n, "right") - 1
        _, start, copies, sequence, offset = table[at].T
        return pa.StructArray.from_arrays([pa.array(sequence + (n - start) // copies),
                                           pa.array(offset + (n - start) % copies * length)], ["sequence_id", "offset"])

    return (numbered.join(first, ["length", share])
            .withColumn("_place", place(F.col("length"), F.col(number) + F.col("_first")))
            .select(*[c for c in pieces.columns if c != share], "_place.sequence_id", "_place.offset"))


def token_pieces(text: Column | str, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> Column:
    """Array of (piece, start, length, ids) of a text with its end mark; null texts count as empty.

    Texts over ``capacity`` are cut so that all pieces but the first are
    full.  ``ids`` are little-endian unsigned 32-bit numbers.
    """
    end = end_id.to_bytes(4, "little")
    kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]))

    @F.arrow_udf("array<struct<piece:int,start:long,length:long,ids:binary>>")
    def cut(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared_encoder(tokenizer)
        for part in slices(texts, 1000, 4_000_000):
            rows = []
            for ids in (ids + end for ids in encoder.encode_array(part).to_pylist()):
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows.append([(i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))])
            yield pa.array(rows, kind)

    return cut(text)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The ids of each whole sequence, from packed pieces that still carry their ``ids``."""
    return (packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("p"))
            .select("sequence_id", F.aggregate("p", F.lit(b""), lambda joined, x: F.concat(joined, x["ids"])).alias("ids")))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Where each piece of each document stands in the packed sequences, with a checksum of its ids."""
    pieces = (docs.select("doc_id", F.explode(token_pieces("text", tokenizer, end_id, capacity)).alias("p"))
              .select("doc_id", "p.piece", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32")))
    return pack_pieces(pieces, ["doc_id", "piece"], capacity)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(read_corpus(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
