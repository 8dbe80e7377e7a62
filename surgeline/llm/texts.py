"""Words of texts, and the helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline.sources.tables import table_path

#: ASCII white space: a word is what stands between.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Everything in ASCII but digits and letters becomes a space; A-Z become a-z.
_PLAIN = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
               for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Words of ASCII letters, digits and any other characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(_PLAIN).split()


def utf8(column: pa.Array) -> list[bytes | None]:
    """A string column as UTF-8 bytes; null stays null."""
    return column.cast(pa.binary()).to_pylist()


def lower_utf8(column: pa.Array) -> list[bytes | None]:
    """As ``utf8``, with letters of every script lower-cased."""
    return pc.utf8_lower(column).cast(pa.binary()).to_pylist()


def slices(batches: Iterator[Any], rows: int = 500, size: int = 4_000_000) -> Iterator[Any]:
    """Shorter Arrow batches or arrays, of at most ``rows`` rows and, unless one row is longer, ``size`` bytes."""
    for batch in batches:
        start = 0
        while start < len(batch):
            n = rows
            while n > 1 and batch.slice(start, n).nbytes > size:
                n //= 2
            yield batch.slice(start, n)
            start += n


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the corpus tables under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def is_held_out(doc_id: Column | str) -> Column:
    """A fifth of all documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"))
                      % 5 == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int) -> DataFrame:
    """Texts with their 0/1 label to fit a classifier on.

    At most ``per_class`` documents of each class, drawn by a hash of their
    id from those that are not held out and have at most ``max_chars``
    characters.  A class without such texts gives long ones, whole but fewer:
    about 100 times ``max_chars`` together.  So the sample fits in memory
    however large the tables are.  Of documents that share an id one counts.
    """
    known = (labels.filter(F.col(label).isNotNull() & ~is_held_out("doc_id"))
             .groupBy("doc_id").agg(F.max(label).alias("_label")))
    sized = (docs.filter(F.col("text").isNotNull()).select("doc_id", F.length("text").cast("long").alias("_chars"))
             .join(known, "doc_id").withColumn("_long", F.col("_chars") > max_chars))
    order = ["_long", F.xxhash64("doc_id"), "doc_id", "_chars"]
    draw = lambda c: sized.filter(F.col("_label") == c).orderBy(*order).limit(per_class)
    by_class = Window.partitionBy("_label")
    before = F.coalesce(F.sum("_chars").over(by_class.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    picked = (draw(0).unionByName(draw(1)).withColumns({"_before": before, "_only_long": F.min("_long").over(by_class)})
              .filter(~F.col("_long") | F.col("_only_long") & (F.col("_before") < 100 * max_chars)))
    return (docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", "_chars", "_label")), "doc_id")
            .filter(F.length("text") == F.col("_chars")).dropDuplicates(["doc_id"])
            .select("text", F.col("_label").alias("label")))
