"""Boilerplate by the frequency of lines across documents.

Lines are normalised and hashed.  A line that stands in more than
``HOST_SHARE`` of a host's documents, and in more than ``FEW_DOCUMENTS``, is
boilerplate: it is removed from all of them but the first, so nothing is lost
altogether.  Documents that keep too few of their words are rejected.

Every copy of a text counts as a document, but its lines are compared only
once.  A null text has no lines; a null host is a host of its own.  Counting
works on hashes only, so a line shared by a third of all documents is summed
before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from surgeline.llm.texts import WHITE_SPACE, read_corpus, slices, utf8
from surgeline.plans.io import write_and_read

HOST_SHARE = 0.1
FEW_DOCUMENTS = 5
LEAST_SHARE = 0.3
WINDOW = 8

_SYMBOLS = b"#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside any window of ``window`` words that the text holds more than once."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(window):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n]
    order = np.argsort(total)
    same = total[order[1:]] == total[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    edges[again] += 1
    edges[again + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def line_facts(text: bytes) -> dict:
    """Counts of a text and the hashes and word counts of its normalised lines.

    The lines' hashes keep their order; lines without a word are null.
    """
    words = text.split()
    lines = text.split(b"\n")
    split = [x.lower().split() for x in lines]
    worded = [x for x, w in zip(lines, split) if w]
    visible = text.translate(None, WHITE_SPACE)
    return {"n_words": len(words), "word_chars": len(visible.decode()),
            "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
            "n_dup_lines": len(worded) - len(set(worded)), "n_repeat_words": repeated_words(words),
            "text_hash": xxhash.xxh64_intdigest(text) - (1 << 63),
            "lines": [xxhash.xxh64_intdigest(b" ".join(w)) - (1 << 63) if w else None for w in split],
            "line_words": [len(w) for w in split]}


_FACTS = pa.struct([*((c, pa.int64()) for c in _COUNTS), ("text_hash", pa.int64()), ("lines", pa.list_(pa.int64())),
                    ("line_words", pa.list_(pa.int32()))])


@F.arrow_udf(from_arrow_type(_FACTS))
def _facts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for part in slices(texts):
        yield pa.array([line_facts(t or b"") for t in utf8(part)], _FACTS)


def boilerplate_lines(docs: DataFrame, host: str, host_share: float = HOST_SHARE,
                      few_documents: int = FEW_DOCUMENTS, least_share: float = LEAST_SHARE) -> DataFrame:
    """One row per row of ``docs``: its id, host, counts, ``removed`` line numbers and whether it is ``depleted``."""
    spark = docs.sparkSession
    texts = write_and_read(spark, docs.select("doc_id", F.col(host).alias("host"), _facts("text").alias("f"))
                           .select("doc_id", "host", "f.*", F.monotonically_increasing_id().alias("row")), "lines")
    # The lines of a host's equal texts are looked at once; ``first`` is the document that may keep them.
    different = (texts.groupBy("host", "text_hash")
                 .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"),
                      F.count(F.lit(1)).alias("copies"), F.first("lines").alias("lines"),
                      F.first("line_words").alias("line_words")))
    hosts = texts.groupBy(F.col("host").alias("_host")).agg(F.count(F.lit(1)).alias("of_host"))
    common = (different.select("host", "first", "copies", F.explode(F.array_distinct("lines")).alias("line"))
              .filter(F.col("line").isNotNull()).groupBy("host", "line")
              .agg(F.sum("copies").alias("documents"), F.min("first").alias("owner"))
              .filter(F.col("documents") > few_documents)
              .join(hosts, F.col("host").eqNullSafe(F.col("_host")))
              .filter(F.col("documents") > host_share * F.col("of_host"))
              .select("_host", F.col("line").alias("_line"), F.col("owner.row").alias("owner")))
    lines = (different.select("host", "text_hash", F.col("first.row").alias("first"),
                              F.posexplode(F.arrays_zip("lines", "line_words")).alias("number", "line"))
             .select("host", "text_hash", "first", "number", "line.lines", "line.line_words"))
    foreign = F.col("owner") != F.col("first")
    gone = (lines.join(common, F.col("host").eqNullSafe(F.col("_host")) & (F.col("lines") == F.col("_line")))
            .groupBy(F.col("host").alias("_host"), F.col("text_hash").alias("_text"), "first")
            .agg(F.struct(F.sort_array(F.collect_list("number")).alias("removed"),
                          F.sum("line_words").alias("lost")).alias("of_copies"),
                 F.struct(F.sort_array(F.collect_list(F.when(foreign, F.col("number")))).alias("removed"),
                          F.sum(F.when(foreign, F.col("line_words"))).alias("lost")).alias("of_first")))
    return (texts.join(gone, F.col("host").eqNullSafe(F.col("_host")) & (F.col("text_hash") == F.col("_text")), "left")
            .withColumn("gone", F.when(F.col("row") == F.col("first"), F.col("of_first")).otherwise(F.col("of_copies")))
            .select("doc_id", "host", *_COUNTS,
                    F.coalesce("gone.removed", F.array().cast("array<int>")).alias("removed"),
                    (F.col("n_words") - F.coalesce("gone.lost", F.lit(0)) < least_share * F.col("n_words"))
                    .alias("depleted")))


def without_lines(text: Column | str, removed: Column | str) -> Column:
    """A text without the lines of the given numbers, counted from 0."""
    text, removed = (F.col(c) if isinstance(c, str) else c for c in (text, removed))
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(removed, i)), "\n")


def document_line_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass the basic text rules and keep enough of their own lines."""
    found = boilerplate_lines(read_corpus(spark, base_dir, "documents"), "source")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (found.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.col("depleted"))
            .select("doc_id", *_COUNTS, "base_failed", "kept", F.size("removed").alias("removed_lines")))
