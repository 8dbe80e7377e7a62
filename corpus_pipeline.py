"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir) and returns what is left of
``docs``, with the same columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.llm.benchmarks import decontaminate
from surgeline.llm.packing import pack_documents
from surgeline.llm.quality import train_quality, with_quality
from surgeline.llm.simhash import near_duplicates
from surgeline.llm.texts import read_corpus
from surgeline.llm.tokens import tokenizer_file
from surgeline.llm.toxicity import toxicity_score, train_toxicity
from surgeline.plans.io import write_and_read


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    model = train_toxicity(docs, read_corpus(spark, base_dir, "labels"))
    return docs.filter(toxicity_score(spark, model, "text") < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    model = train_quality(docs, read_corpus(spark, base_dir, "labels"))
    return with_quality(docs, model, "_quality").filter("_quality >= 0.3").drop("_quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of near-duplicates the document with the smallest id stays, or any one if none has an id.

    Documents are told apart by a key of their own, so missing and repeated ids do no harm.
    """
    docs = write_and_read(spark, docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = near_duplicates(docs.select(key.alias("doc_id"), "text")).filter("doc_id = component_id").select("doc_id._row")
    return docs.join(kept, "_row", "left_semi").drop("_row")


def remove_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return decontaminate(docs, read_corpus(spark, base_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmarks", remove_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents, each written to the shared folder before the next reads it."""
    docs = read_corpus(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(spark, stage(spark, docs, base_dir), name)
    return docs
