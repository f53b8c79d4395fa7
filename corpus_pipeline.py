"""The corpus pipeline: raw documents to packed training sequences.

    python corpus_pipeline.py <folder with documents.parquet> <output folder>

Each stage takes the documents that the one before kept and returns the ones
it keeps, written in between, so that a restart loses one stage at most.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import language, minhash, mixture, packing, personal
from tabforge.llm.store import written


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; documents without any language go.

    The classifier learns from the labels the documents come with.  A text is
    rejected if it holds no letters at all.
    """
    found = language.identify(docs, language.train(docs), names=("_language", "_score"))
    kept = found.where(F.col("_language") != language.UNKNOWN)
    return kept.withColumn("lang", F.col("_language")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates stays: the one with the smallest id.

    Rows that repeat an id and its text stay once.  Documents without an id
    all stay, as nothing tells them apart.
    """
    kept = minhash.near_duplicates(docs).where("doc_id = class_id").groupBy("doc_id").agg((F.count("*") > 1).alias("_repeated"))
    rows = docs.join(written(kept, "kept"), "doc_id")
    once = rows.where("_repeated").dropDuplicates(["doc_id", "text"])
    return rows.where("not _repeated").union(once).select(*docs.columns).union(docs.where("doc_id is null"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data in the texts is replaced by its kind in brackets."""
    return _measured(personal.mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources reads it; the last reading may stop early.

    Documents are told apart by all they hold, so ids may repeat or be missing.
    Equal rows share what the mix takes from them evenly.
    """
    docs = docs.withColumn("_row", F.xxhash64("doc_id", "source", "text"))
    taken = mixture.mix_sources(docs, id_column="_row").groupBy("_row").agg(F.first("size").alias("size"), F.floor(F.avg("taken")).alias("taken"))
    read = docs.join(taken.where("taken > 0"), "_row")
    read = read.withColumn("_words", F.explode(F.expr("transform(sequence(1, ceil(taken / size)), n -> least(size, taken - (n - 1) * size))")))
    front = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({mixture.WORDS})")), 1, F.col("_words").cast("int")), " ")
    read = read.withColumn("text", F.when(F.col("_words") < F.col("size"), front).otherwise(F.col("text")))
    return _measured(read.select(*docs.drop("_row").columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece, and its place in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mask_personal_data", mask_personal_data),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
