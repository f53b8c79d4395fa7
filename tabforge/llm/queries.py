"""The corpus jobs as functions of a session and the folder holding the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import bestfit, embeddings, language, licences, merkle, middles, minhash, mixture, neighbours, packing, personal, substrings, warc
from tabforge.llm.store import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stay once passages of earlier documents are cut, as counts and a digest."""
    cut = substrings.remove_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return minhash.near_duplicates(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    target = shared_folder(spark, "warc")
    archives = warc.write_archives(_table(spark, folder, "pages"), target)
    found = warc.read_archives(spark, archives, target, with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of sources takes from each document."""
    return mixture.mix_sources(_table(spark, folder, "documents"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """How many near duplicates each embedding has, and the one kept of each group."""
    return embeddings.linked_embeddings(_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer, with_ids=False).drop("ids")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its place and coverage."""
    return licences.scan_licences(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of them and never from the third held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of plain identifiers in each document, a digest of their places, and the places of all."""
    found = personal.find_personal_data(_table(spark, folder, "documents"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["plain"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["plain"])
    counts = [count(kind) for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def whole_documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in as few long training sequences as possible, cut only if it is longer than one."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bestfit.pack_whole_documents(_table(spark, folder, "documents"), tokenizer, with_ids=False).drop("ids")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle manifest of all documents, and a check that it notices lost line feeds in half of them."""
    docs = _table(spark, folder, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    found = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    checked = merkle.check_documents(docs, {"text": found})
    proof = F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256")
    return checked.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    moved = middles.fill_in_middle(_table(spark, folder, "documents"))
    back = F.sha2(middles.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), back)
