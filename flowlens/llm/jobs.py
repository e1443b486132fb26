"""Whole jobs over a folder of tables, one per operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import bpe, compression, contamination, embeddings, licenses, minhash, passages, pieces, quality, sharding, token_files
from flowlens.session import run_dir
from flowlens.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose three-word shingle sets have a similarity of 0.85 or more, by group."""
    found = minhash.near_duplicates(read_table(spark, root, "documents"), size=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Vectors with a cosine of 0.9 or more, by group, with the number of links of each."""
    found = embeddings.near_vectors(read_table(spark, root, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document among eight shards, and among nine."""
    return sharding.shard_documents(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, and whether it is predicted to be good."""
    scored = quality.quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def tokenizer_file() -> str:
    """The word tokenizer in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids, and of the text decoded from them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = bpe.encode_and_decode(docs, tokenizer_file())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's sentence-piece ids, and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = pieces.encode_and_decode(read_table(spark, root, "documents").select("doc_id", "text"), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_file(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a compressed token file, and list what reading it gives."""
    path = f"{run_dir(spark, 'document_tokens')}/tokens"
    token_files.write_tokens(read_table(spark, root, "documents"), tokenizer_file(), path)
    found = token_files.read_tokens(spark, path)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has as well."""
    found = passages.repeated_passages(read_table(spark, root, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})


def benchmark_copies(spark: SparkSession, root: str) -> DataFrame:
    """Passages of the documents that copy a benchmark item, word by word or edited."""
    found = contamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is to a model learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = compression.text_scores(read_table(spark, root, "documents"), ~held_out)
    return found.select(
        F.col("id").alias("doc_id"),
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices that stand in the documents, with their family."""
    return licenses.license_notices(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")
