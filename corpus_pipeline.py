"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, root)``, works on all documents that the stage
before it kept, and returns a table of the same columns; the last one returns
token ids.  ``root`` is the folder with the tables ``documents``, ``labels`` and
``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import bpe, contamination, minhash, passages, quality
from flowlens.llm.graph import small_side
from flowlens.llm.jobs import tokenizer_file
from flowlens.sources.sinks import Workspace
from flowlens.sources.tables import read_table

LEAST_QUALITY = 0.3


def _without(docs: DataFrame, ids: DataFrame, job: str) -> DataFrame:
    """``docs`` but for the rows whose ``doc_id`` is in ``ids``."""
    gone = Workspace(docs.sparkSession, job).save(ids.toDF("doc_id").distinct(), "removed")
    return docs.join(small_side(gone), "doc_id", "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    scored = quality.quality_scores(docs, read_table(spark, root, "labels"))
    return scored.where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    found = minhash.near_duplicates(docs)
    return _without(docs, found.where(~F.col("kept")).select("id"), "one_of_each")


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages that an earlier document has too."""
    rest = passages.cut_passages(docs, passages.repeated_passages(docs))
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    found = contamination.contaminated(docs, read_table(spark, root, "benchmark"))
    return _without(docs, found.select("id"), "without_benchmarks")


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    coded = bpe.encode_and_decode(docs.select("doc_id", "lang", "source", "text"), tokenizer_file())
    return coded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality", good_quality),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark copies", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    work = Workspace(spark, "corpus_pipeline")
    docs = read_table(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, root), f"stage_{k}")
    return docs
