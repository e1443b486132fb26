"""Shards by jump consistent hashing, in Spark expressions only.

A key jumps ahead from shard to shard; each jump is drawn from the key and the
shard it stands on, and the last shard before the shard count is its place.  No
ring table is needed, and one more shard only receives rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.sources.sinks import Workspace


def jump_shards(key: Column, shards: int) -> Column:
    """A struct: ``shard`` of ``key`` among ``shards`` and ``grown`` among one more."""

    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["ahead"]), 11) + 1) / F.lit(float(1 << 53))
        further = F.struct(
            state["ahead"].alias("shard"), F.floor((state["ahead"] + 1) / draw).cast("long").alias("ahead")
        )
        return F.when(state["ahead"] < shards, further).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("ahead"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)),
        start,
        jump,
        lambda end: F.struct(
            end["shard"].cast("int").alias("shard"),
            F.when(end["ahead"] == shards, shards).otherwise(end["shard"]).cast("int").alias("grown"),
        ),
    )


def shard_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shards: int = 8) -> DataFrame:
    """``id, size, text_crc32, law, shard, slot, grown_shard`` for every row of ``docs``.

    The id and the number of shards alone decide the shard.  ``slot`` numbers the
    rows of a shard from 0 without gaps, in the order of the ids; rows with
    the same id share a shard and take neighbouring slots.  ``grown_shard`` is the place with one more
    shard.  ``size`` is the number of UTF-8 bytes plus 1; a NULL text counts as
    empty, and rows without an id form one key.  Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "shard_documents")
    raw = F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8")
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"),
        (F.octet_length(raw).cast("long") + 1).alias("size"),
        F.crc32(raw).alias("text_crc32"),
        jump_shards(F.col(id_column), shards).alias("place"),
    ).select("id", "size", "text_crc32", "place.shard", "place.grown")
    # A number that rises inside each sorted range; written once, so that ranges stay as they are.
    ranges = rows.repartitionByRange("shard", "id").sortWithinPartitions("shard", "id")
    placed = work.save(ranges.withColumn("at", F.monotonically_increasing_id()), "placed")
    part = F.shiftright("at", 33).alias("part")
    parts = placed.groupBy("shard", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("shard", "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return placed.withColumn("part", part).join(work.save(offsets, "offsets"), ["shard", "part"]).select(
        "id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        (F.col("at") - F.col("first") + F.col("offset")).alias("slot"),
        F.col("grown").alias("grown_shard"),
    )
