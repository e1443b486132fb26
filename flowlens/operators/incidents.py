"""Alerts grouped into incidents per attacked host."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import micros
from flowlens.operators.ordered import running_totals
from flowlens.sources.sinks import Workspace

GAP_SECONDS = 600


def group_incidents(alerts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``dst_ip, first_seen, last_seen, alerts, sources, detectors, priority`` of each incident.

    ``alerts`` has ``dst_ip, src_ip, flow_start`` and the array ``detectors``.  Alerts on one
    host stay in one incident while each starts at most ``gap_seconds`` after the one before.
    Priority 1 has the most alerts; ties go to the earlier incident, then to the smaller host.
    Alerts without a ``dst_ip`` are left out; a NULL ``src_ip`` is no source.

    Alerts within one span of ``gap_seconds`` always belong together, so they are counted per
    span first.  The window then covers spans, not alerts, however many hit one host.
    """
    work = Workspace(alerts.sparkSession, "incidents")
    span = F.floor(micros("flow_start") / (gap_seconds * 1_000_000)).alias("span")
    spans = alerts.where("dst_ip is not null").groupBy("dst_ip", span, "src_ip", "detectors").agg(
        F.min("flow_start").alias("first"), F.max("flow_start").alias("last"), F.count("*").alias("alerts")
    )
    spans = work.save(spans, "spans")

    ordered = Window.partitionBy("dst_ip").orderBy("span")
    bounds = spans.groupBy("dst_ip", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    bounds = bounds.withColumn("pause", micros("first") - F.lag(micros("last")).over(ordered))
    opens = F.when(F.col("pause").isNull() | (F.col("pause") > gap_seconds * 1_000_000), F.col("first"))
    bounds = bounds.select("dst_ip", "span", F.last(opens, ignorenulls=True).over(ordered).alias("first_seen"))

    incidents = spans.join(bounds, ["dst_ip", "span"]).groupBy("dst_ip", "first_seen").agg(
        F.max("last").alias("last_seen"),
        F.sum("alerts").alias("alerts"),
        F.count_distinct("src_ip").alias("sources"),
        F.size(F.array_distinct(F.flatten(F.collect_set("detectors")))).cast("long").alias("detectors"),
    )
    order = [F.col("alerts").desc(), F.col("first_seen"), F.col("dst_ip")]
    ranked = running_totals(incidents, [], order, {"rank": F.lit(1)})
    columns = ["dst_ip", "first_seen", "last_seen", "alerts", "sources", "detectors"]
    return ranked.select(*columns, F.col("rank_upto").cast("long").alias("priority"))
