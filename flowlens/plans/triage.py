"""Jobs for analysts who follow up alerts: incidents, coverage of attack techniques, and what
each flow's hosts did in the hour before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import BENIGN, FLOW_ID, LABEL, micros
from flowlens.operators.detectors import flagged_flows
from flowlens.operators.history import recent_history
from flowlens.operators.incidents import group_incidents
from flowlens.operators.profile import label_letters
from flowlens.plans.cleaning import CLEANED_FLOWS_SQL
from flowlens.plans.common import cleaned_flows, raw_flows
from flowlens.sources.sinks import Workspace
from flowlens.sources.tables import DETECTOR_SCORES, read_table

# ATT&CK techniques of the attack labels: technique, tactic, labels.
TECHNIQUES = (
    ("T1499", "Impact", ("DoS Hulk", "DoS slowloris", "DoS Slowhttptest")),
    ("T1498", "Impact", ("DDoS",)),
    ("T1046", "Discovery", ("PortScan",)),
    ("T1110", "Credential Access", ("FTP-Patator", "SSH-Patator", "Web Attack Brute Force")),
    ("T1071", "Command and Control", ("Bot",)),
    ("T1204", "Execution", ("Infiltration",)),
    ("T1189", "Initial Access", ("Web Attack XSS",)),
    ("T1190", "Initial Access", ("Web Attack Sql Injection", "Heartbleed")),
)
UNMAPPED = "unmapped"

_FLAGS_SQL = """
SELECT flow_id, detector FROM (
  SELECT *, row_number() OVER (PARTITION BY flow_id, detector ORDER BY scored_at DESC, score_id DESC) AS rn FROM detector_scores)
WHERE rn = 1 AND NOT isnan(score) AND score > CASE WHEN detector = 'iso-net-2' THEN 0.0 ELSE 0.5 END
"""

# Alerts at most ten minutes apart on one host, largest incidents first.
ALERT_INCIDENTS_SQL = f"""
WITH flags AS ({_FLAGS_SQL}),
alerts AS (SELECT DISTINCT flow_id, dst_ip, src_ip, flow_start FROM flow_records
           WHERE dst_ip IS NOT NULL AND flow_id IN (SELECT flow_id FROM flags)),
marked AS (SELECT *, coalesce(flow_start - lag(flow_start) OVER host <= INTERVAL 10 MINUTE, false) AS same
           FROM alerts WINDOW host AS (PARTITION BY dst_ip ORDER BY flow_start, flow_id)),
numbered AS (SELECT *, count(*) FILTER (WHERE NOT same) OVER (PARTITION BY dst_ip ORDER BY flow_start, flow_id) AS k FROM marked),
incidents AS (SELECT dst_ip, min(flow_start) AS first_seen, max(flow_start) AS last_seen, count(DISTINCT flow_id) AS alerts,
                     count(DISTINCT src_ip) AS sources, count(DISTINCT detector) AS detectors
              FROM numbered JOIN flags USING (flow_id) GROUP BY dst_ip, k)
SELECT *, row_number() OVER (ORDER BY alerts DESC, first_seen, dst_ip) AS priority FROM incidents
"""

_LETTERS = r"lower(regexp_replace({}, '[^\p{{L}}\p{{N}}]', '', 'g'))"
_TECHNIQUE_ROWS = ", ".join(f"('{t}', '{tactic}', '{label}')" for t, tactic, labels in TECHNIQUES for label in labels)

# Attack flows per technique, and how many of them any detector flags.
TECHNIQUE_COVERAGE_SQL = f"""
WITH flags AS ({_FLAGS_SQL}),
attacks AS (SELECT flow_id, {_LETTERS.format("max(label)")} AS letters FROM flow_records WHERE label IS NOT NULL GROUP BY flow_id),
known(technique, tactic, label) AS (VALUES {_TECHNIQUE_ROWS})
SELECT coalesce(technique, '{UNMAPPED}') AS technique, tactic, count(*) AS flows,
       count(*) FILTER (WHERE flow_id IN (SELECT flow_id FROM flags)) AS detected, detected / flows AS coverage
FROM attacks LEFT JOIN known ON letters = {_LETTERS.format("label")} WHERE letters <> 'benign' GROUP BY ALL
"""

# Flows, peers and ports of each flow's hosts in the hour up to it.
HOST_CONTEXT_FEATURES_SQL = f"""
WITH flows AS (SELECT DISTINCT flow_id, src_ip, dst_ip, destination_port, flow_start FROM ({CLEANED_FLOWS_SQL})),
src AS (SELECT a.flow_id, count(*) AS src_flows, count(DISTINCT b.dst_ip) AS src_targets, count(DISTINCT b.destination_port) AS src_ports
        FROM flows a JOIN flows b ON a.src_ip = b.src_ip AND b.flow_start BETWEEN a.flow_start - INTERVAL 1 HOUR AND a.flow_start
        GROUP BY a.flow_id),
dst AS (SELECT a.flow_id, count(*) AS dst_flows, count(DISTINCT b.src_ip) AS dst_sources
        FROM flows a JOIN flows b ON a.dst_ip = b.dst_ip AND b.flow_start BETWEEN a.flow_start - INTERVAL 1 HOUR AND a.flow_start
        GROUP BY a.flow_id)
SELECT flow_id, src_flows, src_targets, src_ports, dst_flows, dst_sources
FROM flows LEFT JOIN src USING (flow_id) LEFT JOIN dst USING (flow_id)
"""


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The detectors' alerts grouped into incidents per attacked host, most alerts first."""
    flagged = flagged_flows(read_table(spark, root, DETECTOR_SCORES))
    flows = raw_flows(spark, root).where("dst_ip is not null").select(FLOW_ID, "dst_ip", "src_ip", "flow_start")
    return group_incidents(flows.join(flagged, FLOW_ID).dropDuplicates([FLOW_ID]))


def technique_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Attack flows per ATT&CK technique, and the share that at least one detector flags."""
    flows = raw_flows(spark, root).where("label is not null").groupBy(FLOW_ID).agg(F.max(LABEL).alias(LABEL))
    attacks = flows.withColumn("letters", label_letters()).where(F.col("letters") != BENIGN.lower())
    known = [(t, tactic, label) for t, tactic, labels in TECHNIQUES for label in labels]
    known = spark.createDataFrame(known, "technique string, tactic string, label string")
    known = known.select("technique", "tactic", label_letters().alias("letters"))
    flagged = flagged_flows(read_table(spark, root, DETECTOR_SCORES)).select(FLOW_ID, F.lit(1).alias("flag"))
    # One row per label of TECHNIQUES.
    rows = attacks.join(flagged, FLOW_ID, "left").join(F.broadcast(known), "letters", "left")
    counts = rows.groupBy(F.coalesce("technique", F.lit(UNMAPPED)).alias("technique"), "tactic").agg(
        F.count("*").alias("flows"), F.count("flag").alias("detected")
    )
    return counts.withColumn("coverage", F.col("detected") / F.col("flows"))


def host_context_features(spark: SparkSession, root: str) -> DataFrame:
    """For every cleaned flow, what its source and its target host did in the hour up to it."""
    work = Workspace(spark, "host_context_features")
    flows = cleaned_flows(spark, root).select(FLOW_ID, "src_ip", "dst_ip", "destination_port", micros("flow_start").alias("at"))
    flows = work.save(flows.dropDuplicates([FLOW_ID]), "flows")
    source = recent_history(
        flows.withColumnRenamed("src_ip", "host"), {"src_targets": "dst_ip", "src_ports": "destination_port"}, "src_flows"
    ).withColumnRenamed("host", "src_ip")
    target = recent_history(flows.withColumnRenamed("dst_ip", "host"), {"dst_sources": "src_ip"}, "dst_flows")
    target = target.withColumnRenamed("host", "dst_ip")
    rows = flows.join(source, ["src_ip", "at"], "left").join(target, ["dst_ip", "at"], "left")
    return rows.select(FLOW_ID, "src_flows", "src_targets", "src_ports", "dst_flows", "dst_sources")
