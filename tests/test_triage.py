"""Incidents, host history, file audit and attack types on small tables whose results are known.

All flows, alerts and capture lines here are made up for the tests.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flowlens.operators.features import merge_equal_rows
from flowlens.operators.history import recent_history
from flowlens.operators.incidents import group_incidents
from flowlens.operators.metrics import per_class_report
from flowlens.plans import ingest
from flowlens.plans.baselines import attack_type_classifier
from flowlens.sources import captures as K

START = dt.datetime(2026, 6, 1, 8)
ALERTS = "dst_ip string, src_ip string, flow_start timestamp_ntz, detectors array<string>"


def test_incidents_end_after_a_pause_longer_than_ten_minutes(spark):
    minutes, tick = lambda n: dt.timedelta(minutes=n), dt.timedelta(microseconds=1)
    rows = [
        ("a", "x", START + minutes(9), ["p"]),
        ("a", "y", START + minutes(19), ["q", "r"]),
        ("a", None, START + minutes(29) + tick, ["p"]),
        ("b", "x", START, ["p"]),
        ("b", "x", START, ["p"]),
        (None, "x", START, ["p"]),
    ]
    found = [tuple(r) for r in group_incidents(spark.createDataFrame(rows, ALERTS)).orderBy("priority").collect()]
    assert found == [
        ("b", START, START, 2, 1, 1, 1),
        ("a", START + minutes(9), START + minutes(19), 2, 2, 3, 2),
        ("a", START + minutes(29) + tick, START + minutes(29) + tick, 1, 0, 1, 3),
    ]
    assert group_incidents(spark.createDataFrame([], ALERTS)).count() == 0


def test_host_history_equals_counting_every_window(spark):
    draw = random.Random(4)
    # Times on a coarse grid, so that many flows tie or lie exactly one span apart.
    rows = [(draw.choice(["a", "a", "a", "b", None]), draw.choice(["x", "y", "z", None]), draw.randrange(60) * 500_000) for _ in range(500)]
    events = spark.createDataFrame(rows, "host string, peer string, at long")
    found = {(r.host, r.at): (r.flows, r.peers) for r in recent_history(events, {"peers": "peer"}, "flows", 5).collect()}
    for host, _, at in rows:
        if host is not None:
            near = [p for h, p, t in rows if h == host and at - 5_000_000 <= t <= at]
            assert found[host, at] == (len(near), len({p for p in near if p is not None}))
    assert not any(host is None for host, _ in found)


def test_equal_features_merge_and_contradictions_are_marked(spark):
    rows = [(5, 1, [1.0, 0.0]), (3, 1, [1.0, -0.0]), (4, 0, [2.0, 0.0]), (1, 0, [3.0, 0.0]), (2, 1, [3.0, 0.0])]
    table = spark.createDataFrame(rows, "flow_id long, y int, features array<double>")
    found = {r.flow_id: (r.y, r.rows, r.mixed) for r in merge_equal_rows(table).collect()}
    assert found == {3: (1, 2, None), 4: (0, 1, None), 1: (1, 2, [3.0, 0.0])}


def test_every_line_of_a_file_is_accounted_for(spark):
    files = {"d/a.csv": [" x,label", "1,BENIGN", "x , label", "1,2,3", "1,BENIGN"], "b.csv": ["label"], "c.csv": ["label,y", "BENIGN"]}
    rows = [(path, k + 1, line) for path, lines in files.items() for k, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    found = {r.file_path: tuple(r)[1:] for r in K.line_outcomes(table, (("y", "bigint"), ("x", "bigint"), ("label", "string"))).collect()}
    assert found == {"d/a.csv": (5, 1, 1, 2, ["y"]), "b.csv": (1, 0, 0, 0, ["x", "y"]), "c.csv": (2, 0, 1, 0, ["x"])}


def test_cleaning_does_not_parse_capture_cells_again(spark, tiny):
    found = ingest.capture_file_audit(spark, tiny)
    assert "try_cast" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.agg(F.sum("clean_flows")).first()[0] == ingest.raw_to_cleaned(spark, tiny).count() > 0


def test_per_class_report(spark):
    table = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "b")], "class string, predicted string")
    found = {r["class"]: tuple(r)[1:] for r in per_class_report(table).collect()}
    assert found == {"a": (1.0, 0.5, pytest.approx(2 / 3), 2), "b": (pytest.approx(1 / 3), 1.0, 0.5, 1), "c": (0.0, 0.0, 0.0, 1)}


def test_attack_types_are_named_better_than_by_a_constant(spark, small, tmp_path):
    named = attack_type_classifier(spark, small, trees=10, depth=6, out_dir=str(tmp_path))
    assert named.where("predicted is null").count() == 0
    report = spark.read.parquet(f"{tmp_path}/metrics").where("rows > 0")
    share, classes, rows = report.agg(F.avg("recall"), F.count("*"), F.sum("rows")).first()
    assert rows == named.count() and classes > 2 and share > 3 / classes
