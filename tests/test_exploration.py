"""Exploration reports and baselines on small tables whose results are known.

All flows here are made up for the tests.
"""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators import autoencoder as A
from flowlens.operators import correlation as R
from flowlens.operators import profile as P
from flowlens.operators import separation as D


def test_separation_counts_ties_as_half(spark):
    rows = [("BENIGN", 1.0, 5), ("BENIGN", 2.0, 5), ("BENIGN", None, 5), ("scan", 2.0, 5), ("scan", 3.0, 5), ("flood", None, 5), (None, 9.0, 5)]
    table = spark.createDataFrame(rows, "label string, x double, constant long")
    found = {(r.label, r.column): (r.attack_values, r.auc) for r in D.attack_separation(table).collect()}
    assert found == {("scan", "x"): (2, 0.875), ("scan", "constant"): (2, 0.5), ("flood", "x"): (0, None), ("flood", "constant"): (1, 0.5)}


def test_drift_between_overlapping_and_separate_groups(spark):
    rows = [("a", 1, 1), ("a", 2, 2), ("b", 2, 10), ("b", 3, 11), ("c", None, None)]
    table = spark.createDataFrame(rows, "capture string, x long, y long")
    found = {(r.capture, r.column): r for r in D.group_behaviour(table, "capture").collect()}
    assert {k: r.drift for k, r in found.items()} == {
        ("a", "x"): 0.5, ("b", "x"): 0.5, ("c", "x"): None, ("a", "y"): 1.0, ("b", "y"): 1.0, ("c", "y"): None,
    }
    assert (found["a", "x"]["count"], found["a", "x"].q25, found["c", "x"]["count"]) == (2, 1.25, 0)


def test_late_flows_to_the_microsecond(spark):
    start = dt.datetime(2026, 6, 1, 8)
    hour, tick = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    rows = [("a", start, start + hour), ("b", start, start + hour + tick), ("b", start, start - 2 * hour), ("c", start, start - tick)]
    table = spark.createDataFrame(rows, "meta_source string, flow_start timestamp_ntz, ingested_at timestamp_ntz")
    found = {r.meta_source: tuple(r)[1:] for r in P.late_arrivals(table).collect()}
    assert found == {"a": (1, 0, 0.0, 3600.0), "b": (2, 1, 0.5, 3600.000001), "c": (1, 0, 0.0, -0.000001)}


def test_label_classes(spark):
    counts = {"Web - XSS": 1, "Web � XSS": 5, "web-xss": 1, "BENIGN": 2, "benign ": 2, "--": 1, "-": 3, "�": 1, "Été": 1, "été": 2}
    table = spark.createDataFrame([(label,) for label, n in counts.items() for _ in range(n)] + [(None,)], "label string")
    found = {r.label: r.canonical for r in P.canonical_labels(table).collect()}
    assert found == {
        "Web - XSS": "Web - XSS", "Web � XSS": "Web - XSS", "web-xss": "Web - XSS", "BENIGN": "BENIGN", "benign ": "BENIGN",
        "--": "--", "-": "-", "�": "�", "Été": "été", "été": "été",
    }


def test_chains_of_correlated_columns_are_one_cluster(spark):
    draw = np.random.default_rng(3)
    a, noise, other = draw.normal(size=(3, 4_000))
    b = a + 0.4 * noise
    c = -(b + 0.4 * draw.normal(size=4_000))
    table = spark.createDataFrame(np.stack([other, c, b, a, 2 * other, np.ones(4_000)], 1).tolist(), ["o", "c", "b", "a", "copy", "one"])
    found = {(r.col_a, r.col_b): r for r in R.correlated_pairs(table).collect()}
    assert {k: r.cluster for k, r in found.items()} == {("c", "b"): "c", ("b", "a"): "c", ("o", "copy"): "o"}
    assert found["c", "b"].r < -0.9 and found["o", "copy"].r == pytest.approx(1)


def test_autoencoder_learns_its_rows_and_flags_others(spark, tmp_path):
    draw = np.random.default_rng(2)
    hidden = draw.normal(size=(600, 2))
    x = np.concatenate([hidden, hidden**2, hidden @ draw.normal(size=(2, 12))], axis=1)
    train = spark.createDataFrame([(row,) for row in x.tolist()], "scaled array<double>")
    A.save_network(spark, A.fit_autoencoder(train, 16, steps=8), f"{tmp_path}/network")
    net = A.load_network(spark, f"{tmp_path}/network")
    others = draw.normal(size=(100, 16)) * 3
    rows = spark.createDataFrame([(row,) for row in [*x.tolist(), *others.tolist(), *x[:50].tolist()]], "scaled array<double>")
    errors = np.array([r[0] for r in rows.select(A.reproduction_error(net, F.col("scaled"))).collect()])
    assert errors[:600].mean() < 0.5 * (x**2).mean()
    assert np.median(errors[600:700]) > np.quantile(errors[:600], 0.95)
    assert errors[700:].tolist() == errors[:50].tolist()
