"""Whole jobs against brute-force versions and exact round trips."""

import math
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from flowlens.plans import cleaning, ingest, models
from flowlens.sources import captures
from flowlens.streaming import incremental, jobs


def _knn_brute(points: pd.DataFrame, k: int) -> dict:
    ids = points.flow_id.to_numpy()
    x = np.stack(points.v.to_numpy())
    out = {}
    for i in range(len(ids)):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = np.lexsort((ids, ids != ids[i], d))[:k]
        out[ids[i]] = (ids[order], d[order])
    return out


def test_stored_forest_matches_tree_walk(spark, tiny):
    scored = {r.flow_id: r.anomaly for r in models.iforest_score(spark, tiny).collect()}
    nodes = spark.read.parquet(f"{tiny}/forest_nodes.parquet").toPandas()
    flows = cleaning.clean_flows(spark, tiny).toPandas()
    trees = {t: g.set_index("node") for t, g in nodes.groupby("tree")}

    def c(m):
        return 0.0 if m <= 1 else 1.0 if m == 2 else 2 * (math.log(m - 1) + 0.5772156649) - 2 * (m - 1) / m

    checked = 0
    for row in flows.itertuples():
        if any(pd.isna(getattr(row, f)) for f in models.STORED_FOREST_FEATURES):
            continue
        total = 0.0
        for g in trees.values():
            node, depth = 1, 0
            while isinstance(g.loc[node, "feature"], str):
                value = getattr(row, g.loc[node, "feature"])
                node = 2 * node if value <= g.loc[node, "threshold"] else 2 * node + 1
                depth += 1
            total += depth + c(g.loc[node, "size"])
        s = 2 ** (-(total / len(trees)) / c(256))
        assert scored[row.flow_id] == pytest.approx(s - 0.5, abs=1e-12)
        checked += 1
        if checked >= 40:
            break
    assert checked > 0


def test_stream_clean_equals_batch(spark, data_dir):
    root = f"{data_dir}/odd"
    a = jobs.stream_clean_flows(spark, root, tempfile.mkdtemp(prefix="run-"))
    b = cleaning.clean_flows(spark, root)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_counts_survive_restart(spark, data_dir):
    root = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="run-")
    jobs.stream_label_counts(spark, root, out)
    again = jobs.stream_label_counts(spark, root, out)  # restart: nothing new arrives
    want = cleaning.clean_flows(spark, root).groupBy("meta_source", "label").agg(
        F.count(F.lit(1)).alias("rows")
    )
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_incremental_ingest_resumes(spark, data_dir):
    root = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="run-")
    lines = spark.read.parquet(f"{root}/capture_lines.parquet")
    assert incremental.ingest_new_files(lines, out, 2) == 2  # first run stops after two files
    result = incremental.capture_ingest_incremental(spark, root, out, files_per_run=3)
    batch = ingest.capture_ingest(spark, root)
    assert result.count() == batch.count()
    assert result.exceptAll(batch).count() == 0
    assert incremental.ingest_new_files(lines, out, 5) == 0


def test_stopped_ingest_commits_nothing(spark, monkeypatch):
    # Made-up capture files: one with a data line, one with a header alone.
    names = [name for name, _ in captures.FLOW_COLUMNS]
    header, values = ",".join(names), ",".join(["1"] * (len(names) - 1) + ["BENIGN"])
    schema = "line_id long, file_path string, line_no long, line string"
    full = spark.createDataFrame([(1, "c/b.csv", 1, header), (2, "c/b.csv", 2, values)], schema)
    bare = spark.createDataFrame([(3, "c/a.csv", 1, header)], schema)
    out = tempfile.mkdtemp(prefix="run-")

    def stop(*_):
        raise InterruptedError

    assert incremental.ingested_flows(spark, out).count() == 0
    with monkeypatch.context() as patched:
        # The names of a run are made into a table after its flows are written.
        patched.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(InterruptedError):
            incremental.ingest_new_files(full, out)
    both = full.union(bare)
    assert incremental.ingest_new_files(both, out, 1) == 1
    assert incremental.ingested_flows(spark, out).count() == 0
    assert incremental.ingest_new_files(both, out, 1) == 1
    assert [r.line_id for r in incremental.ingested_flows(spark, out).collect()] == [2]


def test_stream_counts_without_flows(spark, data_dir):
    root = tempfile.mkdtemp(prefix="run-")
    spark.read.parquet(f"{data_dir}/odd/flow_records.parquet").limit(0).write.parquet(f"{root}/flow_records.parquet")
    assert jobs.stream_label_counts(spark, root).count() == 0


def test_latest_scores_replay_is_idempotent(spark, data_dir):
    root = f"{data_dir}/odd"
    scores = spark.read.parquet(f"{root}/detector_scores.parquet")
    out = tempfile.mkdtemp(prefix="run-") + "/table"
    incremental.apply_score_batch(scores, out, 0)
    incremental.apply_score_batch(scores, out, 1)  # the same batch again
    twice = jobs.latest_version(spark, out)
    once = incremental.merge_latest(None, scores)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0
