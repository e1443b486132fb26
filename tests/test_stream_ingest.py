"""Capture lines that arrive in parts, with a stop in between."""

from pyspark.sql import functions as F

from flowlens.plans.ingest import capture_ingest
from flowlens.sources.tables import read_table
from flowlens.streaming.jobs import stream_capture_ingest


def test_lines_in_two_runs_equal_one_batch(spark, tiny, tmp_path):
    lines = read_table(spark, tiny, "capture_lines")
    middle = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    landing, out = f"{tmp_path}/capture_lines.parquet", f"{tmp_path}/out"
    lines.where(F.col("line_id") <= middle).coalesce(1).write.parquet(landing)
    first = stream_capture_ingest(spark, str(tmp_path), out).count()
    lines.where(F.col("line_id") > middle).coalesce(1).write.mode("append").parquet(landing)
    flows = stream_capture_ingest(spark, str(tmp_path), out)
    whole = capture_ingest(spark, tiny)
    assert flows.columns == whole.columns and 0 < first < whole.count() == flows.count()
    assert not flows.exceptAll(whole).count()
    # Nothing new has landed.
    assert stream_capture_ingest(spark, str(tmp_path), out).count() == whole.count()
