"""Capture-line parsing against a plain-Python parser of the same rules."""

import math
import re

import pandas as pd
import pytest

from flowlens.plans import ingest
from flowlens.sources.captures import FLOW_COLUMNS, parse_capture_lines

MISSING = {"", "NA", "NaN", "nan"}
POS_INF = {"inf", "Infinity", "+inf", "+Infinity"}
NEG_INF = {"-inf", "-Infinity"}


def norm(name):
    return re.sub(r"^_+|_+$", "", re.sub(r"[^a-z0-9]+", "_", name.lower()))


def cell_value(text, typ):
    if typ == "string":
        return text
    if text in MISSING:
        return None
    if text in POS_INF:
        v = math.inf
    elif text in NEG_INF:
        v = -math.inf
    else:
        try:
            v = float(text)
        except ValueError:
            return None
    if math.isnan(v):
        return None
    if typ == "double":
        return v
    if math.isinf(v) or v != math.floor(v):
        return None
    return int(v)


def brute_force(lines: pd.DataFrame):
    rows, rejects = [], []
    for path, g in lines.sort_values("line_no").groupby("file_path"):
        header = [f.strip() for f in g.line.iloc[0].split(",")]
        seen, names = {}, []
        for h in header:
            k = seen.get(h, 0)
            seen[h] = k + 1
            names.append(norm(h if k == 0 else f"{h}.{k}"))
        index = {n: i for i, n in enumerate(names)}
        base = path.rsplit("/", 1)[-1]
        source = base.replace(".pcap_ISCX.csv", "")
        for r in g.iloc[1:].itertuples():
            fields = [f.strip() for f in r.line.split(",")]
            if fields == header:
                continue
            if len(fields) != len(header):
                rejects.append(r.line_id)
                continue
            row = {"line_id": r.line_id, "meta_source": source}
            for name, typ in FLOW_COLUMNS:
                row[name] = cell_value(fields[index[name]], typ) if name in index else None
            rows.append(row)
    return pd.DataFrame(rows), sorted(rejects)


def same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float):
        return b is not None and (a == b or math.isclose(a, b, rel_tol=1e-12))
    return a == b


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_matches_brute_force(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/capture_lines.parquet"
    lines = pd.read_parquet(path)
    want, want_rejects = brute_force(lines)
    flows, rejects = parse_capture_lines(spark.read.parquet(path))
    got = flows.toPandas()
    assert list(got.columns) == ["line_id", "meta_source"] + [c for c, _ in FLOW_COLUMNS]
    assert sorted(r.line_id for r in rejects.select("line_id").collect()) == want_rejects
    assert len(got) == len(want)
    got = got.sort_values("line_id").reset_index(drop=True)
    want = want.sort_values("line_id").reset_index(drop=True)
    for column in got.columns:
        for x, y in zip(want[column].tolist(), got[column].tolist()):
            x = None if x is pd.NA or (isinstance(x, float) and math.isnan(x)) else x
            y = None if y is pd.NA or (isinstance(y, float) and math.isnan(y)) else y
            assert same(x, y), (column, x, y)


def test_source_tag_and_headers(spark, tiny):
    tags = {r.file_path: r for r in ingest.source_tag(spark, tiny).collect()}
    flood = [r for p, r in tags.items() if p.endswith("Flood.csv")][0]
    assert flood.meta_source.endswith(".csv")
    spaced = [r for p, r in tags.items() if " " in p][0]
    assert " " in spaced.meta_source and not spaced.meta_source.endswith(".csv")
    fields = ingest.header_normalize(spark, tiny).toPandas()
    repeated = fields[fields.trimmed == "Fwd Header Length"].sort_values(["file_path", "position"])
    for _, g in repeated.groupby("file_path"):
        assert g.name.tolist() == ["Fwd Header Length", "Fwd Header Length.1"]


def test_csv_folder_matches_stored_lines(spark, data_dir, tmp_path):
    """Files written from the stored lines read back to the same flows."""
    from flowlens.sources.csv_files import csv_glob_scan

    lines = pd.read_parquet(f"{data_dir}/odd/capture_lines.parquet")
    folder = tmp_path / "captures"
    folder.mkdir()
    for path, g in lines.sort_values("line_no").groupby("file_path"):
        name = path.rsplit("/", 1)[-1]
        (folder / name).write_text("\n".join(g.line) + "\n", encoding="utf-8")
    flows, _ = csv_glob_scan(spark, str(folder))
    stored, _ = parse_capture_lines(spark.read.parquet(f"{data_dir}/odd/capture_lines.parquet"))
    a = flows.drop("line_id")
    b = stored.drop("line_id")
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_headers_that_normalize_alike(spark):
    # Made-up file: two rate columns whose names differ only in punctuation; the first one counts.
    rows = [(1, "c/a.csv", 1, "Flow Bytes/s, Flow Bytes s,Label"), (2, "c/a.csv", 2, "1.5,2.5,BENIGN")]
    lines = spark.createDataFrame(rows, "line_id long, file_path string, line_no long, line string")
    flows, rejects = parse_capture_lines(lines)
    assert [(r.flow_bytes_s, r.label) for r in flows.collect()] == [(1.5, "BENIGN")]
    assert rejects.count() == 0
