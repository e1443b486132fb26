"""Jobs from raw capture files to the typed and the cleaned flow table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.clean import clean_flows as clean_recipe
from flowlens.plans.common import capture_files
from flowlens.session import run_dir
from flowlens.sources import captures as K
from flowlens.sources.sinks import Workspace, csv_sink, parquet_sink
from flowlens.sources.tables import CAPTURE_LINES, parquet_scan, read_table

log = logging.getLogger(__name__)

# Capture files, their capture names and number of data lines.
SOURCE_TAG_SQL = """
WITH firsts AS (
  SELECT file_path, arg_min(line, line_no) AS header
  FROM capture_lines GROUP BY file_path),
hdr AS (
  SELECT file_path, list_transform(string_split(header, ','), lambda x: trim(x)) AS h FROM firsts)
SELECT l.file_path,
       regexp_extract(l.file_path, '[^/]*$') AS base_name,
       replace(regexp_extract(l.file_path, '[^/]*$'), '.pcap_ISCX.csv', '') AS meta_source,
       count(*) FILTER (WHERE list_transform(string_split(l.line, ','), lambda x: trim(x)) <> hdr.h)
         AS data_lines
FROM capture_lines l JOIN hdr USING (file_path)
GROUP BY l.file_path
"""


# Each file's header fields: position, raw text, trimmed, and '.k' for repeats.
HEADER_NORMALIZE_SQL = """
WITH firsts AS (
  SELECT file_path, arg_min(line, line_no) AS header FROM capture_lines GROUP BY file_path),
f AS (
  SELECT file_path, unnest(string_split(header, ',')) AS raw_name,
         unnest(generate_series(1, len(string_split(header, ',')))) AS position
  FROM firsts),
t AS (SELECT file_path, CAST(position AS INTEGER) AS position, raw_name, trim(raw_name) AS trimmed,
             row_number() OVER (PARTITION BY file_path, trim(raw_name) ORDER BY position) - 1 AS k
      FROM f)
SELECT file_path, position, raw_name, trimmed,
       CASE WHEN k = 0 THEN trimmed ELSE trimmed || '.' || CAST(k AS VARCHAR) END AS name
FROM t
"""


def _sql_name(x: str) -> str:
    return (
        f"regexp_replace(regexp_replace(lower({x}), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')"
    )


def _sql_double(cell: str) -> str:
    missing = ", ".join(f"'{t}'" for t in K.MISSING_TOKENS)
    pos = ", ".join(f"'{t}'" for t in K.POS_INF_TOKENS)
    neg = ", ".join(f"'{t}'" for t in K.NEG_INF_TOKENS)
    return (
        f"(CASE WHEN {cell} IN ({missing}) THEN NULL WHEN {cell} IN ({pos}) THEN 'inf'::DOUBLE "
        f"WHEN {cell} IN ({neg}) THEN '-inf'::DOUBLE "
        f"WHEN isnan(TRY_CAST({cell} AS DOUBLE)) THEN NULL ELSE TRY_CAST({cell} AS DOUBLE) END)"
    )


def _sql_cell(name: str, typ: str) -> str:
    cell = f"f[list_position(n, '{name}')]"
    if typ == "string":
        return f"{cell} AS {name}"
    d = _sql_double(cell)
    if typ == "double":
        return f"{d} AS {name}"
    return (
        f"(CASE WHEN regexp_full_match({cell}, '[+-]?[0-9]+') THEN TRY_CAST({cell} AS BIGINT) "
        f"WHEN {d} = floor({d}) AND abs({d}) < 9.2e18 THEN CAST({d} AS BIGINT) END) AS {name}"
    )


# Capture lines parsed into the typed flow table: header per file, names trimmed,
# de-duplicated and normalized, cells mapped by name, tokens parsed.
CAPTURE_INGEST_SQL = f"""
WITH firsts AS (
  SELECT file_path, arg_min(line, line_no) AS header, min(line_no) AS hno
  FROM capture_lines GROUP BY file_path),
hdr AS (
  SELECT file_path, hno, list_transform(string_split(header, ','), lambda x: trim(x)) AS h
  FROM firsts),
names AS (
  SELECT file_path, hno, h, list_transform(
    list_transform(h, lambda x, i: CASE WHEN len(list_filter(h[1:i-1], lambda y: y = x)) = 0
      THEN x ELSE x || '.' || len(list_filter(h[1:i-1], lambda y: y = x)) END),
    lambda z: {_sql_name("z")}) AS n
  FROM hdr),
data AS (
  SELECT l.line_id, l.file_path, names.n,
         list_transform(string_split(l.line, ','), lambda x: trim(x)) AS f, names.h, names.hno,
         l.line_no
  FROM capture_lines l JOIN names USING (file_path))
SELECT line_id,
       replace(regexp_extract(file_path, '[^/]*$'), '.pcap_ISCX.csv', '') AS meta_source,
       {", ".join(_sql_cell(c, t) for c, t in K.FLOW_COLUMNS)}
FROM data
WHERE line_no <> hno AND f <> h AND len(f) = len(h)
"""

_RAW_DROP = [
    c for c, _ in K.FLOW_COLUMNS
    if c in ("bwd_psh_flags", "bwd_urg_flags", "fwd_header_length_1") or "bulk" in c
]
_RAW_KEPT = [(c, t) for c, t in K.FLOW_COLUMNS if c not in _RAW_DROP]

# Parsed capture rows cleaned by the recipe (every 'iat' column exempt).
RAW_TO_CLEANED_SQL = f"""
WITH parsed AS ({CAPTURE_INGEST_SQL}),
fin AS (
  SELECT line_id, meta_source, {", ".join(
      (f"CASE WHEN isfinite(coalesce({c}, 0.0)) THEN coalesce({c}, 0.0) END AS {c}"
       if c == "flow_bytes_s" else f"CASE WHEN isfinite({c}) THEN {c} END AS {c}")
      if t == "double" else c
      for c, t in _RAW_KEPT)}
  FROM parsed)
SELECT * FROM fin
WHERE flow_bytes_s IS NOT NULL AND coalesce({" AND ".join(
    f"{c} >= 0" for c, t in _RAW_KEPT if t != "string" and "iat" not in c)}, false)
"""

_EXPECTED = ", ".join(f"'{c}'" for c, _ in K.FLOW_COLUMNS)

# What became of every line of each capture file, and listed files that never came.
CAPTURE_FILE_AUDIT_SQL = f"""
WITH firsts AS (SELECT file_path, arg_min(line, line_no) AS header, count(*) AS lines FROM capture_lines GROUP BY file_path),
fields AS (SELECT *, list_transform(string_split(header, ','), lambda x: trim(x)) AS h FROM firsts),
named AS (SELECT *, list_transform(
    list_transform(h, lambda x, i: CASE WHEN len(list_filter(h[1:i-1], lambda y: y = x)) = 0
      THEN x ELSE x || '.' || len(list_filter(h[1:i-1], lambda y: y = x)) END), lambda z: {_sql_name("z")}) AS n FROM fields),
aside AS (SELECT file_path, count(*) AS set_aside FROM capture_lines JOIN fields USING (file_path)
          WHERE len(string_split(line, ',')) <> len(h) GROUP BY file_path),
parsed AS (SELECT file_path, count(*) AS flows FROM ({CAPTURE_INGEST_SQL}) JOIN capture_lines USING (line_id) GROUP BY file_path),
clean AS (SELECT file_path, count(*) AS clean_flows FROM ({RAW_TO_CLEANED_SQL}) JOIN capture_lines USING (line_id) GROUP BY file_path),
files AS (SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name FROM named
          LEFT JOIN aside USING (file_path) LEFT JOIN parsed USING (file_path) LEFT JOIN clean USING (file_path))
SELECT file_path, file_name, file_name IN (SELECT file_name FROM capture_files WHERE file_name IS NOT NULL) AS listed, lines,
       lines - 1 - coalesce(set_aside, 0) - coalesce(flows, 0) AS repeated_headers, coalesce(set_aside, 0) AS set_aside,
       coalesce(flows, 0) AS flows, coalesce(clean_flows, 0) AS clean_flows,
       list_sort(list_filter([{_EXPECTED}], lambda c: NOT list_contains(n, c))) AS missing_columns
FROM files
UNION ALL
SELECT DISTINCT NULL, file_name, true, 0, 0, 0, 0, 0, NULL FROM capture_files
WHERE file_name IS NOT NULL AND file_name NOT IN (SELECT file_name FROM files)
"""


def capture_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CAPTURE_LINES)


def capture_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse every capture file's lines into one typed flow table and save it.

    Data lines with a wrong field count are written to ``rejects`` beside the
    table instead of being dropped silently.  Returns the saved table.
    """
    target = out_dir or run_dir(spark, "capture_ingest")
    flows, rejects = K.parse_capture_lines(capture_lines(spark, root))
    parquet_sink(flows, f"{target}/flows")
    parquet_sink(rejects, f"{target}/rejects")
    return parquet_scan(spark, f"{target}/flows")


def source_tag(spark: SparkSession, root: str) -> DataFrame:
    return K.source_tags(capture_lines(spark, root))


def header_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each file's header fields with raw, trimmed and de-duplicated names."""
    return K.header_fields(K.file_headers(capture_lines(spark, root)))


def _is_iat(name: str) -> bool:
    return "iat" in name


def clean_parsed(flows: DataFrame) -> DataFrame:
    """The cleaning recipe for parsed capture lines."""
    drop = ["bwd_psh_flags", "bwd_urg_flags"]
    drop += [c for c in flows.columns if "bulk" in c] + ["fwd_header_length_1"]
    return clean_recipe(flows, drop=drop, id_cols=("line_id",), exempt=_is_iat)


def raw_to_cleaned(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Raw capture files to the saved, cleaned flow table.

    Parses the capture lines, applies the cleaning recipe (keyed by line_id,
    with every inter-arrival-time column exempt from the non-negative rule),
    writes the result as Parquet and CSV and logs the shapes after loading and
    after cleaning, both observed during the writes.
    """
    target = out_dir or run_dir(spark, "raw_to_cleaned")
    flows, rejects = K.parse_capture_lines(capture_lines(spark, root))
    loaded = Observation("loaded_shape")
    parquet_sink(flows.observe(loaded, F.count(F.lit(1)).alias("rows")), f"{target}/loaded")
    parquet_sink(rejects, f"{target}/rejects")
    typed = parquet_scan(spark, f"{target}/loaded")
    cleaned = clean_parsed(typed)
    shape = Observation("cleaned_shape")
    parquet_sink(cleaned.observe(shape, F.count(F.lit(1)).alias("rows")), f"{target}/parquet")
    saved = parquet_scan(spark, f"{target}/parquet")
    csv_sink(saved, f"{target}/csv")
    log.info("loaded: %s rows, %s columns", loaded.get["rows"], len(typed.columns))
    log.info("cleaned: %s rows, %s columns", shape.get["rows"], len(saved.columns))
    return saved


def capture_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Account for every line of each capture file, and for listed files that never came.

    Per file: whether it is listed, its lines, repeated headers, lines set aside for their field
    count, flows, flows that cleaning keeps, and the expected columns that its header lacks.
    """
    lines = capture_lines(spark, root)
    work = Workspace(spark, "capture_file_audit")
    headers = work.save(K.column_index(K.file_headers(lines), [c for c, _ in K.FLOW_COLUMNS]), "headers")
    with_header = lines.join(K.bounded_broadcast(headers, K.MAX_BROADCAST_HEADERS), "file_path")
    # The cleaning rules read each parsed cell several times, so the lines are parsed into a table first.
    flows = work.save(K.parse_with_headers(with_header, keep=("file_path",))[0], "flows")
    clean = work.save(clean_parsed(flows).groupBy("file_path").agg(F.count("*").alias("clean_flows")), "clean")
    work.drop("flows")
    files = K.line_outcomes(lines, headers=headers).join(clean, "file_path", "left").withColumn("file_name", K.base_name(F.col("file_path")))
    listed = capture_files(spark, root).where("file_name is not null").select("file_name", F.lit(True).alias("listed")).distinct()
    counts = ["lines", "repeated_headers", "set_aside", "flows", "clean_flows"]
    return files.join(listed, "file_name", "full").select(
        "file_path", "file_name", F.coalesce("listed", F.lit(False)).alias("listed"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "missing_columns",
    )
