"""Parsing raw capture CSV files held as text lines.

Capture files are CSV exports with messy headers: padded names, a repeated
``Fwd Header Length``, columns in another order in some captures, a missing
column in others, header lines repeated inside files, and missing-value
tokens in number cells.  The input is a table of lines
``(line_id, file_path, line_no, line)``; the first line of each file is its
header.

The job is a join of every line to its file's header: one row per file, so
the header table is broadcast when its size is within a checked bound, and
otherwise joined by a shuffle on the file path that adaptive execution
splits when one file holds a large share of the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CAPTURE_SUFFIX = ".pcap_ISCX.csv"

# The typed flow table produced from capture files: normalized column name and
# Spark type, in output order (after line_id and meta_source).
FLOW_COLUMNS = (
    ("destination_port", "bigint"),
    ("flow_duration", "bigint"),
    ("total_fwd_packets", "bigint"),
    ("total_backward_packets", "bigint"),
    ("total_length_of_fwd_packets", "bigint"),
    ("total_length_of_bwd_packets", "bigint"),
    ("flow_bytes_s", "double"),
    ("flow_packets_s", "double"),
    ("flow_iat_mean", "double"),
    ("fwd_iat_max", "double"),
    ("bwd_iat_std", "double"),
    ("fwd_psh_flags", "bigint"),
    ("bwd_psh_flags", "bigint"),
    ("fwd_urg_flags", "bigint"),
    ("bwd_urg_flags", "bigint"),
    ("fwd_header_length", "bigint"),
    ("bwd_header_length", "bigint"),
    ("fin_flag_count", "bigint"),
    ("syn_flag_count", "bigint"),
    ("rst_flag_count", "bigint"),
    ("psh_flag_count", "bigint"),
    ("ack_flag_count", "bigint"),
    ("urg_flag_count", "bigint"),
    ("cwe_flag_count", "bigint"),
    ("ece_flag_count", "bigint"),
    ("packet_length_mean", "double"),
    ("avg_fwd_segment_size", "double"),
    ("avg_bwd_segment_size", "double"),
    ("fwd_header_length_1", "bigint"),
    ("fwd_avg_bytes_bulk", "bigint"),
    ("fwd_avg_packets_bulk", "bigint"),
    ("fwd_avg_bulk_rate", "bigint"),
    ("bwd_avg_bytes_bulk", "bigint"),
    ("bwd_avg_packets_bulk", "bigint"),
    ("bwd_avg_bulk_rate", "bigint"),
    ("subflow_fwd_bytes", "bigint"),
    ("subflow_bwd_bytes", "bigint"),
    ("init_win_bytes_forward", "bigint"),
    ("init_win_bytes_backward", "bigint"),
    ("act_data_pkt_fwd", "bigint"),
    ("min_seg_size_forward", "bigint"),
    ("active_mean", "double"),
    ("active_std", "double"),
    ("active_max", "double"),
    ("active_min", "double"),
    ("idle_mean", "double"),
    ("idle_std", "double"),
    ("idle_max", "double"),
    ("idle_min", "double"),
    ("label", "string"),
)

# Number-cell tokens: missing values, and the spellings of the two infinities.
MISSING_TOKENS = ("", "NA", "NaN", "nan")
POS_INF_TOKENS = ("inf", "Infinity", "+inf", "+Infinity")
NEG_INF_TOKENS = ("-inf", "-Infinity")

# Headers of more files than this are joined by a shuffle instead of a broadcast.
MAX_BROADCAST_HEADERS = 100_000


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space (any kind, not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def trimmed_fields(line: Column) -> Column:
    """Comma-separated fields with surrounding white space removed, one regex per line."""
    squeezed = F.regexp_replace(F.regexp_replace(line, r"\s*,\s*", ","), r"^\s+|\s+$", "")
    return split_fields(squeezed)


def split_fields(line: Column) -> Column:
    """Comma-separated fields, empty trailing fields kept."""
    return F.split(line, ",", -1)


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def capture_name(path: Column, suffix: str = CAPTURE_SUFFIX) -> Column:
    """The capture a file's rows are tagged with: base name without ``suffix``."""
    return F.replace(base_name(path), F.lit(suffix), F.lit(""))


def normalize_name(c: Column) -> Column:
    """Lower-case, runs of non-alphanumerics to '_', outer '_' removed."""
    return F.regexp_replace(
        F.regexp_replace(F.lower(c), r"[^a-z0-9]+", "_"), r"^_+|_+$", ""
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its first line and that line's trimmed fields.

    The first line numbers are found without the text, so no text is sorted
    but that of the headers.
    """
    numbers = lines.groupBy("file_path").agg(F.min("line_no").alias("line_no"))
    found = lines.join(bounded_broadcast(numbers, MAX_BROADCAST_HEADERS), ["file_path", "line_no"])
    # A first line that was loaded twice is still one header.
    first = found.groupBy("file_path", F.col("line_no").alias("header_line_no")).agg(F.min("line").alias("header_line"))
    return first.withColumn(
        "header_trimmed", F.transform(split_fields(F.col("header_line")), trim_ws)
    )


def header_fields(headers: DataFrame) -> DataFrame:
    """One row per header field: position, raw, trimmed and de-duplicated names.

    A name repeated within one header gets '.k' appended, k counting its
    earlier occurrences, the way data-frame readers mark repeated headers.
    """
    exploded = headers.select(
        "file_path", F.posexplode(split_fields(F.col("header_line"))).alias("pos", "raw_name")
    ).withColumn("trimmed", trim_ws(F.col("raw_name")))
    earlier = Window.partitionBy("file_path", "trimmed").orderBy("pos")
    k = F.row_number().over(earlier) - 1
    return exploded.select(
        "file_path",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        "trimmed",
        F.when(k == 0, F.col("trimmed"))
        .otherwise(F.concat(F.col("trimmed"), F.lit("."), k.cast("string")))
        .alias("name"),
    )


def column_index(headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per file, the 1-based field index of every output column (NULL if absent)."""
    fields = header_fields(headers).withColumn("column", normalize_name(F.col("name")))
    # Of names that normalize alike the first one counts.
    first = fields.groupBy("file_path", "column").agg(F.min("position").alias("position"), F.count("*").alias("n"))
    per_file = first.groupBy("file_path").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "position"))).alias("index"),
        F.sum("n").alias("width"),
    )
    return headers.join(per_file, "file_path").select(
        "file_path",
        "header_line_no",
        "header_trimmed",
        "width",
        F.array(*[F.col("index")[F.lit(c)] for c in columns]).alias("field_index"),
    )


def parse_double(cell: Column) -> Column:
    """A number cell as double: missing tokens and NaN to NULL, infinity spellings."""
    value = (
        F.when(cell.isin(*MISSING_TOKENS), F.lit(None).cast("double"))
        .when(cell.isin(*POS_INF_TOKENS), F.lit(float("inf")))
        .when(cell.isin(*NEG_INF_TOKENS), F.lit(float("-inf")))
        .otherwise(cell.try_cast("double"))
    )
    return F.nanvl(value, F.lit(None).cast("double"))


def integral(as_double: Column) -> Column:
    """A finite whole double as bigint (``"3.0"`` in an integer column), else NULL."""
    return F.when(
        (F.abs(as_double) < F.lit(9.2e18)) & (as_double == F.floor(as_double)),
        as_double.cast("bigint"),
    )


def parse_capture_lines(
    lines: DataFrame,
    columns: Sequence[tuple[str, str]] = FLOW_COLUMNS,
    suffix: str = CAPTURE_SUFFIX,
    max_broadcast_headers: int = MAX_BROADCAST_HEADERS,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Parse capture lines into (flows, rejects).

    ``flows`` has ``line_id``, ``meta_source``, the ``keep`` columns of the lines
    and ``columns``, one row per data line.  A data line is any line after a file's first line whose
    trimmed fields differ from the header's; a data line whose field count
    differs from its header's goes to ``rejects`` with its field counts.

    Cells are parsed with two array-wide lambdas (as double and as bigint)
    so the generated code stays small however wide the table is; each
    output column then picks its cell by the file's field index.
    """
    names = [c for c, _ in columns]
    headers = column_index(file_headers(lines), names)
    header_side = bounded_broadcast(headers, max_broadcast_headers)
    return parse_with_headers(lines.join(header_side, "file_path"), columns, suffix, keep)


def parse_with_headers(
    joined: DataFrame,
    columns: Sequence[tuple[str, str]] = FLOW_COLUMNS,
    suffix: str = CAPTURE_SUFFIX,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Parse lines that already carry their file's header layout.

    ``joined`` has ``line_id, file_path, line_no, line`` and the layout columns
    ``header_line_no, header_trimmed, width, field_index`` (see :func:`column_index`).
    """
    joined = joined.withColumn("_fields", trimmed_fields(F.col("line")))
    data = joined.filter(F.col("line_no") != F.col("header_line_no")).filter(
        F.col("_fields") != F.col("header_trimmed")
    )
    good = F.size("_fields") == F.col("width")
    # One element lookup per output column: the split line is computed once
    # per row (inside a lambda Spark would re-evaluate it for every column).
    cells = F.array(
        *[F.try_element_at(F.col("_fields"), F.col("field_index")[i]) for i in range(len(columns))]
    )
    staged = data.filter(good).select(
        "line_id",
        capture_name(F.col("file_path"), suffix).alias("meta_source"),
        *keep,
        cells.alias("_cells"),
    ).select(
        "line_id",
        "meta_source",
        *keep,
        "_cells",
        F.transform("_cells", parse_double).alias("_doubles"),
        F.transform("_cells", lambda c: c.try_cast("bigint")).alias("_longs"),
    )
    out = []
    for i, (name, typ) in enumerate(columns):
        if typ == "string":
            value = F.col("_cells")[i]
        elif typ == "double":
            value = F.col("_doubles")[i]
        else:
            value = F.coalesce(F.col("_longs")[i], integral(F.col("_doubles")[i]))
        out.append(value.cast(typ).alias(name))
    flows = staged.select("line_id", "meta_source", *keep, *out)
    rejects = data.filter(~good).select(
        "line_id",
        "file_path",
        "line_no",
        "line",
        F.size("_fields").alias("fields"),
        F.col("width").alias("expected"),
    )
    return flows, rejects


def bounded_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows.

    Beyond the bound the join falls back to a shuffle, where adaptive
    execution splits skewed partitions.
    """
    return F.broadcast(small) if small.count() <= max_rows else small


def source_tags(
    lines: DataFrame,
    suffix: str = CAPTURE_SUFFIX,
    max_broadcast_headers: int = MAX_BROADCAST_HEADERS,
) -> DataFrame:
    """Per file: base name, capture name and number of non-header lines."""
    headers = file_headers(lines).select("file_path", "header_line_no", "header_trimmed")
    header_side = bounded_broadcast(headers, max_broadcast_headers)
    trimmed = trimmed_fields(F.col("line"))
    is_data = (F.col("line_no") != F.col("header_line_no")) & (trimmed != F.col("header_trimmed"))
    counts = (
        lines.join(header_side, "file_path")
        .groupBy("file_path")
        .agg(F.count_if(is_data).alias("data_lines"))
    )
    return counts.select(
        "file_path",
        base_name(F.col("file_path")).alias("base_name"),
        capture_name(F.col("file_path"), suffix).alias("meta_source"),
        F.col("data_lines").cast("long"),
    )


def line_outcomes(
    lines: DataFrame,
    columns: Sequence[tuple[str, str]] = FLOW_COLUMNS,
    max_broadcast_headers: int = MAX_BROADCAST_HEADERS,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Per file, what :func:`parse_capture_lines` makes of its lines, and the columns its header lacks.

    ``lines`` is 1 (the header) + ``repeated_headers`` + ``set_aside`` + ``flows``.  ``headers`` is
    the :func:`column_index` of ``columns``, where it has been worked out already.
    """
    names = [c for c, _ in columns]
    if headers is None:
        headers = column_index(file_headers(lines), names)
    columns_array = F.array(*[F.lit(n) for n in names])
    lacking = F.transform(F.arrays_zip(columns_array.alias("name"), F.col("field_index").alias("at")), lambda c: F.when(c["at"].isNull(), c["name"]))
    headers = headers.withColumn("missing_columns", F.array_sort(F.array_compact(lacking)))
    fields = trimmed_fields(F.col("line"))
    is_data = (F.col("line_no") != F.col("header_line_no")) & (fields != F.col("header_trimmed"))
    fits = F.size(fields) == F.col("width")
    side = bounded_broadcast(headers.drop("field_index", "missing_columns"), max_broadcast_headers)
    counts = lines.join(side, "file_path").groupBy("file_path").agg(
        F.count("*").alias("lines"), F.count_if(is_data & ~fits).alias("set_aside"), F.count_if(is_data & fits).alias("flows")
    )
    repeated = F.col("lines") - 1 - F.col("set_aside") - F.col("flows")
    return counts.join(headers.select("file_path", "missing_columns"), "file_path").select(
        "file_path", "lines", repeated.alias("repeated_headers"), "set_aside", "flows", "missing_columns"
    )
