"""Writers and readers for saved tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowlens.session import run_dir


TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_saved(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None while nothing has been written there."""
    visible = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/[^_.]*")
    found = visible.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(visible)
    return spark.read.parquet(path) if found else None


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as a Parquet folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header, values written as they are.

    Spark trims leading and trailing white space of values by default; labels
    such as ``'BENIGN '`` must keep theirs.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMPS)
        .option("timestampNTZFormat", TIMESTAMPS)
        .csv(path)
    )


def csv_scan(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV table written by :func:`csv_sink` with a known schema."""
    return (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMPS)
        .option("timestampNTZFormat", TIMESTAMPS)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared folder and read it back.

    Later steps start from the written table instead of the lineage, so a
    lost executor recomputes nothing before this point.
    """
    path = f"{run_dir(df.sparkSession, job)}/table"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


class Workspace:
    """Intermediate tables of one run, in a new folder below the shared folder.

    Later steps start from the written tables instead of the lineage.  ``drop``
    deletes tables that nothing reads any more; it only reaches tables that this
    object wrote.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.path = run_dir(spark, job)
        self.written: list[str] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and read it back."""
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        self.written.append(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            self.written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
