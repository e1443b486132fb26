"""Spark-native analytics for labelled network-flow captures.

The package turns raw flow captures into a cleaned flow table, profiles it,
draws exact and repeatable samples and splits, projects features to two
dimensions, trains and scores detectors and compares them by precision and
recall.  Everything is a DataFrame transformation that Spark plans, shuffles
and spills; Python runs inside tasks only where no built-in expression fits
(tree walks of the isolation forest, block-wise distance kernels).

Layout:

* ``sources``   - table readers, capture-line parsing, Parquet/CSV sinks.
* ``functions`` - column-level helpers (finite tests, hash order, rounding).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs over a folder of tables, one per report.
* ``streaming`` - incremental and streaming versions of the ingest jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
