"""What happened at a host in the time before each flow.

A distinct count over a sliding window is a running total: a value counts from the moment it
appears until it appears again or leaves the window.  Each appearance adds one at its start and
takes one away at its end, so one ordered pass over these steps gives every count, and no task
has to hold the flows of a busy host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.ordered import running_totals

SPAN_SECONDS = 3600


def _steps(appearances: DataFrame, span: int) -> DataFrame:
    """``host, at, step`` where the number of distinct ``item`` of the last ``span`` microseconds changes."""
    seen = appearances.where("item is not null").select("host", "item", "at", F.floor(F.col("at") / span).alias("cell")).distinct()
    # Only the next appearance within the span matters.  It lies in the same cell of time or opens
    # a later one, so a frequent pair of hosts is spread over cells.
    opening = seen.groupBy("host", "item", (F.col("cell") - 1).alias("cell")).agg(F.min("at").alias("at"))
    rows = seen.withColumn("own", F.lit(True)).unionByName(opening.withColumn("own", F.lit(False)))
    again = F.lead("at").over(Window.partitionBy("host", "item", "cell").orderBy("at"))
    spells = rows.withColumn("end", F.least(again, F.col("at") + span + 1)).where("own")
    return spells.selectExpr("host", "inline(array(struct(at, 1L as step), struct(end as at, -1L as step)))")


def recent_history(events: DataFrame, items: dict[str, str], count: str, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """``host, at`` of all ``events`` with figures of the ``span_seconds`` up to and with ``at``.

    ``events`` has ``host`` and ``at`` in microseconds.  Column ``count`` is the number of
    events at the host; each ``name: column`` of ``items`` is the number of distinct non-NULL
    values of that column.  Events without a host are left out.
    """
    span = span_seconds * 1_000_000
    events = events.where("host is not null")
    names = [count, *items]
    changes = events.groupBy("host", "at").agg(F.count("*").alias("n"))
    changes = changes.selectExpr("host", "inline(array(struct(at, n as step), struct(at + {0} + 1 as at, -n as step)))".format(span))
    steps = changes.withColumn("name", F.lit(count))
    for name, column in items.items():
        found = _steps(events.select("host", F.col(column).cast("string").alias("item"), "at"), span)
        steps = steps.unionByName(found.withColumn("name", F.lit(name)))
    steps = steps.groupBy("host", "at").agg(*[F.sum(F.when(F.col("name") == n, F.col("step")).otherwise(0)).alias(n) for n in names])
    # The steps of a host add up to 0, so the total over all hosts in order is each host's own.
    totals = running_totals(steps, [], [F.col("host"), F.col("at")], {n: F.col(n) for n in names})
    return totals.select("host", "at", *[F.col(f"{n}_upto").alias(n) for n in names])
