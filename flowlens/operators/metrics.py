"""Evaluation of binary detectors: confusion counts, precision, recall, F1,
classification reports, precision-recall curves and average precision.

Inputs are scored rows with a group column (detector or model), the truth
``y`` (1 = attack), a ``score`` (higher = more likely attack) and a
prediction ``pred``.  Every metric is an aggregate per group; the PR curve is
an exact running total over the distinct scores in descending order, using
the range-partitioned running total so one large group does not end up in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.ordered import running_totals


def ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when undefined (den = 0)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def round3(x: Column) -> Column:
    """Round half to even at three decimals, computed on ``x * 1000`` in double."""
    return F.rint(x * F.lit(1000.0)) / F.lit(1000.0)


def confusion_matrix(scored: DataFrame, group: str) -> DataFrame:
    """Counts per group and (y, pred) in {0,1} x {0,1}, zero cells included."""
    counts = scored.groupBy(group, "y", "pred").agg(F.count(F.lit(1)).alias("rows"))
    cells = F.array(
        *[
            F.struct(F.lit(y).cast("int").alias("y"), F.lit(p).cast("int").alias("pred"))
            for y in (0, 1)
            for p in (0, 1)
        ]
    )
    grid = (
        scored.select(group)
        .distinct()
        .select(group, F.explode(cells).alias("c"))
        .select(group, "c.y", "c.pred")
    )
    return grid.join(counts, [group, "y", "pred"], "left").select(
        group, "y", "pred", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def _counts(scored: DataFrame, group: str) -> DataFrame:
    y, p = F.col("y"), F.col("pred")
    return scored.groupBy(group).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def binary_prf(scored: DataFrame, group: str) -> DataFrame:
    """Attack-class precision, recall and F1 per group (undefined ratios are 0)."""
    c = _counts(scored, group)
    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(
        group,
        F.col("tp").cast("long"),
        F.col("fp").cast("long"),
        F.col("fn").cast("long"),
        precision.alias("precision"),
        recall.alias("recall"),
    ).withColumn(
        "f1",
        ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
    )


def classification_report(scored: DataFrame, group: str) -> DataFrame:
    """Per group: rows 'benign', 'attack', 'accuracy', 'macro avg', 'weighted avg'."""
    c = _counts(scored, group)
    tp, fp, fn, tn = (F.col(n) for n in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn

    def cls(prec: Column, rec: Column) -> Column:
        return ratio(2 * prec * rec, prec + rec)

    a_p, a_r = ratio(tp, tp + fp), ratio(tp, tp + fn)
    b_p, b_r = ratio(tn, tn + fn), ratio(tn, tn + fp)
    wide = c.select(
        group,
        a_p.alias("a_p"),
        a_r.alias("a_r"),
        cls(a_p, a_r).alias("a_f"),
        (tp + fn).alias("a_s"),
        b_p.alias("b_p"),
        b_r.alias("b_r"),
        cls(b_p, b_r).alias("b_f"),
        (tn + fp).alias("b_s"),
        total.alias("n"),
        ratio(tp + tn, total).alias("acc"),
    )

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("row"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    ap, ar, af, asup = F.col("a_p"), F.col("a_r"), F.col("a_f"), F.col("a_s")
    bp, br, bf, bsup = F.col("b_p"), F.col("b_r"), F.col("b_f"), F.col("b_s")
    n = F.col("n")

    def weighted(b: Column, a: Column) -> Column:
        return ratio(b * bsup + a * asup, n)

    rows = F.array(
        row("benign", bp, br, bf, bsup),
        row("attack", ap, ar, af, asup),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), n),
        row("macro avg", (bp + ap) / 2, (br + ar) / 2, (bf + af) / 2, n),
        row("weighted avg", weighted(bp, ap), weighted(br, ar), weighted(bf, af), n),
    )
    return wide.select(group, F.explode(rows).alias("r")).select(group, "r.*")


def pr_points(scored: DataFrame, group: str) -> DataFrame:
    """Per group and distinct score: cumulative tp and fp at ``score >= t``.

    Scores are first counted per (group, score), then accumulated in
    descending score order.  Adds ``pos`` and ``neg`` (rows at that score)
    and ``attacks`` (the group's attack total).
    """
    per_score = scored.groupBy(group, "score").agg(
        F.count_if(F.col("y") == 1).alias("pos"),
        F.count_if(F.col("y") == 0).alias("neg"),
    )
    ranked = running_totals(
        per_score,
        [group],
        [F.col("score").desc()],
        {"tp": F.col("pos"), "fp": F.col("neg")},
    )
    return ranked.select(
        group,
        "score",
        "pos",
        "neg",
        F.col("tp_upto").alias("tp"),
        F.col("fp_upto").alias("fp"),
        F.col("tp_group").alias("attacks"),
    )


def pr_curve(scored: DataFrame, group: str) -> DataFrame:
    """Precision and recall at every distinct score, plus the (1, 0) end point."""
    pts = pr_points(scored, group)
    curve = pts.select(
        group,
        F.col("score").alias("threshold"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("attacks")).alias("recall"),
    )
    ends = scored.select(group).distinct().select(
        group,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return curve.unionByName(ends)


def average_precision(scored: DataFrame, group: str) -> DataFrame:
    """Step-sum average precision per group: sum over distinct scores, in
    descending order, of (recall gain) x (precision), ties grouped; 0 without
    attacks.  Also returns the scored ``pairs`` and ``attacks``."""
    pts = pr_points(scored, group)
    gain = ratio(F.col("pos"), F.col("attacks")) * ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    ap = pts.groupBy(group).agg(F.sum(gain).alias("average_precision"))
    sizes = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("y") == 1).alias("attacks")
    )
    return sizes.join(ap, group, "left").select(
        group,
        F.coalesce(F.col("average_precision"), F.lit(0.0)).alias("average_precision"),
        F.col("pairs").cast("long"),
        F.col("attacks").cast("long"),
    )


def comparison(scored: DataFrame, group: str, out_group: str | None = None) -> DataFrame:
    """One row per group: precision, recall, F1 and PR-AUC rounded to three decimals."""
    prf = binary_prf(scored, group)
    ap = average_precision(scored, group)
    return prf.join(ap, group).select(
        F.col(group).alias(out_group or group),
        round3(F.col("precision")).alias("precision"),
        round3(F.col("recall")).alias("recall"),
        round3(F.col("f1")).alias("f1"),
        round3(F.col("average_precision")).alias("pr_auc"),
    )


def per_attack_metrics(scored: DataFrame, group: str, label: str = "label") -> DataFrame:
    """Each attack label against the negative rows, per group, ranked by recall.

    ``scored`` carries ``label``, ``y`` (0 for the negative class) and
    ``pred``.  For an attack label the recall is the share of its rows
    predicted as attacks; its precision counts the group's false alarms on
    negative rows (the same for every label of a group), so it answers "if
    only this attack and normal traffic existed".  ``recall_rank`` 1 is the
    easiest attack of the group to detect; ties go to the smaller label.

    Rows are counted per (group, label) first - a map-side combined
    aggregate of a few hundred rows - so a label holding most flows costs
    no more than a small one; the rest runs on that small table.
    """
    p = F.col("pred") == 1
    counts = scored.groupBy(group, label).agg(
        F.count(F.lit(1)).alias("support"),
        F.count_if(p).alias("tp"),
        F.max("y").alias("_y"),
    )
    per_group = Window.partitionBy(group)
    false_alarms = F.sum(F.when(F.col("_y") == 0, F.col("tp")).otherwise(0)).over(per_group)
    attacks = counts.withColumn("fp", false_alarms).filter(F.col("_y") == 1)
    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio(F.col("tp"), F.col("support"))
    scored_labels = attacks.select(
        group,
        label,
        F.col("support").cast("long"),
        F.col("tp").cast("long"),
        (F.col("support") - F.col("tp")).cast("long").alias("fn"),
        F.col("fp").cast("long"),
        precision.alias("precision"),
        recall.alias("recall"),
    ).withColumn(
        "f1",
        ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
    )
    easiest = Window.partitionBy(group).orderBy(F.col("recall").desc(), F.col(label))
    return scored_labels.withColumn(
        "recall_rank", F.row_number().over(easiest).cast("int")
    )


def per_class_report(named: DataFrame, truth: str = "class", predicted: str = "predicted") -> DataFrame:
    """``class, precision, recall, f1, rows`` of every class that is true or predicted anywhere.

    Undefined ratios are 0.  Rows are counted per pair of classes first.
    """
    pairs = named.groupBy(F.col(truth).alias("t"), F.col(predicted).alias("p")).agg(F.count("*").alias("n"))
    sides = pairs.selectExpr("""inline(array(
        struct(t as class, n as rows, 0L as named, 0L as right),
        struct(p as class, 0L as rows, n as named, if(t = p, n, 0L) as right)))""")
    sums = sides.groupBy("class").agg(*[F.sum(c).alias(c) for c in ("rows", "named", "right")])
    precision, recall = ratio(F.col("right"), F.col("named")), ratio(F.col("right"), F.col("rows"))
    rated = sums.select("class", precision.alias("precision"), recall.alias("recall"), "rows")
    f1 = ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return rated.select("class", "precision", "recall", f1.alias("f1"), "rows")
