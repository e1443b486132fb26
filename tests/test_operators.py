"""Known answers for the operators, on small rows built here."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens.operators import clean as C
from flowlens.operators import correlation as R
from flowlens.operators import features as X
from flowlens.operators import metrics as M
from flowlens.operators import profile as P
from flowlens.operators import sampling as S
from flowlens.plans.modelling import class_weights_of

NAN = float("nan")
INF = float("inf")


def test_cleaning_cases(spark):
    # Made-up flows covering each cleaning case: missing, infinite, negative rates and IATs.
    rows = [
        (1, 10.0, 1.0, 5.0, "BENIGN"),
        (2, NAN, 1.0, 5.0, "BENIGN"),
        (3, INF, 1.0, 5.0, "DoS"),
        (4, NAN, INF, 5.0, "DoS"),
        (5, 10.0, NAN, 5.0, "DoS"),
        (6, 10.0, -1.0, 5.0, "BENIGN"),
        (7, 10.0, 1.0, -5.0, "Bot"),
        (8, 10.0, 1.0, INF, "Bot"),
        (9, 10.0, 1.0, 5.0, None),
        (10, 0.0, 0.0, 0.0, "benign"),
    ]
    df = spark.createDataFrame(
        rows, "flow_id long, flow_bytes_s double, flow_packets_s double, flow_iat_mean double, label string"
    )
    out = C.clean_flows(df, drop=()).orderBy("flow_id").collect()
    assert [r.flow_id for r in out] == [1, 2, 7, 8, 9, 10]
    got = {r.flow_id: r for r in out}
    assert got[2].flow_bytes_s == 0.0
    assert got[8].flow_iat_mean is None
    assert got[7].flow_iat_mean == -5.0
    labelled = {r.flow_id: r.y for r in C.binary_label(C.clean_flows(df, drop=())).collect()}
    assert 9 not in labelled and labelled[10] == 1 and labelled[1] == 0


def test_quartiles_and_box(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 10]], "label string, x double")
    d = P.describe(df, ["x"]).first()
    assert d["count"] == 4 and d["mean"] == 4.0
    assert d["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (d["q25"], d["q50"], d["q75"]) == (1.75, 2.5, 4.75)
    box = P.box_stats(df, "label", ["x"]).first()
    assert (box.q1, box.median, box.q3, box.lower_whisker, box.upper_whisker) == (1.75, 2.5, 4.75, 1.0, 3.0)
    fliers = P.box_fliers(df, "label", ["x"]).collect()
    assert [(f.value, f["count"]) for f in fliers] == [(10.0, 1)]


def test_exact_quantiles_match_numpy_on_skewed_groups(spark):
    rng = np.random.default_rng(0)
    # One dominant group and a few small ones, with many repeated values.
    vals = [("big", float(v)) for v in rng.integers(0, 50, 5000)]
    vals += [("small", float(v)) for v in rng.normal(size=7)]
    vals += [("one", 3.0)]
    df = spark.createDataFrame(vals, "g string, value double")
    from flowlens.operators.quantiles import exact_quantiles

    got = {r.g: r for r in exact_quantiles(df, ["g"], "value", partitions=16).collect()}
    pdf = pd.DataFrame(vals, columns=["g", "value"])
    for g, part in pdf.groupby("g"):
        want = np.quantile(part.value.to_numpy(), [0.25, 0.5, 0.75])
        assert [got[g].q0, got[g].q1, got[g].q2] == pytest.approx(list(want), abs=1e-12)
        assert got[g].n == len(part)


def test_constant_columns(spark):
    df = spark.createDataFrame(
        [(0.0, None, 0.0), (0.0, None, INF), (None, None, 0.0)], "a double, b double, c double"
    )
    assert [r.column for r in P.constant_columns(df).collect()] == ["a"]


def test_correlation_pairwise(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 7.0), (2.0, 1.0, 7.0), (3.0, None, 7.0), (4.0, 5.0, 7.0)],
        "x double, y double, k double",
    )
    got = {(r.col_a, r.col_b): r.r for r in R.correlation_matrix(df).collect()}
    assert got[("x", "y")] == pytest.approx(0.838628, abs=1e-6)
    assert got[("y", "x")] == got[("x", "y")]
    assert got[("x", "x")] == 1.0
    assert got[("x", "k")] is None and got[("k", "k")] is None


def test_standardize(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    means, scales = X.fit_scaler(df, 2)
    out = sorted(r.scaled for r in X.apply_scaler(df, means, scales).collect())
    assert [v[0] for v in out] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert all(v[1] == 0.0 for v in out)


def _classes(spark, benign, attack):
    rows = [(i, 0) for i in range(benign)] + [(benign + i, 1) for i in range(attack)]
    return spark.createDataFrame(rows, "flow_id long, y int")


def test_split_folds_and_weights(spark):
    df = _classes(spark, 80, 20)
    split = S.stratified_split(df, "y", 0.2, 42)
    counts = {(r.y, r.split): r["count"] for r in split.groupBy("y", "split").count().collect()}
    assert counts[(0, "test")] == 16 and counts[(1, "test")] == 4
    assert counts[(0, "train")] == 64 and counts[(1, "train")] == 16
    weights = {r.y: r.weight for r in class_weights_of(df).collect()}
    assert weights == {0: 0.625, 1: 2.5}
    folds = S.stratified_folds(df, "y", 5, 42).groupBy("y", "fold").count().collect()
    per_class = {}
    for r in folds:
        per_class.setdefault(r.y, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in per_class.values())


def test_sampling_ignores_partitioning(spark):
    df = _classes(spark, 5000, 300)
    a = S.cap_groups(df, "y", 1000, 7, "test-cap")
    b = S.cap_groups(df.repartition(13), "y", 1000, 7, "test-cap")
    assert sorted(r.flow_id for r in a.collect()) == sorted(r.flow_id for r in b.collect())
    sizes = {r.y: r["count"] for r in a.groupBy("y").count().collect()}
    assert sizes == {0: 1000, 1: 300}


def test_exact_rank_is_a_permutation(spark):
    df = _classes(spark, 3000, 10)
    ranked = S.exact_rank(S.with_order(df, 1, "rank", bits=4), "y").toPandas()
    for _, g in ranked.groupby("y"):
        assert sorted(g._rank.tolist()) == list(range(1, len(g) + 1))
        assert (g.sort_values("_rank")._order_key.diff().dropna() >= 0).all()


def _scored(spark, y, score):
    rows = [("m", int(a), float(b), int(b > 0.5)) for a, b in zip(y, score)]
    return spark.createDataFrame(rows, "model string, y int, score double, pred int")


def test_average_precision_known_answers(spark):
    ap = M.average_precision(_scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]), "model").first()
    assert ap.average_precision == pytest.approx(0.833333, abs=1e-6)
    ties = M.average_precision(_scored(spark, [1, 0, 1, 0, 0], [0.9, 0.9, 0.5, 0.5, 0.1]), "model")
    assert ties.first().average_precision == pytest.approx(0.5)


def test_prf_without_positive_predictions(spark):
    df = _scored(spark, [1, 0, 1], [0.1, 0.2, 0.3])
    r = M.binary_prf(df, "model").first()
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)


def test_rounding_half_even(spark):
    row = spark.range(1).select(M.round3(F.lit(0.5015)).alias("a"), M.round3(F.lit(0.0625)).alias("b")).first()
    assert (row.a, row.b) == (0.501, 0.062)


def _per_attack_brute(pdf: pd.DataFrame) -> dict:
    out = {}
    for g, rows in pdf.groupby("model"):
        fp = int(((rows.y == 0) & (rows.pred == 1)).sum())
        found = []
        for lab, r in rows[rows.y == 1].groupby("label"):
            tp = int((r.pred == 1).sum())
            p = tp / (tp + fp) if tp + fp else 0.0
            rec = tp / len(r)
            f1 = 2 * p * rec / (p + rec) if p + rec else 0.0
            found.append((lab, len(r), tp, len(r) - tp, fp, p, rec, f1))
        found.sort(key=lambda t: (-t[6], t[0]))
        for rank, t in enumerate(found, 1):
            out[(g, t[0])] = t[1:] + (rank,)
    return out


def test_per_attack_metrics_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    labels = ["BENIGN"] * 60 + ["DDoS"] * 25 + ["PortScan"] * 10 + ["Bot"] * 3 + ["Rare"]
    rows = []
    for model in ("a", "b"):
        for i, lab in enumerate(labels):
            y = int(lab != "BENIGN")
            rows.append((model, i, lab, y, int(rng.random() < (0.7 if y else 0.1))))
    # A model that flags nothing: every ratio is undefined and reads as 0.
    rows += [("silent", i, lab, int(lab != "BENIGN"), 0) for i, lab in enumerate(labels)]
    pdf = pd.DataFrame(rows, columns=["model", "flow_id", "label", "y", "pred"])
    got = M.per_attack_metrics(spark.createDataFrame(pdf), "model").toPandas()
    want = _per_attack_brute(pdf)
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        w = want[(r.model, r.label)]
        assert (r.support, r.tp, r.fn, r.fp) == w[:4]
        assert (r.precision, r.recall, r.f1) == pytest.approx(w[4:7])
        assert r.recall_rank == w[7]
    assert set(got[got.model == "silent"].precision) == {0.0}


def test_running_totals_are_stable_across_runs(spark):
    from flowlens.operators.ordered import running_totals

    rng = np.random.default_rng(11)
    # Made-up skewed table: one group holds most rows, many weights repeat.
    groups = np.where(rng.random(3000) < 0.8, "hot", rng.choice(["a", "b", "c"], 3000))
    keys = rng.integers(0, 400, 3000).astype(float)
    pdf = pd.DataFrame({"g": groups, "k": keys, "w": rng.integers(1, 50, 3000)})
    pdf = pdf.groupby(["g", "k"], as_index=False).w.sum()
    df = spark.createDataFrame(pdf).repartition(9)
    want = pdf.sort_values(["g", "k"]).assign(upto=lambda d: d.groupby("g").w.cumsum())
    want = want.set_index(["g", "k"]).upto
    for _ in range(3):
        got = running_totals(df, ["g"], [F.col("k")], {"c": F.col("w")}, partitions=13).toPandas()
        got = got.set_index(["g", "k"]).sort_index()
        assert (got.c_upto == want.loc[got.index]).all()
        assert (got.c_before == got.c_upto - got.w).all()
        totals = pdf.groupby("g").w.sum()
        assert (got.c_group == totals.loc[got.index.get_level_values(0)].to_numpy()).all()


def test_grouped_describe_matches_pandas(spark):
    # Made-up rows: NaN and NULL count as missing; group "c" has no values of x.
    rows = [
        ("a", 1.0, 5.0), ("a", 2.0, None), ("a", 3.0, 7.0), ("a", 10.0, NAN),
        ("b", 4.0, 1.0), ("b", NAN, 1.0), ("b", None, 2.0),
        ("c", None, 3.0), ("c", NAN, 3.0),
    ]
    df = spark.createDataFrame(rows, "g string, x double, z double")
    got = P.describe(df, ["x", "z"], exact=True, by="g").toPandas().set_index(["g", "column"])
    pdf = pd.DataFrame(rows, columns=["g", "x", "z"])
    for (g, c), r in got.iterrows():
        v = pdf[pdf.g == g][c].dropna()
        assert r["count"] == len(v)
        if len(v) == 0:
            assert r[["mean", "min", "q25", "q50", "q75", "max"]].isna().all()
            continue
        assert r["mean"] == pytest.approx(v.mean())
        assert r["min"] == v.min() and r["max"] == v.max()
        assert [r.q25, r.q50, r.q75] == pytest.approx(list(v.quantile([0.25, 0.5, 0.75])))
        if len(v) > 1:
            assert r["std"] == pytest.approx(v.std())
    assert len(got) == 6


def test_first_rows_with_copies_of_the_last_one(spark):
    rows = [(i // 3, i % 2, i) for i in range(600)] + [(900, None, 0)]
    table = spark.createDataFrame(rows, "flow_id long, y int, n long")
    ordered = S.with_order(table, 5, "test-copies", bits=4)
    for quota in (0, 1, 50, 51, 52, 300, 400):
        marked = S.first_k(ordered, "y", {0: quota, 1: 7})
        taken = marked.filter("_selected").toPandas()
        assert marked.count() == len(rows)
        assert taken.groupby("y").size().to_dict() == {y: min(300, q) for y, q in ((0, quota), (1, 7)) if q}
        keys = marked.filter("y = 0").toPandas().sort_values(S.BUCKET, kind="stable")
        in_order = keys.sort_values([S.BUCKET, S.KEY])[S.KEY].tolist()[:quota]
        assert sorted(in_order) == sorted(taken[taken.y == 0][S.KEY])


def test_capping_reads_the_rows_only_to_choose_from_them(spark):
    table = spark.createDataFrame([(i, int(i < 20), float(i)) for i in range(200)], "flow_id long, y int, x double")
    chosen = S.cap_groups(table.where("x >= 0"), "y", 50, 7, "test-cap", only=[0])
    plan = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and "Join" not in plan and "Window" not in plan
    assert chosen.groupBy("y").count().orderBy("y").collect() == [(0, 50), (1, 20)]
