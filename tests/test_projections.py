"""Projections, densities and detector laws against NumPy calculations."""

import math

import numpy as np
import pytest

from flowlens.functions.columns import PLOT_FEATURES
from flowlens.plans import cleaning, modelling, models, profiling


def test_pca_matches_eigendecomposition(spark, tiny):
    scaled = modelling.standardize_features(spark, tiny).toPandas()
    x = np.stack(scaled.scaled.to_numpy())
    cov = np.cov(x, rowvar=False, bias=True)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:2]
    comps = modelling.pca_components(spark, tiny).toPandas()
    for c, idx in enumerate(order, start=1):
        want = vectors[:, idx]
        want = want if want[np.argmax(np.abs(want))] > 0 else -want
        got = comps[comps.component == c].sort_values("position")
        assert got.loading.to_numpy() == pytest.approx(want, abs=1e-6)
        assert got.variance.iloc[0] == pytest.approx(values[idx], rel=1e-9)
        assert got.explained.iloc[0] == pytest.approx(values[idx] / values.sum(), rel=1e-9)


def test_class_density_matches_numpy(spark, tiny):
    got = profiling.class_density(spark, tiny).toPandas()
    flows = cleaning.clean_flows(spark, tiny).toPandas()
    flows = flows[flows.label.notna()]
    for feature in PLOT_FEATURES:
        values = flows[["label", feature]].dropna()
        total = len(values)
        for label, part in values.groupby("label"):
            x = part[feature].to_numpy(dtype=float)
            n, s = len(x), x.std(ddof=1) if len(x) > 1 else 0.0
            rows = got[(got.label == label) & (got.feature == feature)].sort_values("point")
            if n < 2 or s == 0:
                assert rows.empty
                continue
            h = s * n ** (-0.2)
            grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
            dens = (n / total) / (n * h * math.sqrt(2 * math.pi)) * np.exp(
                -((grid[:, None] - x[None, :]) ** 2) / (2 * h * h)
            ).sum(axis=1)
            assert rows.x.to_numpy() == pytest.approx(grid, rel=1e-9, abs=1e-9)
            assert np.abs(rows.density.to_numpy() - dens).max() <= 1e-3 * dens.max()


def test_forest_and_regression_laws(spark, tiny):
    forest = models.iforest_train_and_score(spark, tiny).toPandas()
    split = modelling.stratified_split(spark, tiny).toPandas()
    test_ids = sorted(split[split.split == "test"].flow_id)
    assert sorted(forest.flow_id) == test_ids
    assert forest.anomaly.between(-0.5, 0.5).all()
    assert ((forest.anomaly > 0).astype(int) == forest.pred).all()
    lr = models.logreg_test_scores(spark, tiny).toPandas()
    assert sorted(lr.flow_id) == test_ids
    assert lr.score.between(0, 1).all() and ((lr.score > 0.5).astype(int) == lr.pred).all()


def test_folds_partition_the_training_rows(spark, tiny):
    folds = modelling.stratified_folds(spark, tiny).toPandas()
    split = modelling.stratified_split(spark, tiny).toPandas()
    assert sorted(folds.flow_id) == sorted(split[split.split == "train"].flow_id)
    sizes = folds.groupby("fold").size()
    assert sizes.max() - sizes.min() <= 1
    for _, g in folds.groupby("y"):
        per = g.groupby("fold").size().reindex(range(1, 6), fill_value=0)
        assert per.max() - per.min() <= 1
    cv = models.cv_summary(spark, tiny).first()
    assert cv.folds == 5 and cv.std >= 0 and 0 <= cv.mean <= 1


def test_day_holdout_splits_by_day(spark, tiny):
    split = models.day_holdout_split(spark, tiny).toPandas()
    random_split = modelling.stratified_split(spark, tiny).toPandas()
    # Same rebalanced rows as the random split, divided by day instead.
    assert sorted(split.flow_id) == sorted(random_split.flow_id)
    held = set(split[split.split == "test"].day_name)
    assert len(held) == 1
    assert not (split[split.split == "train"].day_name.isin(held)).any()
    table = models.day_holdout_comparison(spark, tiny).toPandas()
    assert sorted(table.model) == ["Isolation Forest", "Logistic Regression"]
    assert set(table.held_out_day) == held
    assert (table.test_rows == (split.split == "test").sum()).all()
    test = split[split.split == "test"]
    assert (table.test_attacks == int(test.y.sum())).all()
    for c in ("precision", "recall", "f1", "pr_auc"):
        assert table[c].between(0, 1).all()


def test_every_day_held_out_in_turn(spark, tiny):
    split = models.day_holdout_split(spark, tiny).toPandas()
    held = split[split.split == "test"].day_name.iloc[0]
    every = models.day_holdout_all_days(spark, tiny).toPandas()
    assert every.groupby("held_out_day").size().eq(2).all()
    assert held in set(every.held_out_day)
    one = models.day_holdout_comparison(spark, tiny).toPandas().sort_values("model")
    mine = every[every.held_out_day == held].sort_values("model")
    assert mine.model.tolist() == one.model.tolist()
    assert mine.test_rows.tolist() == one.test_rows.tolist()
    for c in ("precision", "recall", "f1", "pr_auc"):
        assert mine[c].to_numpy() == pytest.approx(one[c].to_numpy(), abs=1e-3)
