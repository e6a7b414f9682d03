"""Tests that histogram-based boosting, used for large training sets, matches Spark ML."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from yearahead import session
from yearahead.models import boosting, trees
from yearahead.models.hyperparams import Hyperparams
from yearahead.models.trees import ReturnModel, TrainingData

FEATURES = ["smooth", "gappy", "coarse", "sparse", "constant", "noise"]


def generate_feature_df(spark, n_rows: int):
    """Generate synthetic stock features with nulls, ties and many zeros. One ticker is null."""
    df = spark.range(n_rows, numPartitions=4).selectExpr(
        "nullif(string(id DIV 60), '7') AS stock",
        "add_months(DATE'2015-01-01', int(id % 60)) AS date",
        "randn(1) AS smooth",
        "IF(rand(20) < 0.2, NULL, randn(30)) AS gappy",
        "floor(rand(40) * 5) - 2 AS coarse",
        "IF(rand(50) < 0.6, 0, randn(60)) AS sparse",
        "1D AS constant",
        "rand(70) AS noise",
        "sin(id DIV 60) + randn(80) AS own",
    )
    signal_expr = "own + smooth * coarse + coalesce(gappy, 2) + abs(sparse)"
    return session.materialize(
        df.selectExpr("*", f"IF(own > 3, NULL, {signal_expr}) AS target")
    )


def predictions(model: ReturnModel, df) -> np.ndarray:
    return model.predict(df).orderBy("stock", "date").toPandas().prediction.to_numpy()


@pytest.mark.parametrize(
    "n_rows, hyperparams",
    [
        (45_000, Hyperparams(n_trees=5, max_depth=4)),
        (
            20_000,
            Hyperparams(
                3, 4, 0.8, min_leaf_rows=320, feature_fraction=0.6, max_bins=128
            ),
        ),
        (900, Hyperparams(n_trees=2, max_depth=3, max_bins=300)),
    ],
)
def test_histogram_boosting_matches_spark_ml(spark, monkeypatch, n_rows, hyperparams):
    df = generate_feature_df(spark, n_rows)
    expected = TrainingData(df, FEATURES).fit(hyperparams, seed=6)
    monkeypatch.setattr(trees, "BINNED_FIT_ROWS", 0)
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 0)
    limits = {
        "_MIN_TASK_ROWS": 10_000,
        "_MAX_BINS_PER_JOB": 2000,
        "_TREES_PER_CHECKPOINT": 4,
    }
    for name, value in limits.items():
        monkeypatch.setattr(boosting, name, value)
    model = TrainingData(df.repartition(3), FEATURES).fit(hyperparams, seed=6)

    np.testing.assert_allclose(
        predictions(model, df), predictions(expected, df), 0, 1e-9
    )
    assert model.trees.totalNumNodes == expected.trees.totalNumNodes
    importances = [
        fitted.trees.featureImportances.toArray() for fitted in (model, expected)
    ]
    np.testing.assert_allclose(*importances, 0, 1e-9)


def test_large_fit_leaves_no_cached_rdds_and_supports_save_and_load(
    spark, monkeypatch, tmp_path
):
    df = generate_feature_df(spark, 300_000).dropna(subset="target")
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("fitted row by row")
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    model = TrainingData(df, FEATURES).fit(Hyperparams(n_trees=4, max_depth=2), seed=6)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids

    model.save(str(tmp_path))
    scored_df = ReturnModel.load(spark, str(tmp_path)).predict(df)
    mse, variance = scored_df.selectExpr(
        "avg(pow(prediction - target, 2))", "var_pop(target)"
    ).first()
    errors = model.errors_by_tree(df)
    assert errors[-1] == pytest.approx(mse) and (np.diff([variance, *errors]) < 0).all()


def test_binned_rows_are_stored_in_packed_blocks(spark, monkeypatch):
    monkeypatch.setattr(trees, "BINNED_FIT_ROWS", 0)
    data = TrainingData(generate_feature_df(spark, 6000), FEATURES)
    _, blocks = data._binned.prepare(max_bins=32, seed=6)
    sizes = [(len(bins), len(labels)) for bins, labels, *_ in blocks.collect()]
    assert sizes == [
        ((len(FEATURES) + 1) * data.encoder.n_rows, 8 * data.encoder.n_rows)
    ]
