"""Lifetime-value network: trains with early stopping, scoring from the saved weights
reproduces the training predictions, and a resumed run continues the same history."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.operators import neural
from demandlens.plans import customer_value, future_spend
from demandlens.sources.storage import fresh_path


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(autouse=True)
def few_epochs(monkeypatch):
    monkeypatch.setattr(customer_value, "MAX_EPOCHS", 6)


def test_training_then_scoring_agree(spark, root):
    test_rows = customer_value.run_customer_value_training(spark, root)
    assert test_rows.count() > 0
    scored = customer_value.run_customer_value_scoring(spark, root)
    both = scored.join(test_rows, "guest_id")
    assert both.count() == test_rows.count()
    gap = both.select(F.max(F.abs(F.col("prediction") - F.col("predicted_clv")))).first()[0]
    assert gap < 1e-6


def test_history_has_one_best_epoch(spark, root):
    hist = customer_value.run_training_epoch_history(spark, root).toPandas()
    assert list(hist["epoch"]) == sorted(hist["epoch"])
    assert hist["epoch"].is_unique
    assert hist["train_loss"].notna().all()
    assert list(hist["epoch"][hist["is_best"]]) == [hist["epoch"][hist["test_loss"].idxmin()]]


def test_resume_job_lists_every_epoch_once(spark, root):
    hist = customer_value.run_clv_training_resume(spark, root).toPandas()
    assert list(hist["epoch"]) == [1, 2, 3, 4, 5, 6]


def test_early_stopping_keeps_the_last_improving_epoch():
    assert neural.early_stop([5, 4, 4, 4.5, 3], patience=2) == (4, 2)
    assert neural.early_stop([5, 4, 3], patience=2) == (None, 3)
    assert neural.early_stop([], patience=2) == (None, None)


@pytest.fixture(scope="module")
def rows(spark):
    """Guests made up for the test: the label is twice the first feature less the second."""
    draw = np.random.default_rng(4)
    table = [(k, *map(float, x), float(2 * x[0] - x[1])) for k, x in enumerate(draw.normal(size=(700, 2)))]
    guests = spark.createDataFrame(table, "guest_id long, a double, b double, label double")
    return guests.withColumn("split", F.when(F.col("guest_id") % 5 == 0, "test").otherwise("train"))


def test_weights_do_not_depend_on_partitions(spark, rows):
    start = neural.Model(["a", "b"], 0.0, 2.0, neural.Layout(2).init())
    states = []
    for partitions in (2, 8):
        dealt, turns = neural.dealt_rows(rows, ["a", "b"])
        spread = dealt.repartition(partitions, "batch").sortWithinPartitions("turn", "batch", "x")
        states.append(neural.train_epoch(spread, turns, start, 1)[0].state)
    assert np.abs(states[0] - start.state).max() > 1e-3
    np.testing.assert_allclose(*states, rtol=1e-7, atol=1e-9)


def test_first_update_is_the_gradient_of_all_batches(spark, rows):
    layout = neural.Layout(2)
    start = neural.Model(["a", "b"], 0.0, 1.0, layout.init())
    dealt, _ = neural.dealt_rows(rows, ["a", "b"])
    state, errors, count = neural.update_job(dealt, start, 1, 1)
    batches = {}
    for row in dealt.orderBy("turn", "batch").toPandas().itertuples():
        batches.setdefault(row.batch, []).append((row.x, row.y))
    total, loss = np.zeros(layout.n_params), 0.0
    for number, members in batches.items():
        p, bn, _, _ = layout.unpack(start.state.copy())
        x, y = map(np.array, zip(*members))
        mse, g = neural.train_step(p, bn, x, y, np.random.default_rng([42, 1, number]))
        total, loss = total + len(y) * np.concatenate([g[name].ravel() for name, _ in layout.shapes]), loss + mse
    assert count == len(batches) == 11
    assert np.isclose(errors, loss, rtol=0.05)  # rows of a batch meet other dropped units in another order
    first_moment = layout.unpack(state)[2]
    assert np.corrcoef(first_moment, total)[0, 1] > 0.95


def test_resumed_training_equals_an_uninterrupted_run(spark, rows):
    whole, parts = fresh_path(spark, "test"), fresh_path(spark, "test")
    expected, _ = customer_value.train_network(rows, ["a", "b"], whole, max_epochs=4)
    customer_value.train_network(rows, ["a", "b"], parts, max_epochs=4, stop_after=2)
    resumed, _ = customer_value.train_network(rows, ["a", "b"], parts, max_epochs=4)
    np.testing.assert_allclose(resumed.state, expected.state, rtol=1e-7, atol=1e-9)
    assert spark.read.parquet(f"{parts}/history").count() == 4


def test_network_learns_a_plain_rule(spark, rows):
    model, tested = customer_value.train_network(rows, ["a", "b"], fresh_path(spark, "test"), max_epochs=25)
    scored = neural.predict(tested, model, ["label"]).toPandas()
    assert np.corrcoef(scored["label"], scored["prediction"])[0, 1] > 0.95


def test_training_stays_in_single_precision():
    p, bn, _, _ = neural.Layout(2).unpack(neural.Layout(2).init().astype(np.float32))
    x = np.random.default_rng(1).normal(size=(64, 2)).astype(np.float32)
    _, gradients = neural.train_step(p, bn, x, x[:, 0], np.random.default_rng(2))
    assert {g.dtype for g in gradients.values()} == {np.dtype(np.float32)}


def test_large_tables_get_more_updates_from_an_epoch():
    assert [neural.updates_of(batches) for batches in (1, 3, 11, 8000)] == [1, 3, 4, 4]
    assert neural.updates_of(24_000) == 11
    assert neural.updates_of(140_000) == neural.updates_of(10_000_000) == 32


def test_guests_are_filtered_on_written_features(spark, root):
    rows, names = customer_value.prepared_rows(spark.read.parquet(f"{root}/guests.parquet"))
    assert rows.count() == rows.dropna(subset=names).count() > 0
    assert all("customer_value_rows" in path for path in rows.inputFiles())


def test_future_spend_keeps_features_and_unknown_spending(spark, root):
    found = future_spend.run_guest_future_spend(spark, root)
    assert found.columns == ["guest_id", "features_at", *future_spend.FEATURES, "actual_spend", "predicted_spend"]
    rows = found.toPandas()
    assert not rows.duplicated(["guest_id", "features_at"]).any()
    assert rows["predicted_spend"].notna().all()
    assert (rows["total_spend"] >= 0).all() and (rows["bill_count"] >= 1).all()
    today = rows["features_at"] == "2025-01-01"
    assert 0 < today.sum() < len(rows)
    assert (rows["actual_spend"].isna() == today).all()
    assert found.where("actual_spend is null").count() == today.sum()
