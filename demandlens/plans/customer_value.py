"""Customer lifetime value: train the network on an 80/20 guest split with early
stopping, keep the best epoch, save weights and scaling, score every guest, and resume
an interrupted run from its last saved epoch.

A run folder (below the shared checkpoint folder) holds:

* ``epochs/`` - the full training state after each epoch (parameters, Adam moments,
  batch-norm statistics) and the history so far, one write per epoch; a restart resumes from
  the last one;
* ``weights/`` and ``scaling/`` - the best epoch's state and the fitted feature and
  label scaling, used for scoring;
* ``history/`` - one row per epoch with losses, test metrics and the best-epoch flag.
"""

from __future__ import annotations

import json
import time

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators import neural as N
from demandlens.operators.encoding import fit_standardizer, hash_split, scaling_of, standardize
from demandlens.plans.customers import AS_OF, value_features
from demandlens.sources.files import write_parquet
from demandlens.sources.storage import content_mark, fresh_path, keep_table, shared_path
from demandlens.sources.tables import Tables

#: Settings of a training run; runs with other settings are other models.
MAX_EPOCHS, PATIENCE, SEED = 100, 10, 42
HISTORY_SCHEMA = (
    "epoch int, train_loss double, test_loss double, test_mae double, test_rmse double, "
    "test_r2 double, is_best boolean"
)


def prepared_rows(guests: DataFrame, as_of: str = AS_OF) -> tuple[DataFrame, list[str]]:
    """Labelled guests with complete features and their hash split.

    The features are written first: a filter on them in the same plan would have Spark derive each
    one twice, in code too long for the JVM to compile.
    """
    features, _, names = value_features(guests, as_of)
    complete = keep_table(features, "customer_value_rows").dropna(subset=names)
    return hash_split(complete, "guest_id"), names


def _save_vector(spark: SparkSession, vec: np.ndarray, path: str) -> None:
    rows = [(i, vec[o:o + N.CHUNK].tolist()) for i, o in enumerate(range(0, len(vec), N.CHUNK))]
    write_parquet(spark.createDataFrame(rows, "chunk int, values array<double>"), path)


def _load_vector(spark: SparkSession, path: str) -> np.ndarray:
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["chunk"])
    return np.concatenate([np.asarray(r["values"], dtype=np.float64) for r in rows])


def _save_scaling(spark: SparkSession, model: N.Model, scaling: dict, path: str) -> None:
    rows = [(i, f, float(scaling[f][0]), float(scaling[f][1])) for i, f in enumerate(model.features)]
    rows.append((-1, "label", model.label_mean, model.label_std))
    write_parquet(spark.createDataFrame(rows, "position int, feature string, mean double, std double"), path)


def load_model(spark: SparkSession, run_dir: str) -> tuple[N.Model, dict]:
    """The saved best network and its feature scaling."""
    rows = sorted(spark.read.parquet(f"{run_dir}/scaling").collect(), key=lambda r: r["position"])
    label = [r for r in rows if r["position"] < 0][0]
    feats = [r for r in rows if r["position"] >= 0]
    scaling = {r["feature"]: (r["mean"], r["std"]) for r in feats}
    model = N.Model([r["feature"] for r in feats], label["mean"], label["std"], _load_vector(spark, f"{run_dir}/weights"))
    return model, scaling


EPOCH_SCHEMA = "epoch int, chunk int, values array<double>, history string"


def _save_epoch(spark: SparkSession, run_dir: str, history: list, state: np.ndarray) -> None:
    chunks = [state[o:o + N.CHUNK] for o in range(0, len(state), N.CHUNK)]
    columns = [[len(history)] * len(chunks), [*range(len(chunks))], chunks, [json.dumps(history)] * len(chunks)]
    table = pa.table([*map(pa.array, columns)], ["epoch", "chunk", "values", "history"])
    spark.createDataFrame(table, EPOCH_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run_dir}/epochs")


def _load_epoch(spark: SparkSession, run_dir: str, epoch: int) -> np.ndarray:
    rows = spark.read.schema(EPOCH_SCHEMA).parquet(f"{run_dir}/epochs").where(F.col("epoch") == epoch).collect()
    return np.concatenate([r["values"] for r in sorted(rows, key=lambda r: r["chunk"])])


def _saved_history(spark: SparkSession, run_dir: str) -> list:
    """History up to the last epoch that was written; empty if there is none."""
    try:
        epochs = spark.read.schema(EPOCH_SCHEMA).parquet(f"{run_dir}/epochs")
        return json.loads(epochs.agg(F.max_by("history", "epoch")).first()[0] or "[]")
    except AnalysisException:
        return []


def _finished_runs(guests: DataFrame) -> str:
    updates = f"{N.UPDATES}_{N.FULL_UPDATE}_{N.MOST_UPDATES}"
    settings = f"{AS_OF}_{MAX_EPOCHS}_{PATIENCE}_{SEED}_{N.BATCH}_{updates}".replace(" ", "_").replace(":", "")
    mark = content_mark(guests, guests.columns)
    return shared_path(guests.sparkSession, "models", "customer_value", settings, mark, "finished")


def train_and_save(guests: DataFrame) -> tuple[str, DataFrame]:
    """Train on ``guests`` in a new run folder and list it as finished for these guests.
    Returns the folder and the test guests' predictions as written."""
    spark = guests.sparkSession
    run_dir = fresh_path(spark, "models", "customer_value")
    model, test = train_value_model(spark, guests, run_dir)
    tested = N.predict(test, model, ["guest_id", "label"])
    out = keep_table(tested.select("guest_id", F.col("label").alias("actual"), "prediction"), "customer_value_test")
    done = spark.createDataFrame([(time.time(), run_dir)], "at double, run_dir string")
    done.write.mode("append").parquet(_finished_runs(guests))
    return run_dir, out


def trained_run(guests: DataFrame) -> str:
    """Folder of the latest finished run on the same guests; trains if there is none."""
    try:
        return guests.sparkSession.read.parquet(_finished_runs(guests)).agg(F.max_by("run_dir", "at")).first()[0]
    except AnalysisException:
        return train_and_save(guests)[0]


def train_value_model(
    spark: SparkSession,
    guests: DataFrame,
    run_dir: str,
    max_epochs: int | None = None,
    patience: int = PATIENCE,
    seed: int = SEED,
    stop_after: int | None = None,
) -> tuple[N.Model, DataFrame]:
    """Train the network on ``guests``; returns the best model and the scaled test rows.

    ``stop_after`` ends the run after that many epochs of this call (an interruption);
    a later call with the same folder continues from the last saved epoch.
    """
    rows, names = prepared_rows(guests)
    return train_network(rows, names, run_dir, max_epochs, patience, seed, stop_after)


def train_network(
    rows: DataFrame,
    names: list[str],
    run_dir: str,
    max_epochs: int | None = None,
    patience: int = PATIENCE,
    seed: int = SEED,
    stop_after: int | None = None,
) -> tuple[N.Model, DataFrame]:
    """Train on rows with ``guest_id``, ``label``, the features ``names`` and ``split``, for at most
    ``MAX_EPOCHS`` epochs unless told otherwise; see :func:`train_value_model`."""
    spark, max_epochs = rows.sparkSession, max_epochs or MAX_EPOCHS
    scaling = scaling_of(fit_standardizer(rows.where(F.col("split") == "train"), names))
    scaled = standardize(rows, scaling, names, suffix="")
    test_rows = scaled.where(F.col("split") == "test").select("guest_id", "label", *names)
    train, turns = N.dealt_rows(scaled.where(F.col("split") == "train"), names)
    test, _ = N.dealt_rows(test_rows, names)
    mean, std = train.agg(F.avg("y"), F.stddev_pop("y")).first()

    history = _saved_history(spark, run_dir)
    state = _load_epoch(spark, run_dir, len(history)) if history else N.Layout(len(names)).init(seed)
    model = N.Model(names, float(mean or 0.0), float(std or 1.0), state)
    last = min(max_epochs, len(history) + stop_after) if stop_after is not None else max_epochs
    stopped = lambda: N.early_stop([h[2] for h in history], patience)[0] is not None
    while len(history) < last and not stopped():
        epoch = len(history) + 1
        model, train_loss = N.train_epoch(train, turns, model, epoch, seed)
        ev = N.evaluate_job(test, model)
        history.append([epoch, train_loss, ev["loss"], ev["mae"], ev["rmse"], ev["r2"]])
        _save_epoch(spark, run_dir, history, model.state)
    train.unpersist()
    test.unpersist()

    _, best_epoch = N.early_stop([h[2] for h in history], patience)
    if best_epoch:
        model = N.Model(names, model.label_mean, model.label_std, _load_epoch(spark, run_dir, best_epoch))
    if len(history) == max_epochs or stopped():
        _save_vector(spark, model.state, f"{run_dir}/weights")
        _save_scaling(spark, model, scaling, f"{run_dir}/scaling")
        table = [(int(h[0]), *[None if v is None else float(v) for v in h[1:]], h[0] == best_epoch) for h in history]
        write_parquet(spark.createDataFrame(table, HISTORY_SCHEMA), f"{run_dir}/history")
    return model, test_rows


def _guests(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).guests


def run_customer_value_training(spark: SparkSession, root: str) -> DataFrame:
    """Train with early stopping; one row per test guest with the best model's prediction."""
    return train_and_save(_guests(spark, root))[1]


def run_training_epoch_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-epoch losses and test metrics of the training run, with the best epoch."""
    return spark.read.parquet(f"{trained_run(_guests(spark, root))}/history").orderBy("epoch")


def score_guests(spark: SparkSession, guests: DataFrame, run_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Score every guest whose visits parse, labelled or not, with the saved model."""
    model, scaling = load_model(spark, run_dir)
    features, _, names = value_features(guests, as_of, labelled_only=False)
    for f in model.features:
        if f not in names:
            features = features.withColumn(f, F.lit(0))
    scaled = standardize(features, scaling, model.features, suffix="")
    preds = N.predict(scaled, model, ["guest_id", "label"], name="predicted_clv")
    return preds.select("guest_id", "label", "predicted_clv")


def run_customer_value_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score all guests with the model saved for them (trained first if there is none)."""
    guests = _guests(spark, root)
    return keep_table(score_guests(spark, guests, trained_run(guests)), "customer_value_scores")


def run_clv_training_resume(spark: SparkSession, root: str, interrupt_after: int = 3) -> DataFrame:
    """Start a fresh run, stop it after ``interrupt_after`` epochs, then resume it from the
    last saved epoch to completion; returns the full epoch history."""
    run_dir, guests = fresh_path(spark, "models", "customer_value_resumed"), _guests(spark, root)
    train_value_model(spark, guests, run_dir, stop_after=interrupt_after)
    train_value_model(spark, guests, run_dir)
    return spark.read.parquet(f"{run_dir}/history").orderBy("epoch")
