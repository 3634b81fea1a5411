"""Regression and classification models on MLlib, fitted on distributed tables.

* Ridge: features standardised with the training mean and population standard
  deviation (a zero std becomes 1), then ``LinearRegression`` with the normal-equation
  solver. The standardisation is a ``SQLTransformer`` with the fitted statistics as
  literals, so the whole thing is one savable ``PipelineModel``. MLlib minimises
  ``1/(2n) SSE + regParam / (2 sigma_y) |w|^2`` (sigma_y: population std of the label),
  so ``SSE + alpha |w|^2`` is reached with ``regParam = alpha * sigma_y / n``; the
  intercept is not penalised.
* Forest: ``RandomForestRegressor`` trying every feature at each split.

Training tables here are aggregates (one row per outlet-month), cached for the
iterative fits and spread over a number of partitions that follows their row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.operators.encoding import fit_standardizer, scaling_of

#: Tasks that share a training table, whatever its size.
TRAINING_SHARDS = 4

# Memory for the per-node statistics of one pass over the data when growing trees. A
# larger budget splits more nodes per pass (fewer Spark jobs); the trees are the same.
NODE_BATCH_MB = 1024


def training_frame(train: DataFrame, cols: Sequence[str], shards: int = TRAINING_SHARDS) -> tuple[DataFrame, int]:
    """Cache the training columns; returns (frame, n).

    Rows are dealt and ordered by their values, so trees draw the same samples from the
    same rows however the input was stored.
    """
    data = train.select(*cols).repartition(shards, *cols).sortWithinPartitions(*cols)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    return data, data.count()


def standardize_stage(scaling: dict[str, tuple[float, float]], cols: Sequence[str], suffix: str = "__z") -> SQLTransformer:
    """A savable stage adding ``<col><suffix>`` = (x - mean) / std with literal statistics."""
    exprs = []
    for c in cols:
        mean, std = scaling[c]
        mean = 0.0 if mean is None else float(mean)
        std = 1.0 if std is None else float(std)
        exprs.append(f"(CAST(`{c}` AS DOUBLE) - ({mean!r})) / ({std!r}) AS `{c}{suffix}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def fit_ridge(
    train: DataFrame, features: Sequence[str], label: str, alpha: float = 10.0
) -> PipelineModel:
    """Ridge regression on train-standardised features (see module notes)."""
    data, n = training_frame(train, [*features, label])
    try:
        scaling = scaling_of(fit_standardizer(data, features))
        label_std = data.agg(F.stddev_pop(label)).first()[0] or 0.0
        reg = alpha * label_std / n if label_std > 0 else alpha / n
        z = [f"{c}__z" for c in features]
        pipe = Pipeline(
            stages=[
                standardize_stage(scaling, features),
                VectorAssembler(inputCols=z, outputCol="features", handleInvalid="keep"),
                LinearRegression(
                    featuresCol="features", labelCol=label, solver="normal", regParam=reg,
                    elasticNetParam=0.0, standardization=False, fitIntercept=True,
                ),
            ]
        )
        return pipe.fit(data)
    finally:
        data.unpersist()


def fit_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 300,
    depth: int = 8,
    min_leaf: int = 2,
    seed: int = 42,
    max_bins: int = 64,
) -> PipelineModel:
    """Random forest regression on unscaled features, all features tried per split."""
    data, _ = training_frame(train, [*features, label])
    try:
        pipe = Pipeline(
            stages=[
                VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep"),
                RandomForestRegressor(
                    featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth,
                    minInstancesPerNode=min_leaf, seed=seed, featureSubsetStrategy="all",
                    maxBins=max_bins, subsamplingRate=1.0, bootstrap=True, maxMemoryInMB=NODE_BATCH_MB,
                ),
            ]
        )
        return pipe.fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, df: DataFrame, name: str = "prediction") -> DataFrame:
    """Score ``df``; a prediction that is NaN (missing feature) becomes NULL. Adds only
    ``name`` to the input columns."""
    cols = df.columns
    scored = model.transform(df)
    p = F.col("prediction")
    return scored.select(*cols, F.when(F.isnan(p), None).otherwise(p).cast("double").alias(name))


def ridge_coefficients(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """``(feature, coefficient)`` on the standardised scale, plus ``intercept``."""
    lr = model.stages[-1]
    coefs = [float(x) for x in lr.coefficients.toArray()]
    return [*zip(features, coefs), ("intercept", float(lr.intercept))]


def forest_importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """Impurity-based importance per feature (normalised to sum to 1)."""
    imp = model.stages[-1].featureImportances.toArray()
    return [(f, float(v)) for f, v in zip(features, imp)]
