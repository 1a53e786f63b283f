"""Random-forest price forecasts, from one forest for all tickers or one for each.

The pooled forest is fitted with MLlib over every eligible ticker at once.
Prices and the target are divided by the row's close and volume becomes
``ln(1 + volume)``, so tickers of any price level share one model; the
prediction is the model's ratio times the base close.

The forests per ticker (see ``ticker_forests``) learn from raw prices, so their
predictions stay within the prices that the ticker has had.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.features import FEATURES, min_history_gate, project_week, scoring_row, training_matrix
from tickerlake.operators.ticker_forests import ForestSettings, describe_ticker_forests, fit_ticker_forests, score_ticker_forests
from tickerlake.session import materialize
from tickerlake.sources.hadoop_files import path_exists, read_text, write_new_text

NUM_TREES = 100
SEED = 42
MAX_DEPTH = 8
MAX_BINS = 32
# Node statistics per pass; a larger budget means fewer passes over the data.
MAX_MEMORY_MB = 1024
#: Training rows that one task holds; how often each tree draws a row takes far more memory than the row.
ROWS_PER_TASK = 200_000

_PRICE_FEATURES = ["open", "high", "low", "close", "sma_7", "sma_14"]


def forest(num_trees: int = NUM_TREES, seed: int = SEED, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS) -> RandomForestRegressor:
    """A regression forest that considers every feature at every split."""
    return RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        seed=seed,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="all",
        bootstrap=True,
        subsamplingRate=1.0,
        maxMemoryInMB=MAX_MEMORY_MB,
        # Kept node ids are as large as the bagged rows, and each pass would read both twice.
        # Trees this shallow are walked from the root instead, with the same result.
        cacheNodeIds=False,
    )


def _assemble(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error").transform(df)


def normalized(df: DataFrame) -> DataFrame:
    """Scale-free features: prices over close, log volume; rows with close <= 0 left out."""
    close = F.col("close")
    out = df.where(close > 0).select(
        "*",
        *[(F.col(c) / close).alias(f"_n_{c}") for c in _PRICE_FEATURES],
        F.log1p("volume").alias("_n_volume"),
    )
    if "target" in df.columns:
        out = out.withColumn("label", F.col("target") / close)
    for c in [*_PRICE_FEATURES, "volume"]:
        out = out.withColumn(c, F.col(f"_n_{c}")).drop(f"_n_{c}")
    return out.where(F.col("volume").isNotNull())


def training_rows(training: DataFrame) -> DataFrame:
    """Assembled, normalised ``features`` and ``label``, written once for the many passes of a fit."""
    return materialize(_assemble(normalized(training)).select("features", "label"), "training_rows")


def _dealt(rows: DataFrame) -> DataFrame:
    """``rows`` in so many partitions that none is too large for a task of a fit."""
    needed = -(-rows.count() // ROWS_PER_TASK)
    return rows.repartition(needed) if needed > rows.rdd.getNumPartitions() else rows


def _fitted(rows: DataFrame, models: str | None, **params) -> RandomForestRegressionModel:
    """A forest fitted on ``rows``, or the one kept under ``models`` that learned from equal rows."""
    wanted = forest(**params)
    if models is None:
        return wanted.fit(_dealt(rows))
    spark = rows.sparkSession
    learned = rows.agg(F.count("*"), F.sum(F.xxhash64(vector_to_array("features"), "label").cast("decimal(38,0)"))).first()
    settings = sorted((p.name, str(v)) for p, v in wanted.extractParamMap().items())
    name = hashlib.sha256(repr((tuple(map(str, learned)), settings)).encode()).hexdigest()
    if path_exists(spark, f"{models}/{name}.txt"):
        return RandomForestRegressionModel.load(f"{models}/{read_text(spark, f'{models}/{name}.txt')}")
    model, folder = wanted.fit(_dealt(rows)), uuid.uuid4().hex
    model.save(f"{models}/{folder}")
    # Named only when it is complete.
    write_new_text(spark, f"{models}/{name}.txt", folder)
    return model


def _predicted(rows: DataFrame, training: DataFrame, models: str | None = None, **params) -> DataFrame | None:
    """``rows`` with the forest's ``prediction`` as a price; nothing without training rows."""
    fitted_on = training_rows(training)
    if fitted_on.isEmpty():
        return None
    scored = _fitted(fitted_on, models, **params).transform(_assemble(normalized(rows.withColumn("base", F.col("close")))))
    return scored.withColumn("prediction", F.col("prediction") * F.col("base"))


def price_forecast(
    features: DataFrame, min_rows: int = 50, horizon: int = 7, as_of: str = "latest", models: str | None = None, **params
) -> DataFrame:
    """Next-day and next-week price per eligible ticker.

    Eligible tickers have at least ``min_rows`` feature rows.  The scored row is
    the ``latest`` one or the ``last_labelled`` one, and its close is the base.
    Without any training row there are no forecasts.  With a folder for
    ``models``, a forest is kept there with a digest of the rows and settings it
    comes from, and an unchanged history uses it again.
    """
    gated = materialize(min_history_gate(features, min_rows), "gated_features")
    scored = _predicted(scoring_row(gated, as_of), training_matrix(gated), models, **params)
    if scored is None:
        scored = gated.select("ticker", F.col("close").alias("base"), F.lit(0.0).alias("prediction")).limit(0)
    return scored.select("ticker", "base", "prediction", *project_week("base", "prediction", horizon))


def predict_next_close(features: DataFrame, min_rows: int = 50, as_of: str = "latest", **params) -> DataFrame:
    """Next close per eligible ticker from that ticker's own forest; ``base`` is the scored row's close."""
    gated = materialize(min_history_gate(features, min_rows), "gated_features")
    trees = fit_ticker_forests(training_matrix(gated), ForestSettings(**params))
    scored = score_ticker_forests(trees, scoring_row(gated, as_of))
    return scored.select("ticker", "date", F.col("close").alias("base"), "prediction")


def per_ticker_forecast(features: DataFrame, min_rows: int = 50, horizon: int = 7, as_of: str = "last_labelled", **params) -> DataFrame:
    """Next-day and next-week price per eligible ticker from that ticker's own forest."""
    scored = predict_next_close(features, min_rows, as_of, **params)
    return scored.select("ticker", "base", "prediction", *project_week("base", "prediction", horizon))


def _errors(scored: DataFrame, model: str) -> DataFrame:
    """Mean errors per ticker of ``prediction``, and of forecasting no change."""
    return scored.groupBy("ticker", F.lit(model).alias("model")).agg(
        F.count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg(F.abs(F.col("prediction") - F.col("_target"))).alias("mae"),
        F.avg(F.abs(F.col("base") - F.col("_target"))).alias("naive_mae"),
    )


def forecast_backtest(features: DataFrame, holdout: int = 20, min_rows: int = 50, **params) -> DataFrame:
    """Mean errors of the pooled and the per-ticker forests on each ticker's last ``holdout`` labelled rows.

    The forests are fitted on all other rows.  Tickers without further rows are
    left out.  ``naive_mae`` is the error of forecasting no change.
    """
    labelled = training_matrix(min_history_gate(features, min_rows)).where("close > 0")
    newest = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("date")))
    n = F.count("*").over(Window.partitionBy("ticker"))
    rows = materialize(
        labelled.withColumn("_held", newest <= holdout).withColumn("_n", n).where(F.col("_n") > holdout).drop("_n"), "backtest_rows"
    )
    held, rest = rows.where("_held").withColumn("_target", F.col("target")), rows.where("not _held")
    own = score_ticker_forests(fit_ticker_forests(rest, ForestSettings(**params)), held.withColumn("base", F.col("close")))
    pooled = _predicted(held, rest, **params)
    errors = _errors(own, "per_ticker")
    return errors if pooled is None else errors.unionByName(_errors(pooled, "pooled"))


def fit_forest(features: DataFrame, min_rows: int = 50, mode: str = "pooled", **params) -> DataFrame:
    """Fit forests and describe each in a row: the ``pooled`` one, or the ``per_ticker`` ones.

    There are no rows if there is nothing to fit on.
    """
    training = training_matrix(min_history_gate(features, min_rows))
    if mode == "per_ticker":
        trees = materialize(fit_ticker_forests(training, ForestSettings(**params)), "ticker_forests")
        return describe_ticker_forests(trees).withColumn("mode", F.lit(mode))
    if mode != "pooled":
        raise ValueError(f"mode must be 'pooled' or 'per_ticker', not {mode!r}")
    rows = training_rows(training)
    summary = rows.agg(F.lit("pooled").alias("mode"), F.count("*").alias("training_rows")).where("training_rows > 0")
    if rows.isEmpty():
        return summary.select("*", *(F.lit(0).alias(c) for c in ("num_trees", "total_nodes")), *(F.lit(0.0).alias(f"importance_{c}") for c in FEATURES))
    model = _fitted(rows, None, **params)
    importances = zip(FEATURES, model.featureImportances.toArray().tolist(), strict=True)
    return summary.select(
        "*",
        F.lit(model.getNumTrees).alias("num_trees"),
        F.lit(model.totalNumNodes).alias("total_nodes"),
        *[F.lit(v).alias(f"importance_{name}") for name, v in importances],
    )
