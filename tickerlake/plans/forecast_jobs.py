"""Forecast jobs on a forest for all tickers, or on one for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import forecast as fc
from tickerlake.plans.inputs import features
from tickerlake.session import materialize


def price_forecast(spark: SparkSession, root: str, **params) -> DataFrame:
    """Next-day and next-week prices of every eligible ticker."""
    return fc.price_forecast(features(spark, root), **params)


def predict_next_close(spark: SparkSession, root: str, **params) -> DataFrame:
    """Next close of every eligible ticker, from its own forest."""
    return fc.predict_next_close(features(spark, root), **params)


def per_ticker_forecast(spark: SparkSession, root: str, **params) -> DataFrame:
    """Next-day and next-week prices of every eligible ticker, from its own forest."""
    return fc.per_ticker_forecast(features(spark, root), **params)


def fit_forest(spark: SparkSession, root: str, **params) -> DataFrame:
    """Fit the pooled forest and those per ticker on the training matrix, and describe each."""
    found = materialize(features(spark, root), "model_features")
    pooled = fc.fit_forest(found, **params)
    return pooled.unionByName(fc.fit_forest(found, mode="per_ticker", **params), allowMissingColumns=True)


def forecast_backtest(spark: SparkSession, root: str, **params) -> DataFrame:
    """Errors of both kinds of forest on each ticker's last labelled rows, held out of the fit."""
    return fc.forecast_backtest(features(spark, root), **params)
