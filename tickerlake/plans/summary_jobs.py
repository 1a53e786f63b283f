"""Jobs building, publishing and reading the per-company daily summary."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import features as feat
from tickerlake.operators import forecast as fc
from tickerlake.operators import history
from tickerlake.operators import sentiment as sen
from tickerlake.operators import summary as sm
from tickerlake.operators.indicators import chart_indicators
from tickerlake.plans.inputs import articles, bars, tables
from tickerlake.session import materialize, run_dir
from tickerlake.sources import summary_files as sf

log = logging.getLogger(__name__)


class UnknownCompanyError(LookupError):
    """No company of the current summary has the requested name."""


def ordered_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """The ordered set of companies a run processes."""
    return sm.ordered_watchlist(tables(spark, root).watchlist)


def _standin_assembled(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    b = materialize(bars(spark, root), "refreshed_bars")
    gated = feat.min_history_gate(feat.model_features(b))
    sentiment = sen.company_sentiment(t.watchlist, t.news_requests, articles(spark, root), t.lexicon)
    return sm.assemble_summary(t.watchlist, history.latest_quote(b), feat.weekly_projection(gated), sentiment)


def assemble_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-company quote, stand-in forecast and sentiment, lined up by ticker."""
    return _standin_assembled(spark, root)


def summary_record(spark: SparkSession, root: str, run_ts: str = sm.DEFAULT_RUN_TS) -> DataFrame:
    """The nested summary record with the deterministic stand-in forecast."""
    return sm.summary_record(_standin_assembled(spark, root), run_ts)


def build_daily_summary(
    watchlist: DataFrame,
    refreshed: DataFrame,
    features: DataFrame,
    sentiment: DataFrame,
    run_ts: str | dt.datetime = sm.DEFAULT_RUN_TS,
    **forest_params,
) -> DataFrame:
    """Summary records of refreshed histories with the pooled forest's forecasts."""
    forecasts = fc.price_forecast(features, **forest_params)
    assembled = sm.assemble_summary(watchlist, history.latest_quote(refreshed), forecasts, sentiment)
    return sm.summary_record(assembled, run_ts)


def daily_summary(spark: SparkSession, root: str, run_ts: str = sm.DEFAULT_RUN_TS) -> DataFrame:
    """One nested summary record per company with a history and a forecast."""
    t = tables(spark, root)
    sentiment = sen.company_sentiment(t.watchlist, t.news_requests, articles(spark, root), t.lexicon)
    refreshed = materialize(bars(spark, root), "refreshed_bars")
    return build_daily_summary(t.watchlist, refreshed, feat.model_features(refreshed), sentiment, run_ts)


def run_status(spark: SparkSession, root: str) -> DataFrame:
    """Kept or skipped, and why, for every watchlist ticker."""
    b = materialize(bars(spark, root), "refreshed_bars")
    return sm.run_status(tables(spark, root).watchlist, b, feat.model_features(b))


def format_dates(spark: SparkSession, root: str, run_ts: str = sm.DEFAULT_RUN_TS) -> DataFrame:
    """Quote dates and run stamps as display text."""
    return sm.format_dates(history.latest_quote(bars(spark, root)), run_ts)


def write_summary_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the stand-in summary as one keyed JSON object and read it back."""
    path = f"{out or run_dir(spark, 'write_summary_json')}/daily_summary.json"
    if not sf.write_summary_json(materialize(summary_record(spark, root), "summary"), path):
        return _empty_json_rows(spark)
    return sf.read_summary_json(spark, path)


def _empty_json_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "ticker string, nome_empresa string, data_analise string, data string, abertura double, "
        "alta double, baixa double, fechamento double, volume bigint, sentimento_noticias double, "
        "proximo_dia double, proxima_semana double",
    )


def write_summary_xml(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the stand-in summary as one XML document and read it back."""
    path = f"{out or run_dir(spark, 'write_summary_xml')}/daily_summary.xml"
    if not sf.write_summary_xml(materialize(summary_record(spark, root), "summary"), path):
        return spark.createDataFrame(
            [],
            "ticker string, Nome string, DataAnalise string, Data string, Abertura double, Alta double, "
            "Baixa double, Fechamento double, Volume bigint, SentimentoNoticias double, "
            "proximo_dia double, proxima_semana double",
        )
    return sf.read_summary_xml(spark, path)


def read_summary_json(spark: SparkSession, root: str) -> DataFrame:
    """Every published summary file parsed; unreadable files are reported."""
    docs = tables(spark, root).summary_docs
    sf.report_problems(docs)
    return sf.read_summary_docs(docs).select(*sf.SUMMARY_COLUMNS)


def current_summary(spark: SparkSession, root: str) -> DataFrame:
    """The newest published summary; raises when it is empty or unreadable."""
    return sf.current_summary(tables(spark, root).summary_docs)


def summary_changes(spark: SparkSession, root: str) -> DataFrame:
    """New, missing and kept companies of the current summary, with their earlier figures."""
    docs = tables(spark, root).summary_docs
    current = sf.current_summary(docs)
    newest = sf.current_doc(docs).select("doc_id")
    return sm.summary_changes(current, sf.read_summary_docs(docs.join(newest, "doc_id", "left_anti")))


def company_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard figures of every company in the current summary."""
    return sm.company_kpis(current_summary(spark, root))


def forecast_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Published forecasts minus the published latest close."""
    return sm.forecast_deltas(current_summary(spark, root))


def format_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Display text of the published prices and scores."""
    return sm.format_metrics(current_summary(spark, root))


def company_list(spark: SparkSession, root: str) -> DataFrame:
    """Companies of the current summary in watchlist order."""
    return sm.company_list(current_summary(spark, root), tables(spark, root).watchlist)


def ticker_by_name(spark: SparkSession, root: str) -> DataFrame:
    """One ticker per company name of the current summary."""
    return sm.ticker_by_name(current_summary(spark, root), tables(spark, root).watchlist)


def company_detail(spark: SparkSession, root: str, ticker: str = sm.DEFAULT_TICKER) -> DataFrame:
    """The current summary record of one ticker."""
    return current_summary(spark, root).where(F.col("ticker") == F.lit(ticker))


def company_dashboard(spark: SparkSession, root: str, name: str = sm.DEFAULT_COMPANY) -> DataFrame:
    """One dashboard request: the named company's chart rows with its figures.

    Raises ``UnknownCompanyError`` when no company of the current summary has
    that name; warns when the company has no stored history.
    """
    t = tables(spark, root)
    current = current_summary(spark, root)
    found = sm.ticker_by_name(current, t.watchlist).where(F.col("name") == F.lit(name)).first()
    if found is None:
        raise UnknownCompanyError(f"no company named {name!r} in the current summary")
    ticker = found.ticker
    kpis = sm.company_kpis(current.where(F.col("ticker") == ticker)).select(
        "ticker", "name", "close_text", "sentiment_label", "next_day_text", "next_week_text"
    )
    chart = chart_indicators(bars(spark, root).where(F.col("ticker") == ticker))
    rows = chart.select("ticker", "date", "close", "bb_upper", "bb_lower", "sma_50").join(kpis, "ticker")
    if rows.isEmpty():
        log.warning("company %s (%s) has no stored history to chart", name, ticker)
    return rows
