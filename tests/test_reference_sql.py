"""Jobs against their reference SQL on the scale-0.01 tables and the odd tables."""

import pytest

from helpers import assert_frames_match, duck
from tickerlake.plans import history_jobs as H
from tickerlake.plans import indicator_jobs as I

CASES = {
    "high_water_mark": (H.high_water_mark, H.HIGH_WATER_MARK_SQL, ["ticker"]),
    "refresh_plan": (H.refresh_plan, H.REFRESH_PLAN_SQL, ["ticker"]),
    "dedupe_bars": (H.dedupe_bars, H.DEDUPE_BARS_SQL, ["ticker", "date"]),
    "refresh_history": (H.refresh_history, H.REFRESHED_BARS_SQL, ["ticker", "date"]),
    "latest_quote": (H.latest_quote, H.LATEST_QUOTE_SQL, ["ticker"]),
    "sma": (I.sma, I.SMA_SQL, ["ticker", "date"]),
    "rolling_std": (I.rolling_std, I.ROLLING_STD_SQL, ["ticker", "date"]),
    "avg_gain_loss": (I.avg_gain_loss, I.AVG_GAIN_LOSS_SQL, ["ticker", "date"]),
    "rsi": (I.rsi, I.RSI_SQL, ["ticker", "date"]),
    "model_features": (I.model_features, I.MODEL_FEATURES_SQL, ["ticker", "date"]),
    "chart_indicators": (I.chart_indicators, I.CHART_INDICATORS_SQL, ["ticker", "date"]),
    "bootstrap_quotes": (H.bootstrap_quotes, H.BOOTSTRAP_QUOTES_SQL, ["ticker", "date"]),
    "incremental_quotes": (H.incremental_quotes, H.INCREMENTAL_QUOTES_SQL, ["ticker", "date"]),
    "sort_history": (H.sort_history, H.SORT_HISTORY_SQL, ["ticker", "date"]),
    "tail_history": (H.tail_history, H.TAIL_HISTORY_SQL, ["ticker", "date"]),
    "min_history_gate": (I.min_history_gate, I.MIN_HISTORY_GATE_SQL, ["ticker", "date"]),
    "training_matrix": (I.training_matrix, I.TRAINING_MATRIX_SQL, ["ticker", "date"]),
    "weekly_projection": (I.weekly_projection, I.WEEKLY_PROJECTION_SQL, ["ticker"]),
    "rebuild_history": (H.rebuild_history, H.REBUILD_HISTORY_SQL, ["ticker", "date"]),
    "price_delta": (I.price_delta, I.PRICE_DELTA_SQL, ["ticker", "date"]),
    "bollinger_bands": (I.bollinger_bands, I.BOLLINGER_BANDS_SQL, ["ticker", "date"]),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    job, sql, key = CASES[name]
    root = f"{data_dir}/{scale}"
    got = job(spark, root).toPandas()
    want = duck(root).execute(sql).df()
    # Floating-point windows differ between engines in the last bits.
    assert_frames_match(got, want, key, rel=1e-7)
