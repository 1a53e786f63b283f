"""DataFrame operators: history refresh, indicators, features, sentiment,
forecasts and summaries.  Each takes and returns DataFrames."""
