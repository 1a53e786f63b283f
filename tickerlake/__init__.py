"""Market-data analytics on Spark.

Keeps daily price histories up to date from landed provider responses, scores
news headlines against a sentiment lexicon, derives technical indicators and
random-forest price forecasts, and publishes per-company summaries and
chart-ready tables.  Every operator is a ``DataFrame -> DataFrame`` function in
which the ticker is a column, so one plan serves any number of companies.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
