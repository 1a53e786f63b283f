"""Landed news responses as the provider sends them: nested JSON texts.

A response with status ``ok`` lists articles, newest first; any other one holds a
code and a message.  Texts that are no valid JSON are set aside and stop nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.sources.news import parse_instant

ARTICLE = (
    "struct<source: struct<id: string, name: string>, author: string, title: string, description: string,"
    " url: string, urlToImage: string, publishedAt: string, content: string>"
)
RESPONSE = f"struct<status: string, totalResults: bigint, code: string, message: string, articles: array<{ARTICLE}>>"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``articles`` to landed responses (``body`` and any other columns).

    ``outcome`` is ``unreadable`` if the body isn't one valid JSON object,
    ``error`` if its status isn't ``ok``, ``empty`` without articles, else ``ok``.
    """
    # As the only element of an array, so that text after the object makes it invalid.
    items = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<{RESPONSE}>", {"allowSingleQuotes": "false"})
    parsed = responses.withColumn("_items", items)
    answer = F.get("_items", F.lit(0))
    n = F.size(F.coalesce(answer["articles"], F.array().cast(f"array<{ARTICLE}>")))
    outcome = (
        F.when((F.coalesce(F.size("_items"), F.lit(0)) != 1) | answer.isNull(), "unreadable")
        .when(~answer["status"].eqNullSafe("ok"), "error")
        .when(n == 0, "empty")
        .otherwise("ok")
    )
    found = parsed.withColumn("outcome", outcome)
    return found.withColumn("articles", F.when(F.col("outcome") == "ok", answer["articles"])).drop("_items")


def response_articles(parsed: DataFrame) -> DataFrame:
    """Typed article rows of readable responses, ranked as the response lists them."""
    rows = parsed.select("request_id", "ticker", "language", "requested_at", F.posexplode("articles").alias("rank", "a"))
    return rows.select(
        "request_id",
        "rank",
        "ticker",
        "language",
        "requested_at",
        parse_instant("a.publishedAt").alias("published_at"),
        F.col("a.source.name").alias("source_name"),
        *[F.col(f"a.{c}").alias(c) for c in ("author", "title", "description", "content", "url")],
    )
