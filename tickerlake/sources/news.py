"""Landed news responses as typed article rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ISO 8601 instant with seconds, an optional fraction and Z or a numeric offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def parse_instant(c) -> F.Column:
    """The instant in an ISO 8601 text, or null when it is missing or unreadable."""
    c = F.col(c) if isinstance(c, str) else c
    # Casts read offsets with a colon and minutes only.
    zoned = F.regexp_replace(F.regexp_replace(c, r"([+-]\d{2})(\d{2})$", "$1:$2"), r"(T.*[+-]\d{2})$", "$1:00")
    return F.when(c.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


def landed_articles(news_requests: DataFrame, news_articles: DataFrame) -> DataFrame:
    """One row per landed article whose request exists; a row landed twice comes twice.

    Request fields (ticker, language, time) come from the request.
    """
    requests = news_requests.select("request_id", "ticker", "language", "requested_at")
    articles = news_articles.select(
        "request_id",
        "rank",
        F.col("source.name").alias("source_name"),
        "author",
        "title",
        "description",
        "content",
        "url",
        "publishedAt",
    )
    return articles.join(requests, "request_id").select(
        "request_id",
        "rank",
        "ticker",
        "language",
        "requested_at",
        parse_instant("publishedAt").alias("published_at"),
        "source_name",
        "author",
        "title",
        "description",
        "content",
        "url",
    )


def read_articles(news_requests: DataFrame, news_articles: DataFrame) -> DataFrame:
    """One row per distinct ``(request_id, rank)`` whose request exists.

    A row landed twice is an exact copy, so any survivor of the key is the row.
    The join shuffles both sides by ``request_id``; the deduplication then
    reuses that partitioning instead of shuffling the articles again.
    """
    return landed_articles(news_requests, news_articles).dropDuplicates(["request_id", "rank"])


def recent_articles(articles: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` articles of each response, in response order.

    The provider returns articles newest first, so rank is the order; the
    cut comes before any title filter.
    """
    return articles.where(F.col("rank") < k)
