"""Headline sentiment against a lexicon, and company mentions in news.

The score of a headline follows the rule-based approach of Hutto and
Gilbert (ICWSM 2014): a lexicon valence per letter token, shifted by
capitals and boosters, flipped by negators, reweighted around a contrast
word, amplified by exclamation marks and squashed into [-1, 1].  The
lexicon is an input table, so any language can be scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import letter_tokens, nfc, round_half_even
from tickerlake.session import materialize
from tickerlake.sources.hadoop_files import path_exists
from tickerlake.sources.news import recent_articles

# Published constants of the scoring rules.
CAPS_BOOST = 0.733
NEGATION = -0.74
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
NORMALIZATION_ALPHA = 15.0

DEFAULT_LANGUAGE = "pt"
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
HEADLINES_PER_SEARCH = 20
LABEL_THRESHOLD = 0.15

# Pieces by which names are looked up in texts: for names from ``least`` letters
# on, pieces of ``size`` letters are taken from the text every ``step`` letters.
# Wherever a name stands in a text, one piece in each ``step`` of its own meets it.
NAME_PIECES = [(15, 8, 8), (11, 8, 4), (7, 4, 4), (5, 4, 2), (4, 4, 1), (3, 3, 1), (2, 2, 1), (1, 1, 1)]
#: Up to so many names, each text is compared with all of them; longer lists are looked up by pieces.
COMPARED_NAMES = 200
#: Up to so many pieces of names go to every task; more are joined as Spark sees fit.
SENT_PIECES = 500_000
#: Up to so many newest mentions go to every task.
SENT_MENTIONS = 1_000_000

_SCORE_SQL = f"""
aggregate(
  transform(_info, (x, i) ->
    CASE WHEN x.kind = 'valence' THEN
      (x.weight
        + signum(x.weight) * (CASE WHEN _has_lower AND length(x.tok) >= 2
                                    AND x.tok rlike '^\\\\p{{Lu}}+$'
                               THEN {CAPS_BOOST} ELSE 0.0 END)
        + signum(x.weight) * coalesce(CASE WHEN get(_info, i - 1).kind = 'booster'
                                           THEN get(_info, i - 1).weight END, 0.0))
      * (CASE WHEN coalesce(get(_info, i - 1).kind = 'negator', false)
                OR coalesce(get(_info, i - 2).kind = 'negator', false)
                OR coalesce(get(_info, i - 3).kind = 'negator', false)
              THEN {NEGATION} ELSE 1.0 END)
      * (CASE WHEN _contrast = 0 THEN 1.0
              WHEN i + 1 < _contrast THEN {BEFORE_CONTRAST}
              ELSE {AFTER_CONTRAST} END)
    ELSE 0.0 END),
  CAST(0.0 AS DOUBLE), (acc, v) -> acc + v)
"""


def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """One entry per ``(lang, token)``; repeated rows are copies."""
    return lexicon.select("lang", "token", "kind", "weight").dropDuplicates(["lang", "token"])


def _token_infos(prepared: DataFrame, lexicon: DataFrame, key: list[str]) -> DataFrame:
    """Attach ``_info``, the ordered ``(tok, kind, weight)`` of every title token.

    Tokens are exploded and equi-joined to the lexicon on ``(language,
    token)``.  Spark broadcasts the lexicon when its size allows; the token
    rows then stay where they are, and regrouping by the headline key reuses
    the partitioning of input that is already clustered by that key.
    """
    carried = [c for c in prepared.columns if c not in key and c != "_toks"]
    toks = prepared.select(*key, *carried, F.posexplode_outer("_toks").alias("pos", "tok"))
    lex = lexicon_entries(lexicon)
    hits = toks.join(
        lex,
        (toks["language"] == lex["lang"]) & (F.lower(toks["tok"]) == lex["token"]),
        "left",
    )
    grouped = hits.groupBy(*key).agg(
        *[F.first(c).alias(c) for c in carried],
        F.array_sort(
            F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "tok", "kind", "weight")))
        ).alias("_p"),
    )
    info = F.expr("transform(_p, p -> named_struct('tok', p.tok, 'kind', p.kind, 'weight', p.weight))")
    return grouped.withColumn("_info", info).drop("_p")


def headline_scores(
    headlines: DataFrame,
    lexicon: DataFrame,
    key: list[str] | None = None,
) -> DataFrame:
    """Add ``score`` in [-1, 1] for ``title`` with the lexicon of ``language``.

    Tokens are the letter runs of the NFC title, looked up lower-cased.  A
    valence moves 0.733 away from zero for an all-capital token (two letters
    or more) in a title that has lower case, and by ``b`` for a booster of
    weight ``b`` just before it; it flips by -0.74 after a negator among the
    three tokens before; before a title's first contrast word it is halved
    and after it multiplied by 1.5.  A non-zero sum moves 0.292 away from
    zero per ``!`` (at most four), and ``s / sqrt(s^2 + 15)`` is the score.
    No valence token gives 0 and a null title gives null.  ``key`` must
    identify a headline.
    """
    key = key or ["request_id", "rank"]
    prepared = headlines.withColumn("_title", nfc("title")).withColumn(
        "_toks", F.coalesce(letter_tokens("_title"), F.array().cast("array<string>"))
    )
    scored = _token_infos(prepared, lexicon, key)
    scored = scored.withColumn("_has_lower", F.col("_title").rlike(r"\p{Ll}")).withColumn(
        "_contrast", F.array_position(F.expr("transform(_info, x -> x.kind)"), "contrast")
    )
    bangs = F.least(
        F.length("_title") - F.length(F.regexp_replace("_title", "!", "")),
        F.lit(MAX_EXCLAMATIONS),
    )

    def squashed(s: Column) -> Column:
        louder = F.when(s != 0, s + F.signum(s) * F.lit(EXCLAMATION_BOOST) * bangs).otherwise(s)
        return louder / F.sqrt(louder * louder + F.lit(NORMALIZATION_ALPHA))

    has_valence = F.exists("_info", lambda x: F.coalesce(x["kind"] == "valence", F.lit(False)))
    # As the only element of an array, the sum is worked out once and used by name.
    total = F.get(F.transform(F.array(F.expr(_SCORE_SQL)), squashed), F.lit(0))
    score = (
        F.when(F.col("title").isNull(), F.lit(None).cast("double")).when(~has_valence, F.lit(0.0)).otherwise(total)
    )
    return scored.withColumn("score", score).drop("_title", "_info", "_has_lower", "_contrast")


def kept_headline_scores(headlines: DataFrame, lexicon: DataFrame, path: str) -> DataFrame:
    """``headlines`` (``language``, ``title``) with ``score``, from a table at ``path`` that grows by unknown titles.

    The table has a folder for every content of the lexicon, so a changed
    lexicon scores all titles anew.  It has one writer at a time.
    """
    spark, title = headlines.sparkSession, ["language", "title"]
    words = F.sum(F.xxhash64("lang", "token", "kind", "weight").cast("decimal(38,0)"))
    folder = f"{path}/lexicon={lexicon_entries(lexicon).agg(words).first()[0]}"
    unknown = headlines.select(*title).where(F.col("title").isNotNull()).distinct()
    if path_exists(spark, f"{folder}/_SUCCESS"):
        unknown = unknown.join(spark.read.parquet(folder), title, "left_anti")
    unknown = materialize(unknown, "unknown_titles")
    headline_scores(unknown, lexicon, key=title).select(*title, "score").write.mode("append").parquet(folder)
    return headlines.join(spark.read.parquet(folder), title, "left")


def valid_headlines(articles: DataFrame) -> DataFrame:
    """Titles that are present and non-empty; blank and repeated titles stay."""
    return articles.where(F.col("title").isNotNull() & (F.col("title") != ""))


def _mean_scores(scored: DataFrame, key: list[str]) -> DataFrame:
    return scored.groupBy(*key).agg(
        F.avg("score").alias("sentiment"), F.count(F.lit(1)).alias("n_headlines")
    )


def _zero_filled(df: DataFrame) -> DataFrame:
    return df.withColumn("sentiment", F.coalesce("sentiment", F.lit(0.0))).withColumn(
        "n_headlines", F.coalesce("n_headlines", F.lit(0)).cast("bigint")
    )


def mean_sentiment(
    news_requests: DataFrame, articles: DataFrame, lexicon: DataFrame, k: int = HEADLINES_PER_SEARCH
) -> DataFrame:
    """Mean headline score and headline count of every request (0.0 with none)."""
    heads = valid_headlines(recent_articles(articles, k)).select(
        "request_id", "rank", "language", "title"
    )
    means = _mean_scores(headline_scores(heads, lexicon), ["request_id"])
    out = news_requests.select("request_id", "ticker", "language", "requested_at").join(
        means, "request_id", "left"
    )
    return _zero_filled(out)


def latest_requests(
    news_requests: DataFrame, language: str = DEFAULT_LANGUAGE, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Each ticker's newest request in ``language`` made at or before ``as_of``."""
    eligible = news_requests.where(
        (F.col("language") == language) & (F.col("requested_at") <= F.lit(as_of))
    )
    return eligible.groupBy("ticker").agg(
        F.max_by("request_id", F.struct("requested_at", "request_id")).alias("request_id")
    )


def company_sentiment(
    watchlist: DataFrame,
    news_requests: DataFrame,
    articles: DataFrame,
    lexicon: DataFrame,
    language: str = DEFAULT_LANGUAGE,
    as_of: dt.datetime = DEFAULT_AS_OF,
    k: int = HEADLINES_PER_SEARCH,
    kept: str | None = None,
) -> DataFrame:
    """Mean score of the first ``k`` headlines of each company's latest search.

    A failed or empty latest search, or none at all, gives 0.0 with no
    headlines; an older search is never used in its place.  ``kept`` is the
    folder of a table of known scores, if there is one.
    """
    chosen = latest_requests(news_requests, language, as_of)
    heads = valid_headlines(recent_articles(articles, k)).join(
        chosen.select("request_id"), "request_id", "left_semi"
    )
    heads = heads.select("request_id", "rank", "ticker", "language", "title")
    scored = kept_headline_scores(heads, lexicon, kept) if kept else headline_scores(heads, lexicon)
    means = _mean_scores(scored, ["ticker"])
    return _zero_filled(watchlist.select("ticker").join(means, "ticker", "left"))


def sentiment_label(score: Column, threshold: float = LABEL_THRESHOLD) -> Column:
    """positive above ``threshold``, negative below its negative, else neutral."""
    return (
        F.when(score > threshold, F.lit("positive"))
        .when(score < -threshold, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def label_sentiment(sentiment: DataFrame, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Sentiment rounded half-even to 4 places and labelled with strict bounds."""
    s4 = round_half_even("sentiment", 4)
    return sentiment.select("ticker", s4.alias("sentiment_4"), sentiment_label(s4, threshold).alias("label"))


def _folded(c: Column) -> Column:
    return F.lower(nfc(c))


def _pieces(text: str, size: int, step: int) -> Column:
    """Pieces of ``size`` letters that start every ``step`` letters of a text."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}})).{{{step}}}"), 1)


def _named_rules(names: DataFrame) -> DataFrame:
    """``names`` with the number of the ``_rule`` by which each is looked up."""
    rules = F.coalesce(*[F.when(F.length("_name") >= least, number) for number, (least, _, _) in enumerate(NAME_PIECES)])
    return names.withColumn("_rule", rules)


def _text_pieces(text: str, rules: list[int]) -> Column:
    """The distinct pieces of a text that names of ``rules`` can meet, as an array."""

    def cut(rule: int) -> Column:
        _, size, step = NAME_PIECES[rule]
        pieces = F.array_distinct(_pieces(text, size, step))
        return F.transform(pieces, lambda piece: F.struct(F.lit(rule).alias("_rule"), piece.alias("_piece")))

    return F.concat(*map(cut, rules))


def _rarest_pieces(names: DataFrame) -> DataFrame:
    """Each name's rarest piece for every place at which a text may be cut.

    What many names hold, such as a legal form, is taken to be common in texts too.
    """
    size, step = (F.get(F.array(*[F.lit(r[i]) for r in NAME_PIECES]), F.col("_rule")) for i in (1, 2))
    starts = F.sequence(F.lit(0), F.length("_name") - size)
    every = names.select("*", F.explode(starts).alias("_start")).withColumn("_piece", F.substring("_name", F.col("_start") + 1, size))
    common = every.groupBy("_rule", "_piece").agg(F.count("*").alias("_names"))
    ranked = every.join(common, ["_rule", "_piece"]).withColumn("_place", F.col("_start") % step)
    rarest = F.min_by("_piece", F.struct("_names", "_start")).alias("_piece")
    return ranked.groupBy("ticker", "_name", "_rule", "_place").agg(rarest).select("ticker", "_name", "_rule", "_piece").distinct()


def _compared_mentions(docs: DataFrame, key: list[str], names: DataFrame, listed: list[str], text_columns) -> DataFrame:
    """Mentions by comparing each text with all ``listed`` names, where it lies."""
    texts = F.filter(F.array(*[_folded(F.col(c)) for c in text_columns]), lambda text: text.isNotNull())
    found = F.filter(F.array(*map(F.lit, listed)), lambda name: F.exists("_texts", lambda text: text.contains(name)))
    rows = docs.select(*key, texts.alias("_texts")).select(*key, F.explode(found).alias("_name"))
    return rows.join(names, "_name").select(*key, "ticker")


def _indexed_mentions(docs: DataFrame, key: list[str], names: DataFrame, text_columns) -> DataFrame:
    """Mentions by looking up pieces of each text, where it lies, among the rarest pieces of the names."""
    names = _named_rules(names)
    # At most one row per rule comes back here.
    rules = sorted(r[0] for r in names.select("_rule").distinct().collect())
    pieces = materialize(_rarest_pieces(names), "mentions/pieces")
    if pieces.count() <= SENT_PIECES:
        # Else the pieces of all texts, many times their size, could be moved.
        pieces = F.broadcast(pieces)
    texts = docs.select(*key, F.explode(F.array(*[_folded(F.col(c)) for c in text_columns])).alias("_text"))
    cut = texts.select(*key, "_text", F.explode(_text_pieces("_text", rules)).alias("_p"))
    meeting = cut.select(*key, "_text", "_p.*").join(pieces, ["_rule", "_piece"])
    return meeting.where(F.col("_text").contains(F.col("_name"))).select(*key, "ticker").distinct()


def mentions(
    docs: DataFrame,
    key: list[str],
    watchlist: DataFrame,
    text_columns=("title", "description", "content"),
) -> DataFrame:
    """``(key..., ticker)`` for every watchlist name occurring in a document text.

    Names and texts compare in NFC lower case; a name must occur whole inside
    one of ``text_columns``.  ``key`` identifies a document.  How the names are
    found depends on how many there are (see ``COMPARED_NAMES``).
    """
    names = watchlist.select("ticker", _folded(F.col("name")).alias("_name")).where(F.length("_name") > 0)
    names = materialize(names, "mentions/names")
    listed = [r[0] for r in names.select("_name").distinct().limit(COMPARED_NAMES + 1).collect()]
    if not listed:
        return docs.select(*key, F.lit(None).cast("string").alias("ticker")).limit(0)
    if len(listed) <= COMPARED_NAMES:
        return _compared_mentions(docs, key, names, listed, text_columns)
    return _indexed_mentions(docs, key, names, text_columns)


def match_articles(articles: DataFrame, watchlist: DataFrame, language: str = DEFAULT_LANGUAGE) -> DataFrame:
    """Which watchlist companies each article in ``language`` names."""
    docs = articles.where(F.col("language") == language)
    return mentions(docs, ["request_id", "rank", "url"], watchlist).select("request_id", "rank", "ticker", "url")


def dedupe_articles(articles: DataFrame) -> DataFrame:
    """One catalogue row per distinct URL with a stable 64-bit id.

    The id is XXH64 of the URL's UTF-8 bytes with seed 42; the other fields
    come from the copy whose request is earliest (time, then id, then rank),
    which ``request_id`` and ``rank`` name.  Rows that repeat change nothing.
    """
    order = F.struct("requested_at", "request_id", "rank")
    # Apart from the texts, so that a reader who needs none of them moves none.
    agg = articles.groupBy("url").agg(
        F.min_by(F.struct("request_id", "rank", "ticker", "language", "published_at"), order).alias("f"),
        F.min_by(F.struct("title", "description", "content"), order).alias("t"),
        F.count_distinct("request_id").alias("n_requests"),
    )
    return agg.select("url", F.xxhash64("url").alias("article_id"), "f.*", "t.*", "n_requests")


def matched_company_sentiment(
    watchlist: DataFrame,
    catalogue: DataFrame,
    texts: DataFrame,
    lexicon: DataFrame,
    language: str = DEFAULT_LANGUAGE,
    k: int = HEADLINES_PER_SEARCH,
) -> DataFrame:
    """Company sentiment from a general feed: newest ``k`` mentions per company.

    ``texts`` holds title, description and content by ``request_id`` and
    ``rank``, also of articles that the ``catalogue`` leaves out.  Names are
    looked up where the texts lie, and only the keys of mentions meet the
    catalogue.  The top-``k`` filter on ``row_number`` becomes a partial group
    limit, so a company named in a large share of all articles ships at most
    ``k`` rows per task through the shuffle.
    """
    key = ["request_id", "rank"]
    found = mentions(texts, key, watchlist).distinct()
    docs = catalogue.where(F.col("language") == language).select(*key, "article_id", "published_at", "language")
    w = Window.partitionBy("ticker").orderBy(
        F.col("published_at").desc_nulls_last(), F.col("article_id").desc()
    )
    newest = docs.join(found, key).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")
    if watchlist.count() * k <= SENT_MENTIONS:
        # Else all titles would be moved to meet them.
        newest = F.broadcast(newest)
    titled = valid_headlines(texts.select(*key, "title")).join(newest, key).dropDuplicates(["ticker", "article_id"])
    scored = headline_scores(titled.drop(*key), lexicon, key=["ticker", "article_id"])
    means = _mean_scores(scored, ["ticker"])
    return _zero_filled(watchlist.select("ticker").join(means, "ticker", "left"))
