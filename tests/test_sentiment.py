"""Headline scores against a plain-Python scorer, and company sentiment cases."""

import datetime as dt
import sys
import unicodedata

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from brute_sentiment import score_title
from tickerlake.operators import sentiment as sen
from tickerlake.sources.news import parse_instant, read_articles

# A made-up lexicon and made-up headlines for the tests.
LEXICON = [
    ("lucro", "pt", "valence", 2.0),
    ("queda", "pt", "valence", -1.5),
    ("crise", "pt", "valence", -3.1),
    ("recorde", "pt", "valence", 1.0),
    ("neutro", "pt", "valence", -0.0),
    ("não", "pt", "negator", -0.74),
    ("muito", "pt", "booster", 0.293),
    ("pouco", "pt", "booster", -0.293),
    ("mas", "pt", "contrast", 1.5),
    ("great", "en", "valence", 3.1),
]
TITLES = [
    None,
    "",
    " ",
    "[Removed]",
    "Lucro recorde",
    "LUCRO recorde na bolsa",
    "LUCRO RECORDE",
    "muito lucro e pouco crise",
    "não houve lucro, nem queda",
    "lucro alto mas crise grave",
    "lucro!!! e mais!!",
    "queda! queda!",
    "Ações em queda",
    unicodedata.normalize("NFD", "não lucro"),
    "neutro neutro",
    "great lucro",
    "a b não c d lucro",
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON + LEXICON[:2], "token string, lang string, kind string, weight double")


def test_scores_match_plain_python(spark, lexicon):
    rows = [(i, 0, "pt", t) for i, t in enumerate(TITLES)]
    heads = spark.createDataFrame(rows, "request_id bigint, rank int, language string, title string")
    got = {r.request_id: r.score for r in sen.headline_scores(heads, lexicon).collect()}
    table = {t: (k, w) for t, lang, k, w in LEXICON if lang == "pt"}
    for i, title in enumerate(TITLES):
        want = score_title(title, table)
        assert (got[i] is None and want is None) or abs(got[i] - want) < 1e-12, (title, got[i], want)
    assert got[0] is None and got[2] == 0.0 and got[4] > 0 and got[8] < 0


def _requests(spark, rows):
    return spark.createDataFrame(
        rows, "request_id bigint, ticker string, query string, language string, requested_at timestamp, "
        "status string, http_status int, total_results int"
    )


def _articles(spark, request_id, ticker, titles):
    rows = [
        (request_id, ticker, rank, ("s", "S"), None, t, None, f"https://x.example/{request_id}/{rank}", None, None, None)
        for rank, t in enumerate(titles)
    ]
    return spark.createDataFrame(
        rows,
        "request_id bigint, ticker string, rank int, source struct<id:string,name:string>, author string, "
        "title string, description string, url string, urlToImage string, publishedAt string, content string",
    )


def test_company_sentiment_uses_the_latest_search_and_first_twenty(spark, lexicon):
    wl = spark.createDataFrame([("A", "Alfa", 1), ("B", "Beta", 2), ("C", "Gama", 3)], "ticker string, name string, position int")
    t0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    reqs = _requests(spark, [
        (1, "A", "Alfa", "pt", t0, "ok", 200, 25),
        (2, "A", "Alfa", "pt", t0 + dt.timedelta(days=1), "ok", 200, 25),
        (3, "B", "Beta", "pt", t0 + dt.timedelta(days=2), "error", 500, None),
        (4, "B", "Beta", "pt", t0, "ok", 200, 1),
    ])
    titles = ["lucro"] * 25
    titles[3] = None
    titles[7] = ""
    titles[11] = None
    arts = _articles(spark, 1, "A", ["crise"] * 5).unionByName(_articles(spark, 2, "A", titles)).unionByName(
        _articles(spark, 4, "B", ["lucro"])
    )

    out = {r.ticker: r for r in sen.company_sentiment(wl, reqs, read_articles(reqs, arts), lexicon).collect()}
    assert out["A"].n_headlines == 17 and out["A"].sentiment > 0
    assert out["B"].n_headlines == 0 and out["B"].sentiment == 0.0
    assert out["C"].n_headlines == 0 and out["C"].sentiment == 0.0


def test_label_bounds_are_strict(spark):
    df = spark.createDataFrame([("a", 0.15), ("b", -0.15), ("c", 0.1501), ("d", -0.1501), ("e", 0.14999999)], "ticker string, sentiment double")
    got = {r.ticker: r.label for r in sen.label_sentiment(df).collect()}
    assert got == {"a": "neutral", "b": "neutral", "c": "positive", "d": "negative", "e": "neutral"}


def test_mean_with_one_hit_and_one_miss(spark, lexicon):
    lex = spark.createDataFrame([("bom", "pt", "valence", 1.0)], "token string, lang string, kind string, weight double")
    heads = spark.createDataFrame([(1, 0, "pt", "bom"), (1, 1, "pt", "nada")], "request_id bigint, rank int, language string, title string")
    scores = sorted(r.score for r in sen.headline_scores(heads, lex).collect())
    assert scores == [0.0, 0.25]


@pytest.mark.parametrize("compared", [0, 200])
def test_matches_equal_a_plain_substring_search(spark, monkeypatch, compared):
    monkeypatch.setattr(sen, "COMPARED_NAMES", compared)
    # Made-up names of every length, some inside others, and texts that hold them anywhere.
    names = ["P", "Pe", "Pet", "Petr", "Petro", "Petrol", "Petrolar", "Sul Óleo S.A.", "Petrolar & Filhos Gás", "óleo"]
    texts = ["", "p", "xpetro", "A PETROLAR & FILHOS GÁS subiu", "do sul óleo s.a.", "x" * 11 + "sul óleo s.a", "nada", None, "pe tro"]
    texts += ["y" * i + "Petrolar & Filhos Gás" + "z" * (i % 3) for i in range(20)]
    wl = spark.createDataFrame([(f"T{i}", n, i) for i, n in enumerate(names)], "ticker string, name string, position int")
    rows = [(i, 0, "pt", t, None, texts[i // 2], f"u{i}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(
        rows, "request_id long, rank int, language string, title string, description string, content string, url string"
    )
    found = sen.match_articles(docs, wl)
    want = {
        (r[0], f"T{i}") for r in rows for i, n in enumerate(names) if any(n.lower() in (t or "").lower() for t in (r[3], r[5]))
    }
    assert {(r.request_id, r.ticker) for r in found.collect()} == want
    assert "NestedLoop" not in found._jdf.queryExecution().toString()


def test_publication_times(spark):
    texts = {
        "2026-06-01T10:00:00Z": 10, "2026-06-01T10:00:00.250Z": 10, "2026-06-01T10:00:00-03:00": 13,
        "2026-06-01T10:00:00-0300": 13, "2026-06-01T10:00:00-03": 13, "2026-06-01": None, "soon": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unix_timestamp(parse_instant("t")).alias("s"))
    assert {r.t: r.s if r.s is None else r.s // 3600 % 24 for r in rows.collect()} == texts


def test_match_ignores_case_and_unicode_form(spark):
    wl = spark.createDataFrame([("A", "Petrolífera Xavante", 1), ("B", "Enauta", 2)], "ticker string, name string, position int")
    docs = spark.createDataFrame(
        [
            (1, 0, "pt", unicodedata.normalize("NFD", "PETROLÍFERA XAVANTE sobe"), None, None, "u1"),
            (1, 1, "pt", "Petrolifera Xavante sem acento", None, None, "u2"),
            (1, 2, "pt", None, "a enauta e a Petrolífera  Xavante", "ENAUTA", "u3"),
            (1, 3, "en", "Enauta", None, None, "u4"),
        ],
        "request_id bigint, rank int, language string, title string, description string, content string, url string",
    )
    got = sorted((r["rank"], r.ticker) for r in sen.match_articles(docs, wl, "pt").collect())
    assert got == [(0, "A"), (2, "B")]


def test_long_name_lists_go_to_the_texts(spark, monkeypatch):
    monkeypatch.setattr(sen, "COMPARED_NAMES", 0)
    monkeypatch.setattr(sen, "materialize", lambda df, name: spark.createDataFrame(df.collect(), df.schema))
    wl = spark.createDataFrame([("A", "Enauta"), ("B", "Grupo Azul")], "ticker string, name string")
    docs = spark.createDataFrame([(1, "grupo azul e enauta", None), (2, None, "nada")], "id long, title string, content string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = sen.mentions(docs, ["id"], wl, ("title", "content"))
        assert sorted(map(tuple, found.collect())) == [(1, "A"), (1, "B")]
        # Pieces of texts would be sorted and moved for it.
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_known_titles_are_not_scored_again(spark, lexicon, tmp_path):
    titles = ["lucro recorde", "crise", None, "", "nada", "lucro recorde"]
    heads = spark.createDataFrame([(i, "pt", t) for i, t in enumerate(titles)], "rank int, language string, title string")
    want = {r["rank"]: r.score for r in sen.headline_scores(heads, lexicon, key=["rank"]).collect()}
    for part, n_known in ((heads.where("rank < 2"), 2), (heads, 4), (heads, 4)):
        found = {r["rank"]: r.score for r in sen.kept_headline_scores(part, lexicon, str(tmp_path)).collect()}
        assert found == {k: want[k] for k in found} and len(found) == part.count()
        assert spark.read.parquet(str(tmp_path)).count() == n_known
    other = lexicon.withColumn("weight", -F.col("weight"))
    assert sen.kept_headline_scores(heads, other, str(tmp_path)).where("rank = 1").first().score == -want[1]
