"""Summary records, published files and the dashboard's read side."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

import factories as fx

from tickerlake.operators.features import model_features
from tickerlake.operators.history import complete_rows, latest_quote
from tickerlake.functions import fixed_text, money_text, round_half_even, whole_volume
from tickerlake.operators import features as feat
from tickerlake.operators import summary as sm
from tickerlake.plans import summary_jobs
from tickerlake.sources import summary_files as sf


def test_projection_rounds_after_extrapolating(spark):
    df = spark.createDataFrame([(10.0, 10.126), (10.0, 8.0)], "base double, prediction double")
    got = df.select(*feat.project_week("base", "prediction")).collect()
    assert (got[0].next_day, got[0].next_week) == (10.13, 10.88)
    assert got[1].next_week == -4.0


def test_rounding_truncation_and_text(spark):
    df = spark.createDataFrame([(0.125, 7.9, 12345.5, 2.675), (1.005, -7.9, None, -0.1)], "p double, v double, m double, t double")
    r = df.select(
        round_half_even("p", 2).alias("p"), whole_volume("v").alias("v"),
        money_text("m").alias("m"), fixed_text("t", 2).alias("t"),
    ).collect()
    assert (r[0].p, r[0].v, r[0].m, r[0].t) == (0.12, 7, "R$ 12345.50", "2.68")
    assert (r[1].p, r[1].v, r[1].m, r[1].t) == (1.0, -7, None, "-0.10")
    big = spark.createDataFrame([(1e30,), (None,)], "v double").select(whole_volume("v").alias("v")).collect()
    assert [x.v for x in big] == [None, None]


# A made-up two-company summary with an accent and an ampersand in a name.
def _summary(spark):
    rows = [
        ("B&C4.SA", 2, "Bê & Cê Óleo", dt.datetime(2026, 12, 31, 19, 0), (dt.date(2026, 12, 30), 1.0, 2.0, 0.5, 1.5, 7), 0.1234, (1.6, 2.2)),
        ("AAA3.SA", 1, "Petrolífera \"Alfa\"", dt.datetime(2026, 12, 31, 19, 0), (dt.date(2026, 12, 29), 10.0, 11.0, 9.0, 10.5, None), -0.5, (10.1, 7.7)),
    ]
    schema = (
        "ticker string, position int, name string, run_ts timestamp_ntz, "
        "last_quote struct<date:date,open:double,high:double,low:double,close:double,volume:bigint>, "
        "sentiment double, forecast struct<next_day:double,next_week:double>"
    )
    return spark.createDataFrame(rows, schema)


def test_json_file_round_trip(spark):
    path = f"{tempfile.mkdtemp(prefix='tl-json-')}/daily_summary.json"
    assert sf.write_summary_json(_summary(spark), path)
    text = open(path, encoding="utf-8").read()
    doc = json.loads(text)
    assert list(doc) == ["AAA3.SA", "B&C4.SA"]
    assert doc["B&C4.SA"]["nome_empresa"] == "Bê & Cê Óleo" and "Bê & Cê" in text
    assert doc["AAA3.SA"]["ultima_cotacao"]["volume"] is None
    assert doc["AAA3.SA"]["data_analise"] == "2026-12-31 19:00:00"
    assert text.splitlines()[1].startswith('    "AAA3.SA"')
    back = {r.ticker: r for r in sf.read_summary_json(spark, path).collect()}
    assert back["B&C4.SA"].proxima_semana == 2.2 and back["AAA3.SA"].nome_empresa == 'Petrolífera "Alfa"'


def test_xml_file_round_trip(spark):
    import xml.etree.ElementTree as ET

    path = f"{tempfile.mkdtemp(prefix='tl-xml-')}/daily_summary.xml"
    assert sf.write_summary_xml(_summary(spark), path)
    text = open(path, encoding="utf-8").read()
    assert text.startswith("<?xml")
    root = ET.fromstring(text.encode("utf-8"))
    assert root.tag == "AnaliseAcoes"
    assert [e.get("ticker") for e in root.findall("Empresa")] == ["AAA3.SA", "B&C4.SA"]
    assert root.find("Empresa[@ticker='B&C4.SA']/Nome").text == "Bê & Cê Óleo"
    back = {r.ticker: r for r in sf.read_summary_xml(spark, path).collect()}
    assert back["B&C4.SA"].proximo_dia == 1.6 and back["B&C4.SA"].Volume == 7


def test_empty_summary_leaves_earlier_files(spark):
    folder = tempfile.mkdtemp(prefix="tl-keep-")
    for name in ("daily_summary.json", "daily_summary.xml"):
        with open(f"{folder}/{name}", "w") as fh:
            fh.write("earlier")
    empty = _summary(spark).limit(0)
    assert not sf.write_summary_json(empty, f"{folder}/daily_summary.json")
    assert not sf.write_summary_xml(empty, f"{folder}/daily_summary.xml")
    assert open(f"{folder}/daily_summary.json").read() == "earlier"


def _docs(spark, bodies):
    t0 = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    rows = [(i, f"published/x@{i}", t0 + dt.timedelta(days=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id bigint, path string, written_at timestamp, body string")


# A made-up published summary file.
GOOD = json.dumps({
    "AAA3.SA": {"nome_empresa": "Alfa", "data_analise": "2026-12-01 10:00:00",
                "ultima_cotacao": {"data": "2026-11-30", "abertura": 1.0, "alta": 2.0, "baixa": 0.5, "fechamento": 1.5, "volume": 10},
                "sentimento_noticias": 0.2, "previsoes_ia": {"proximo_dia": 1.6, "proxima_semana": 2.2}},
    "BBB3.SA": {"nome_empresa": "Alfa", "data_analise": "2026-12-01 10:00:00",
                "ultima_cotacao": {"data": "2026-11-30", "abertura": 1.0, "alta": 2.0, "baixa": 0.5, "fechamento": 1.5, "volume": None},
                "sentimento_noticias": float("nan")},
}, ensure_ascii=False, indent=4)


def test_read_summary_skips_unreadable_files(spark):
    docs = _docs(spark, ["", "{}", GOOD[:-40], GOOD])
    rows = sf.read_summary_docs(docs).collect()
    assert {r.doc_id for r in rows} == {3} and len(rows) == 2
    b = [r for r in rows if r.ticker == "BBB3.SA"][0]
    assert b.sentiment is None and b.next_day is None and b.volume is None
    problems = {r.doc_id: r.problem for r in sf.doc_problems(docs).collect()}
    assert problems == {0: "empty", 1: "empty_object", 2: "invalid_json"}


def test_current_summary_never_falls_back(spark):
    with pytest.raises(sf.SummaryFileError):
        sf.current_summary(_docs(spark, [GOOD, GOOD[:-10]]))
    assert sf.current_summary(_docs(spark, ["{}", GOOD])).count() == 2


def test_shared_name_goes_to_first_in_watchlist(spark):
    current = sf.current_summary(_docs(spark, [GOOD]))
    wl = spark.createDataFrame([("AAA3.SA", "Alfa", 5), ("BBB3.SA", "Alfa", 2)], "ticker string, name string, position int")
    assert sm.ticker_by_name(current, wl).collect()[0].ticker == "BBB3.SA"
    listed = sm.company_list(current, wl).orderBy("seq").collect()
    assert [r.ticker for r in listed] == ["BBB3.SA", "AAA3.SA"]


def test_kpis_and_deltas(spark):
    current = sf.current_summary(_docs(spark, [GOOD]))
    k = {r.ticker: r for r in sm.company_kpis(current).collect()}
    a = k["AAA3.SA"]
    assert (a.close_text, a.next_day_text, a.delta_day, a.delta_week_text) == ("R$ 1.50", "R$ 1.60", 0.1, "0.70")
    assert a.sentiment_label == "positive" and a.sentiment_text == "0.2000"
    b = k["BBB3.SA"]
    assert b.sentiment_label == "neutral" and b.delta_day is None and b.next_day_text is None


def test_dashboard_request(spark, sf001):
    rows = summary_jobs.company_dashboard(spark, sf001)
    assert rows.count() == 365
    assert rows.select("ticker").distinct().count() == 1
    with pytest.raises(summary_jobs.UnknownCompanyError):
        summary_jobs.company_dashboard(spark, sf001, name="Nobody at all")


def test_stand_in_summary_record(spark, sf001):
    rec = summary_jobs.summary_record(spark, sf001).collect()
    wl = spark.read.parquet(f"{sf001}/watchlist.parquet").count()
    assert 0 < len(rec) <= wl
    for r in rec:
        assert r.run_ts == dt.datetime(2026, 12, 31, 19, 0)
        assert r.last_quote.close is None or round(r.last_quote.close, 2) == r.last_quote.close
        assert round(r.sentiment, 4) == r.sentiment


def test_every_unreadable_file_is_reported(spark):
    bad = ["", "{}", GOOD[:-9], GOOD + " and more", "[]"] * 5
    problems = sf.report_problems(_docs(spark, [*bad, GOOD]))
    assert {r.doc_id for r in problems.collect()} == set(range(25))
    with pytest.raises(sf.SummaryFileError):
        sf.current_summary(_docs(spark, [GOOD, GOOD + "{}"]))


def test_decimal_volumes_are_cut(spark):
    docs = _docs(spark, [GOOD.replace('"volume": 10', '"volume": 7.9')])
    assert {r.ticker: r.volume for r in sf.read_summary_docs(docs).collect()} == {"AAA3.SA": 7, "BBB3.SA": None}


def test_newest_file_is_found_without_reading_texts(spark, tmp_path):
    _docs(spark, [GOOD, GOOD]).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    newest = docs.agg(F.max_by("doc_id", F.struct("written_at", "doc_id")))
    assert "body" not in newest._jdf.queryExecution().executedPlan().toString()
    assert sf.current_doc(docs).first().doc_id == 1


def test_names_survive_both_files(spark, tmp_path):
    summary = _summary(spark)
    odd = summary.limit(1).withColumn("name", F.lit(" Beta & <Co> ")).unionByName(
        summary.limit(1).withColumn("name", F.lit(None).cast("string")).withColumn("ticker", F.lit("NULL3"))
    )
    sf.write_summary_json(odd, str(tmp_path / "s.json"))
    sf.write_summary_xml(odd, str(tmp_path / "s.xml"))
    json.loads((tmp_path / "s.json").read_text())
    for found, name in ((sf.read_summary_json(spark, str(tmp_path / "s.json")), "nome_empresa"), (sf.read_summary_xml(spark, str(tmp_path / "s.xml")), "Nome")):
        assert {r[name] for r in found.collect()} == {" Beta & <Co> ", None}


def test_assembly_status_and_texts_by_hand(spark):
    wl = spark.createDataFrame([("A", "Alfa", 30), ("B", "Beta", 10), ("C", "Gama", 20)], "ticker string, name string, position int")
    assert [(r.seq, r.ticker) for r in sm.ordered_watchlist(wl).orderBy("seq").collect()] == [(1, "B"), (2, "C"), (3, "A")]
    bars = fx.bars(spark, "A", [10.0 + i % 3 for i in range(70)]).unionByName(fx.bars(spark, "B", [5.0] * 20))
    status = {r.ticker: r for r in sm.run_status(wl, bars, model_features(bars)).collect()}
    assert {t: (r.n_bars, r.n_feature_rows, r.status) for t, r in status.items()} == {
        "A": (70, 57, "ok"), "B": (20, status["B"].n_feature_rows, "insufficient_history"), "C": (0, 0, "no_history"),
    }
    forecasts = spark.createDataFrame([("A", 11.0, 12.0), ("C", 1.0, 1.0)], "ticker string, next_day double, next_week double")
    sentiment = spark.createDataFrame([("B", 0.5)], "ticker string, sentiment double")
    latest = latest_quote(bars)
    rows = sm.assemble_summary(wl, latest, forecasts, sentiment).collect()
    assert [(r.ticker, r.position, r.close, r.sentiment, r.next_week) for r in rows] == [("A", 30, 10.0, 0.0, 12.0)]
    texts = sm.format_dates(latest.where("ticker = 'A'"), "2026-12-31 19:00:00").first().asDict()
    assert "2000-03-12" in map(str, texts.values())
    gap = bars.withColumn("open", F.when(F.dayofmonth("date") != 5, F.col("open")))
    assert complete_rows(gap).where(F.dayofmonth("date") == 5).count() == 0 and complete_rows(gap).count() == gap.where("open is not null").count()


def test_no_published_summary_is_an_error(spark):
    with pytest.raises(sf.SummaryFileError, match="ever published"):
        sf.current_summary(_docs(spark, [GOOD]).limit(0))


def test_names_with_line_separators_keep_the_json_valid(spark, tmp_path):
    odd = _summary(spark).limit(1).withColumn("name", F.lit("Al\u2028fa\u0085 SA"))
    sf.write_summary_json(odd, str(tmp_path / "s.json"))
    (record,) = json.loads((tmp_path / "s.json").read_text()).values()
    assert record["nome_empresa"] == "Al\u2028fa\u0085 SA"


def test_changes_since_the_last_summary(spark, tmp_path):
    def listing(**closes):
        return json.dumps({t: json.loads(GOOD)["AAA3.SA"] | {"ultima_cotacao": {"fechamento": c}} for t, c in closes.items()})

    _docs(spark, [listing(A=1.0, B=2.0), listing(A=3.0), "{}", listing(A=4.0, C=5.0)]).write.parquet(str(tmp_path / "summary_docs.parquet"))
    for name in ("watchlist", "stored_bars", "quote_deliveries", "news_requests", "news_articles", "lexicon"):
        spark.createDataFrame([(1,)], "x int").write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = summary_jobs.summary_changes(spark, str(tmp_path)).orderBy("ticker").collect()
    assert [(r.ticker, r.status, r.close, r.earlier_close, r.label, r.earlier_label) for r in rows] == [
        ("A", "kept", 4.0, 3.0, "positive", "positive"),
        ("B", "missing", None, 2.0, None, "positive"),
        ("C", "new", 5.0, None, "positive", None),
    ]


def test_dashboard_details_of_the_newest_file(spark, sf001):
    """Company detail, forecast deltas and display text against the newest file's own JSON."""
    docs = spark.read.parquet(f"{sf001}/summary_docs.parquet").collect()
    records = json.loads(max(docs, key=lambda d: (d.written_at, d.doc_id)).body)
    ticker = min(records)
    detail = summary_jobs.company_detail(spark, sf001, ticker).collect()
    assert [(r.ticker, r.name, r.close) for r in detail] == [
        (ticker, records[ticker]["nome_empresa"], records[ticker]["ultima_cotacao"]["fechamento"])
    ]
    assert summary_jobs.company_detail(spark, sf001, "NOBODY").count() == 0
    deltas = {r.ticker: r for r in summary_jobs.forecast_deltas(spark, sf001).collect()}
    texts = {r.ticker: r for r in summary_jobs.format_metrics(spark, sf001).collect()}
    assert set(deltas) == set(texts) == set(records)
    for t, record in records.items():
        close, forecast = record["ultima_cotacao"]["fechamento"], record.get("previsoes_ia") or {}
        day = forecast.get("proximo_dia")
        known = close is not None and day is not None
        assert deltas[t].delta_day == (round((day - close) * 100) / 100 if known else None)
        assert texts[t].close_text == (None if close is None else f"R$ {round(close * 100) / 100:.2f}")
