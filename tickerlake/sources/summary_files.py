"""Published daily summaries: parsing the JSON files, writing JSON and XML.

The JSON file is one object keyed by ticker in the field names the dashboard
reads; the XML file holds one ``Empresa`` element per company.  Both are
single documents, so each is written by one task; a summary has one row per
watchlist company, which bounds its size.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions import leading_day, nan_to_null, whole_volume
from tickerlake.functions.dates import DATE_TEXT, RUN_TS_TEXT
from tickerlake.session import materialize
from tickerlake.sources.hadoop_files import filesystem, rename_over

log = logging.getLogger(__name__)

QUOTE_FIELDS = [
    ("data", "date"),
    ("abertura", "open"),
    ("alta", "high"),
    ("baixa", "low"),
    ("fechamento", "close"),
    ("volume", "volume"),
]

RECORD_SCHEMA = T.MapType(
    T.StringType(),
    T.StructType(
        [
            T.StructField("nome_empresa", T.StringType()),
            T.StructField("data_analise", T.StringType()),
            T.StructField(
                "ultima_cotacao",
                T.StructType(
                    [T.StructField("data", T.StringType())]
                    + [T.StructField(k, T.DoubleType()) for k in ("abertura", "alta", "baixa", "fechamento")]
                    + [T.StructField("volume", T.DoubleType())]
                ),
            ),
            T.StructField("sentimento_noticias", T.DoubleType()),
            T.StructField(
                "previsoes_ia",
                T.StructType(
                    [T.StructField("proximo_dia", T.DoubleType()), T.StructField("proxima_semana", T.DoubleType())]
                ),
            ),
        ]
    ),
)

SUMMARY_COLUMNS = [
    "doc_id", "written_at", "ticker", "name", "run_ts_text", "quote_date",
    "open", "high", "low", "close", "volume", "sentiment", "next_day", "next_week",
]


_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def _record_map(body: str) -> F.Column:
    """The one object that a JSON text holds, or null.

    Parsed as the only element of an array, since the parser would otherwise
    ignore whatever follows the object.
    """
    items = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), T.ArrayType(RECORD_SCHEMA), _JSON_OPTIONS)
    return F.when(F.size(items) == 1, F.get(items, F.lit(0)))


def _parsed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_m", _record_map("body"))


def doc_problems(docs: DataFrame) -> DataFrame:
    """``(doc_id, path, problem)`` for files that are empty, ``{}`` or not valid JSON."""
    p = _parsed(docs)
    problem = (
        F.when(F.trim(F.col("body")) == "", F.lit("empty"))
        .when(F.col("_m").isNull(), F.lit("invalid_json"))
        .when(F.size("_m") == 0, F.lit("empty_object"))
    )
    return p.select("doc_id", "path", problem.alias("problem")).where(F.col("problem").isNotNull())


def read_summary_docs(docs: DataFrame) -> DataFrame:
    """One row per published file and ticker key; unreadable files give none.

    ``NaN`` is read as a number and becomes null; text is kept exactly.
    """
    rows = _parsed(docs).select("doc_id", "written_at", F.explode("_m").alias("ticker", "r"))
    q = "r.ultima_cotacao"
    return rows.select(
        "doc_id",
        "written_at",
        "ticker",
        F.col("r.nome_empresa").alias("name"),
        F.col("r.data_analise").alias("run_ts_text"),
        leading_day(F.col(f"{q}.data")).alias("quote_date"),
        *[nan_to_null(F.col(f"{q}.{k}")).alias(c) for k, c in QUOTE_FIELDS[1:5]],
        whole_volume(f"{q}.volume").alias("volume"),
        nan_to_null(F.col("r.sentimento_noticias")).alias("sentiment"),
        nan_to_null(F.col("r.previsoes_ia.proximo_dia")).alias("next_day"),
        nan_to_null(F.col("r.previsoes_ia.proxima_semana")).alias("next_week"),
    )


def report_problems(docs: DataFrame) -> DataFrame:
    """Write every unreadable file with its problem to a table, log how many there are, and return it."""
    problems = materialize(doc_problems(docs), "summary_problems")
    n = problems.count()
    if n:
        log.warning("%d summary file(s) skipped, listed in %s", n, problems.inputFiles()[0].rsplit("/", 1)[0])
    return problems


class SummaryFileError(ValueError):
    """The newest published summary cannot be shown."""


def current_doc(docs: DataFrame) -> DataFrame:
    """The newest file by ``written_at`` (ties: larger ``doc_id``), whatever it holds.

    Finding it reads two narrow columns; only its own body is read after that.
    """
    newest = docs.agg(F.max_by("doc_id", F.struct("written_at", "doc_id"))).first()[0]
    if newest is None:
        raise SummaryFileError("no summary was ever published")
    return docs.where(F.col("doc_id") == F.lit(newest))


def current_summary(docs: DataFrame) -> DataFrame:
    """Rows of the newest published file; raises when there is none, or it is empty or unreadable."""
    newest = current_doc(docs)
    problem = doc_problems(newest).first()
    if problem is not None:
        raise SummaryFileError(
            f"newest summary file {problem.path} (doc {problem.doc_id}) is unusable: {problem.problem}"
        )
    return read_summary_docs(newest).select(*SUMMARY_COLUMNS)


# JSON text of one value; ``to_json`` escapes quotes and control characters
# and leaves non-ASCII characters as they are.
def _js(c) -> F.Column:
    text = F.regexp_extract(F.to_json(F.struct(c.alias("v"))), r'(?s)^\{"v":(.*)\}$', 1)
    return F.when(c.isNull(), F.lit("null")).otherwise(text)


def _num(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def _entries(summary: DataFrame) -> DataFrame:
    i2, i3, i4 = " " * 8, " " * 12, " " * 4
    q = F.col("last_quote")
    body = F.concat(
        F.lit(i4), _js(F.col("ticker")), F.lit(": {\n"),
        F.lit(i2 + '"nome_empresa": '), _js(F.col("name")), F.lit(",\n"),
        F.lit(i2 + '"data_analise": '), _js(F.date_format("run_ts", RUN_TS_TEXT)), F.lit(",\n"),
        F.lit(i2 + '"ultima_cotacao": {\n'),
        F.lit(i3 + '"data": '), _js(F.date_format(q["date"], DATE_TEXT)), F.lit(",\n"),
        F.lit(i3 + '"abertura": '), _num(q["open"]), F.lit(",\n"),
        F.lit(i3 + '"alta": '), _num(q["high"]), F.lit(",\n"),
        F.lit(i3 + '"baixa": '), _num(q["low"]), F.lit(",\n"),
        F.lit(i3 + '"fechamento": '), _num(q["close"]), F.lit(",\n"),
        F.lit(i3 + '"volume": '), _num(q["volume"]), F.lit("\n"),
        F.lit(i2 + "},\n"),
        F.lit(i2 + '"sentimento_noticias": '), _num(F.col("sentiment")), F.lit(",\n"),
        F.lit(i2 + '"previsoes_ia": {\n'),
        F.lit(i3 + '"proximo_dia": '), _num(F.col("forecast.next_day")), F.lit(",\n"),
        F.lit(i3 + '"proxima_semana": '), _num(F.col("forecast.next_week")), F.lit("\n"),
        F.lit(i2 + "}\n"),
        F.lit(i4 + "}"),
    )
    return summary.select("position", "ticker", body.alias("entry"))


def _publish_single(spark: SparkSession, staged: str, target: str, suffix: str) -> None:
    """Move the one part file of ``staged`` to ``target`` in one rename.

    A reader sees either the old document or the new one.  The staging folder,
    made by this write, is removed afterwards.
    """
    fs, stage = filesystem(spark, staged)
    parts = [
        s.getPath()
        for s in fs.listStatus(stage)
        if s.getPath().getName().startswith("part-") and s.getPath().getName().endswith(suffix)
    ]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staged}, found {len(parts)}")
    rename_over(spark, parts[0], target)
    fs.delete(stage, True)


def _stage_dir(target: str) -> str:
    parent = target.rsplit("/", 1)[0]
    return f"{parent}/_staging-{uuid.uuid4().hex}"


def write_summary_json(summary: DataFrame, path: str) -> bool:
    """Publish one indented UTF-8 JSON object keyed by ticker, in position order.

    Returns False and writes nothing when the summary is empty, so an
    earlier file stays as it was.
    """
    if summary.isEmpty():
        log.warning("summary is empty; %s left unchanged", path)
        return False
    entries = _entries(summary).select(
        F.lit(1).alias("_o"), "position", "ticker", F.col("entry").alias("value")
    )
    header = summary.sparkSession.range(1).select(
        F.lit(0).alias("_o"),
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("ticker"),
        F.lit("{").alias("value"),
    )
    # A document is written by one task anyway, so one ordered window marks
    # the last entry (no comma after it, then the closing brace).
    w = Window.orderBy("_o", "position", "ticker")
    is_last = F.lead("_o").over(w).isNull()
    text = F.concat(
        "value",
        F.when(F.col("_o") == 0, F.lit("")).when(is_last, F.lit("\n}")).otherwise(F.lit(",")),
    )
    staged = _stage_dir(path)
    header.unionByName(entries).select(text.alias("value")).write.option("lineSep", "\n").text(staged)
    _publish_single(summary.sparkSession, staged, path, ".txt")
    return True


def read_summary_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a published JSON summary file back: one row per ticker key."""
    raw = spark.read.text(path, wholetext=True)
    parsed = raw.select(F.explode(_record_map("value")).alias("ticker", "r"))
    q = "r.ultima_cotacao"
    return parsed.select(
        "ticker",
        F.col("r.nome_empresa").alias("nome_empresa"),
        F.col("r.data_analise").alias("data_analise"),
        F.col(f"{q}.data").alias("data"),
        *[F.col(f"{q}.{k}").alias(k) for k in ("abertura", "alta", "baixa", "fechamento")],
        whole_volume(f"{q}.volume").alias("volume"),
        F.col("r.sentimento_noticias").alias("sentimento_noticias"),
        F.col("r.previsoes_ia.proximo_dia").alias("proximo_dia"),
        F.col("r.previsoes_ia.proxima_semana").alias("proxima_semana"),
    )


XML_ROOT = "AnaliseAcoes"
XML_ROW = "Empresa"


def _xml_rows(summary: DataFrame) -> DataFrame:
    q = F.col("last_quote")
    return summary.select(
        "position",
        F.col("ticker").alias("_ticker"),
        F.col("name").alias("Nome"),
        F.date_format("run_ts", RUN_TS_TEXT).alias("DataAnalise"),
        F.struct(
            F.date_format(q["date"], DATE_TEXT).alias("Data"),
            q["open"].alias("Abertura"),
            q["high"].alias("Alta"),
            q["low"].alias("Baixa"),
            q["close"].alias("Fechamento"),
            q["volume"].alias("Volume"),
        ).alias("UltimaCotacao"),
        F.col("sentiment").alias("SentimentoNoticias"),
        F.struct(
            F.col("forecast.next_day").alias("proximo_dia"),
            F.col("forecast.next_week").alias("proxima_semana"),
        ).alias("PrevisoesIA"),
    )


def write_summary_xml(summary: DataFrame, path: str) -> bool:
    """Publish one UTF-8 XML document, one ``Empresa`` per company in position order.

    Field names keep their underscores, so every element name is valid XML;
    special characters are escaped by the writer.  Nothing is written for an
    empty summary.
    """
    if summary.isEmpty():
        log.warning("summary is empty; %s left unchanged", path)
        return False
    staged = _stage_dir(path)
    (
        _xml_rows(summary)
        .repartition(1)
        .sortWithinPartitions("position", "_ticker")
        .drop("position")
        .write.format("xml")
        .option("rootTag", XML_ROOT)
        .option("rowTag", XML_ROW)
        .option("indent", "  ")
        .option("nullValue", "")
        .save(staged)
    )
    _publish_single(summary.sparkSession, staged, path, ".xml")
    return True


XML_SCHEMA = T.StructType(
    [
        T.StructField("_ticker", T.StringType()),
        T.StructField("Nome", T.StringType()),
        T.StructField("DataAnalise", T.StringType()),
        T.StructField(
            "UltimaCotacao",
            T.StructType(
                [T.StructField("Data", T.StringType())]
                + [T.StructField(k, T.DoubleType()) for k in ("Abertura", "Alta", "Baixa", "Fechamento")]
                + [T.StructField("Volume", T.LongType())]
            ),
        ),
        T.StructField("SentimentoNoticias", T.DoubleType()),
        T.StructField(
            "PrevisoesIA",
            T.StructType([T.StructField("proximo_dia", T.DoubleType()), T.StructField("proxima_semana", T.DoubleType())]),
        ),
    ]
)


def read_summary_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read a published XML summary back: one row per ``Empresa``."""
    reader = spark.read.format("xml").option("rowTag", XML_ROW).option("ignoreSurroundingSpaces", False).option("nullValue", "")
    df = reader.schema(XML_SCHEMA).load(path)
    return df.select(
        F.col("_ticker").alias("ticker"),
        "Nome",
        "DataAnalise",
        F.col("UltimaCotacao.Data").alias("Data"),
        *[F.col(f"UltimaCotacao.{k}").alias(k) for k in ("Abertura", "Alta", "Baixa", "Fechamento", "Volume")],
        "SentimentoNoticias",
        F.col("PrevisoesIA.proximo_dia").alias("proximo_dia"),
        F.col("PrevisoesIA.proxima_semana").alias("proxima_semana"),
    )
