"""From raw documents to training sequences, one operator per stage.

Toxic documents go first, then those in no known language, then exact copies and
near copies but for one of each group; what remains is packed into sequences.
Each stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import exact_dedup, jaccard_join, language, packing, toxicity
from tickerlake.llm.tokens import tokenizer_text
from tickerlake.session import materialize, run_dir
from tickerlake.tables import table


#: Up to so many keys of dropped rows (8 bytes each) go to every task.
SENT_KEYS = 2_000_000


def _row_key() -> Column:
    """Tells a row's id and text from all others, as a doc_id may come with several texts."""
    return F.xxhash64("doc_id", "text")


def _by_key(docs: DataFrame) -> DataFrame:
    """Texts of ``docs`` with their row keys as ids."""
    return docs.select(_row_key().alias("doc_id"), "text")


def _written(keys: DataFrame) -> DataFrame:
    """Distinct ``row_key`` of ``keys``, written first; if they are few enough, every task gets them all."""
    keys = materialize(keys.select("row_key").distinct(), "pipeline/keys")
    # Else all texts would be moved to meet them.
    return F.broadcast(keys) if keys.count() <= SENT_KEYS else keys


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose key is a ``doc_id`` of ``dropped``."""
    keys = _written(dropped.select(F.col("doc_id").alias("row_key")))
    return docs.join(keys, _row_key() == keys["row_key"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the folder's labels, lets pass; empty texts do."""
    model = toxicity.fit_documents(docs, table(spark, sf_dir, "labels"))
    return _without(docs, toxicity.score_documents(_by_key(docs), model).where("predicted = 1"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the model, learned from their own ``lang``, does not reject.

    Null texts and those without letters are in no language, and go.
    """
    return _without(docs, language.predict_documents(_by_key(docs), language.fit_documents(docs)).where("rejected"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts, also if they came with the same doc_id.

    Null and empty texts equal each other, so one of them stays.
    """
    found = exact_dedup.DigestIndex(spark, run_dir(spark, "pipeline/digest_index")).add(docs)
    found = found.withColumn("row_key", F.xxhash64("doc_id", "text_sha256"))
    own = F.xxhash64(F.col("doc_id").cast("long"), exact_dedup.text_digest(F.col("text")))
    copies = _written(found.where("not kept"))
    rows = docs.join(copies, own == copies["row_key"], "left_anti")
    repeated = _written(found.where("kept and group_size > 1").groupBy("row_key").count().where("count > 1"))
    if repeated.isEmpty():
        return rows
    # As structs, so that no column of the documents can clash with the key.
    twice = rows.join(repeated, own == repeated["row_key"], "left_semi").select(own.alias("key"), F.struct("*").alias("row"))
    return rows.join(repeated, own == repeated["row_key"], "left_anti").unionByName(twice.dropDuplicates(["key"]).select("row.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The smallest doc_id of each group that shares four fifths of its five-word shingles.

    Texts without words are in no group, and stay.
    """
    found = jaccard_join.jaccard_components(_by_key(docs)).where("doc_id <> component_id")
    linked = materialize(found.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group")), "pipeline/linked")
    groups = linked.union(linked.select(F.col("group").alias("row_key"), "group")).distinct()
    keyed = docs.select("doc_id", _row_key().alias("row_key"))
    members = materialize(keyed.join(groups, "row_key"), "pipeline/members")
    stay = members.groupBy("group").agg(F.min(F.struct("doc_id", "row_key")).alias("least")).select("least.row_key")
    return _without(docs, members.join(stay, "row_key", "left_anti").select(F.col("row_key").alias("doc_id")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_text("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), "pipeline/documents")
    return STAGES[-1][1](spark, docs, sf_dir)
