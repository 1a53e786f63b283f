"""Corpus jobs over a folder of input tables, one function per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import (
    exact_dedup,
    importance,
    inner_product,
    jaccard_join,
    language,
    likelihood,
    mixing,
    packing,
    sentencepieces,
    token_files,
    toxicity,
    web_archive,
)
from tickerlake.llm.tokens import tokenizer_text
from tickerlake.session import run_dir
from tickerlake.tables import table

BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts, through a new digest index."""
    index = exact_dedup.DigestIndex(spark, run_dir(spark, "digest_index"))
    return index.add(table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it comes back from the archives it was written to."""
    archives = web_archive.write_archives(table(spark, root, "pages"), run_dir(spark, "web_archive"))
    return web_archive.read_archives(archives).drop("payload", "url")


def held_out(groups: int) -> Column:
    """Rows kept for measuring models: a fixed share of documents, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % groups == 2


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, root, "documents")
    model = language.fit_documents(docs, ~held_out(4))
    return language.predict_documents(docs, model).withColumn("held_out", held_out(4))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labels of three quarters of them."""
    docs = table(spark, root, "documents")
    model = toxicity.fit_documents(docs, table(spark, root, "labels"), ~held_out(4))
    return toxicity.score_documents(docs, model).withColumn("held_out", held_out(4))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    return inner_product.top_inner_products(table(spark, root, "embeddings"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by chains of at least 85 percent shared four-word shingles."""
    return jaccard_join.jaccard_components(table(spark, root, "documents"), words=4, percent=85)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_text(BYTE_TOKENIZER))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's ids as they come back from token files."""
    files = token_files.write_token_files(
        table(spark, root, "documents"), run_dir(spark, "token_files"), tokenizer_text(BYTE_TOKENIZER), end_id=2
    )
    return token_files.read_documents(files)


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document, learned from six sevenths of them."""
    docs, model = table(spark, root, "documents"), sentencepieces.model_bytes(PIECE_MODEL)
    return likelihood.score_documents(docs, model, ~held_out(7)).withColumn("held_out", held_out(7))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    encoded = sentencepieces.encode_documents(table(spark, root, "documents"), sentencepieces.model_bytes(PIECE_MODEL))
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
        (F.length("offsets") / 4 - 1).cast("long").alias("n_spans"),
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document.

    Documents labelled as good are four times as likely to be drawn as those labelled as poor.
    """
    quality = table(spark, root, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    weight = F.when(F.col("quality") > 0, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0)
    return mixing.mix_sources(table(spark, root, "documents"), quality.select("doc_id", weight.alias("weight")))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the longer documents, drawn by how much their words resemble the benchmark's."""
    return importance.draw_like_target(table(spark, root, "documents"), table(spark, root, "benchmark"))
