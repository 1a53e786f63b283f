import random

import pytest
from pyspark.sql import functions as F

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "ra", "si", "to", "ve") for b in ("n", "r", "st", "lo", "mi")]


@pytest.fixture
def prose():
    """A maker of invented sentences; the same seed gives the same words."""

    def make(seed, n):
        return " ".join(random.Random(seed).choices(WORDS, k=n))

    return make


@pytest.fixture
def frame(spark):
    """Rows of (doc_id, text) with further columns whose names jobs use themselves."""

    def make(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        clashing = ("length", "part", "number", "word", "n", "set_id", "root", "score", "keep_id", "kept", "row", "path")
        return docs.select("*", *(F.lit("other").alias(c) for c in clashing))

    return make
