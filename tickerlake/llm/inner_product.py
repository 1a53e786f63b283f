"""Exact search for the largest inner products.

Vectors are sorted by descending length and cut into stripes of neighbours, which
are kept in blocks.  All queries search the stripe of the longest vectors first;
the score that each finds there tells which other stripes are long enough to hold
a better one.  A block of queries walks down a stripe and stops where length
alone rules out a better score.  Before that, the first coordinates of a rotation
that gathers most of the vectors' energy give a partial sum, and the lengths of
the rest bound what they can add (Cauchy-Schwarz); only pairs whose bound reaches
the query's tenth-best score so far are multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.batches import bound_batches
from tickerlake.llm.files import attempt_path, open_input, open_output
from tickerlake.session import materialize, run_dir

SCALE = 1024
#: Larger scaled components count as this: their products would not fit a long.
LARGEST = float(1 << 62)
#: Vectors up to this length shape the rotation.
USUAL_LENGTH = float(1 << 26)
#: Vectors per stripe and block, queries that walk a stripe together, leading coordinates.
STRIPE_ROWS, BLOCK_ROWS, QUERY_ROWS, LEADING = 100_000, 2048, 256, 16

_VECTORS = "vec_id long, vector binary, length double"


def _whole_numbers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scaled vectors; those with a component that is null or not finite are left out."""
    for batch in batches:
        ids, vectors, lengths = [], [], []
        for vec_id, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
            if vec_id is None or values is None or None in values:
                continue
            values = np.array(values, float)
            if np.isfinite(values).all():
                with np.errstate(over="ignore"):
                    scaled = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST)
                ids.append(vec_id)
                vectors.append(scaled.astype("<f8").tobytes())
                lengths.append(float(np.sqrt(scaled @ scaled)))
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(vectors, pa.binary()), pa.array(lengths, pa.float64())], ["vec_id", "vector", "length"])


def _matrix(vectors: Iterable[bytes], width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    vectors = list(vectors)
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector) // 8] = np.frombuffer(vector, "<f8")
    return out


def _products(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros((width, width))
    for batch in batches:
        rows = _matrix(batch.column("vector").to_pylist(), width)
        total += rows.T @ rows
    cells = [pa.array(x) for x in (*np.indices(total.shape).reshape(2, -1), total.ravel())]
    yield pa.record_batch(cells, ["i", "j", "value"])


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all ``vectors``, those of the largest values first."""
    cells = vectors.mapInArrow(lambda b: _products(b, width), "i long, j long, value double")
    gram = np.zeros((width, width))
    # One row per pair of dimensions comes back here, however many vectors there are.
    for row in cells.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        gram[row["i"], row["j"]] = row["value"]
    return np.linalg.eigh(gram)[1][:, ::-1]


def _write_stripe(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    stripe, path = TaskContext.get().partitionId(), attempt_path(folder, ".arrow")
    writer = out = None
    for batch in batches:
        if writer is None and batch.num_rows:
            longest = batch.column("length")[0].as_py()
            out = open_output(path)
            writer = pa.ipc.new_file(out, batch.schema)
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            writer.write_batch(batch.slice(first, BLOCK_ROWS))
    if writer:
        writer.close()
        out.close()
        yield pa.record_batch([pa.array([stripe], pa.int32()), pa.array([path]), pa.array([longest])], ["stripe", "path", "longest"])


class BestScores:
    """The ``k`` best scores of each query so far; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores, self.ids = (np.zeros((queries, 0), np.int64) for _ in range(2))

    def least(self) -> np.ndarray:
        """What a score must reach to count."""
        full = self.scores.shape[1] == self.k
        return self.scores[:, -1].astype(float) if full else np.full(len(self.scores), -np.inf)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge one row of scores per query; the lowest possible score means none."""
        scores = np.concatenate([self.scores, scores], axis=1)
        ids = np.concatenate([self.ids, np.broadcast_to(ids, (len(scores), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores, self.ids = (np.take_along_axis(x, order, axis=1) for x in (scores, ids))


NONE = np.iinfo(np.int64).min + 1


def exact_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers as longs; the few that pass 2**53 are worked out one by one."""
    lengths = np.linalg.norm(queries, axis=1)[:, None] * np.linalg.norm(rows, axis=1)
    products = queries @ rows.T
    large = lengths >= 2.0**52
    scores = np.where(large, 0, products).astype(np.int64)
    for i, j in np.argwhere(large).tolist():
        exact = sum(int(a) * int(b) for a, b in zip(queries[i].tolist(), rows[j].tolist(), strict=True))
        scores[i, j] = min(max(exact, NONE + 1), np.iinfo(np.int64).max)
    return scores


def search_stripe(path: str, query_ids: np.ndarray, queries: np.ndarray, known: np.ndarray, turn: np.ndarray, k: int) -> BestScores:
    """Best scores of ``queries`` within one stripe; scores below those ``known`` don't count."""
    best, lengths = BestScores(len(queries), k), np.linalg.norm(queries, axis=1)
    leading = queries @ turn[:, :LEADING]
    rest = np.sqrt(np.maximum(lengths**2 - (leading**2).sum(axis=1), 0))
    file = pa.ipc.open_file(open_input(path))
    for number in range(file.num_record_batches):
        block = file.get_batch(number)
        ids, norms = (block.column(c).to_numpy() for c in ("vec_id", "length"))
        # Room for rounding, so that no bound falls below a true score.
        slack = 1e-9 * lengths * norms[0] + 1e-3
        least = np.maximum(best.least(), known)
        live = np.flatnonzero(lengths * norms[0] + slack >= least)
        if not len(live):
            break
        rows = _matrix(block.column("vector").to_pylist(), queries.shape[1])
        heads = rows @ turn[:, :LEADING]
        tails = np.sqrt(np.maximum(norms**2 - (heads**2).sum(axis=1), 0))
        bounds = leading[live] @ heads.T + rest[live, None] * tails + slack[live, None]
        wanted = (bounds >= least[live, None]) & (ids != query_ids[live, None])
        used = np.flatnonzero(wanted.any(axis=0))
        if not len(used):
            continue
        scores = exact_products(queries[live], rows[used])
        found = np.full((len(queries), len(used)), NONE)
        found[live] = np.where(wanted[:, used], scores, NONE)
        best.add(found, ids[used])
    return best


def _search(batches: Iterable[pa.RecordBatch], turn: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by stripe."""

    def searched(path: str, held: list[tuple[int, bytes, float]]) -> pa.RecordBatch:
        ids, known = np.array([h[0] for h in held], np.int64), np.array([h[2] for h in held])
        best = search_stripe(path, ids, _matrix((h[1] for h in held), len(turn)), known, turn, k)
        real = best.scores > NONE
        columns = [np.broadcast_to(ids[:, None], real.shape)[real], best.ids[real], best.scores[real]]
        return pa.record_batch([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    path, held = None, []
    for batch in batches:
        for at, *query in zip(*(batch.column(c).to_pylist() for c in ("path", "vec_id", "vector", "known")), strict=True):
            if held and (at != path or len(held) == QUERY_ROWS):
                yield searched(path, held)
                held = []
            path = at
            held.append(query)
    if held:
        yield searched(path, held)


def top_inner_products(embeddings: DataFrame, is_query: str = "vec_id % 100 = 0", k: int = 10) -> DataFrame:
    """The ``k`` largest inner products of every query with all other vectors.

    ``embeddings`` has ``vec_id`` and ``embedding``; each component x counts as
    floor(1024 * x), and ``is_query`` is the SQL condition that picks queries.
    Returns query_id, rank from 1, vec_id and score; equal scores rank by
    vec_id, and a query with fewer partners has fewer rows.  Vectors that are
    null, or hold a null or non-finite component, take no part; scores beyond a
    long's range count as its ends.  Of different lengths, the shorter vector is
    filled up with zeros.  Rows with a query's own vec_id are not its partners;
    a vec_id that is a query twice counts once, other repeated rows each.  An
    empty table gives no rows; other columns are ignored.
    """
    spark = embeddings.sparkSession
    bound_batches(spark)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    vectors = materialize(rows.mapInArrow(_whole_numbers, _VECTORS), "inner_product/vectors")
    n, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.length("vector")), F.lit(0))).first()
    turn = rotation(vectors.where(F.col("length") < USUAL_LENGTH), max(1, width // 8))
    folder = run_dir(spark, "inner_product/stripes")
    stripes = (
        vectors.repartitionByRange(max(1, -(-n // STRIPE_ROWS)), F.desc("length"), "vec_id")
        .sortWithinPartitions(F.desc("length"))
        .mapInArrow(lambda b: _write_stripe(b, folder), "stripe int, path string, longest double")
    )
    paths = materialize(stripes, "inner_product/manifest")
    queries = vectors.where(is_query).groupBy("vec_id").agg(F.min_by(F.struct("vector", "length"), "vector").alias("v")).select("vec_id", "v.*")

    def searched(tasks: DataFrame) -> DataFrame:
        spread = tasks.select("path", "vec_id", "vector", F.coalesce("known", F.lit(float("-inf"))).alias("known")).repartition(
            "path", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n // 100 // QUERY_ROWS)))
        )
        found = spread.sortWithinPartitions("path").mapInArrow(lambda b: _search(b, turn, k), "query_id long, vec_id long, score long")
        return materialize(found, "inner_product/found")

    first, last = paths.agg(F.coalesce(F.min("stripe"), F.lit(0)), F.coalesce(F.max("stripe"), F.lit(0))).first()
    longest = searched(queries.withColumn("stripe", F.lit(first)).withColumn("known", F.lit(None).cast("double")).join(paths, "stripe"))
    # With k partners found, a better one needs a stripe of vectors that are long enough.
    known = longest.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("known"))
    others = queries.join(known, "vec_id", "left").withColumn("stripe", F.explode(F.sequence(F.lit(first), F.lit(last)))).where(F.col("stripe") > first)
    reach = F.col("length") * F.col("longest") * (1 + 1e-9) + 1e-3
    others = others.join(paths, "stripe").where(F.col("known").isNull() | (reach >= F.col("known")))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = longest.union(searched(others)) if last > first else longest
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
