"""Find the largest inner products of query vectors, exactly, in buckets of vectors of like length.

Vectors are grouped by length. Against a bucket, a query's tenth-best score so far becomes a
cosine that a vector must reach. If even the longest can't, the bucket is passed over. A low
cosine only rules out vectors that are too short; a high one also rules out vectors by the
query's largest coordinates. What is left is scored with whole products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardscope.llm.frames import materialize

SCALE = 1024
# Two vectors below this length have a product that a long can hold.
LONGEST = 2.0 ** 31.5
# Components in one chunk of vectors and in one part of the queries that meet in a task.
CHUNK_NUMBERS, PART_NUMBERS = 1 << 18, 1 << 20
# Vectors in a bucket, and queries scored together against it.
BUCKET_ROWS, SCORED_QUERIES = 1024, 1024
# From this cosine on, bounds from so many of the query's coordinates rule out enough vectors.
COORDINATES_FROM, COORDINATES = 0.7, 16
# Covers rounding in cosines and lengths; bounds only ever err on the side of scoring a vector.
SLACK = 1e-9
NO_SCORE = np.iinfo(np.int64).min


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, whole, width, length, length_class) of the vectors that can be scored.

    Lengths in one class differ by less than a fifth.
    """
    number = F.col("embedding").cast("array<double>")
    finite = F.coalesce(F.forall(number, lambda x: x.isNotNull() & (F.abs(x * SCALE) < LONGEST)), F.lit(False))
    square = F.aggregate("whole", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return (
        vectors.filter(finite)
        .select("vec_id", F.transform(number, lambda x: F.floor(x * SCALE)).alias("whole"))
        .withColumn("length", F.sqrt(square)).filter(F.col("length") < LONGEST)
        .select("vec_id", "whole", F.size("whole").alias("width"), "length",
                F.when(F.col("length") > 0, F.floor(4 * F.log2("length"))).otherwise(-1).alias("length_class"))
    )


def matrix(table: pa.Table) -> np.ndarray:
    values = table.column("whole").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, -1) if table.num_rows else values.reshape(0, 0)


def products(left: np.ndarray, right: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products; ``longest`` bounds them and all their partial sums."""
    if longest < 2.0 ** 53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


class BestScores:
    """The ``k`` best vectors of each query so far, and the score that others must reach."""

    def __init__(self, floors: np.ndarray, k: int):
        self.k, self.floors = k, floors.copy()
        self.rows, self.ids, self.scores = (np.empty(0, dtype=np.int64) for _ in range(3))

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows, ids, scores = (np.concatenate(pair) for pair in
                             ((self.rows, rows), (self.ids, ids), (self.scores, scores)))
        # Scores are above the smallest long, so that ~score sorts the highest first.
        order = np.lexsort((ids, ~scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = place < self.k
        last = place == self.k - 1
        self.floors[rows[last]] = np.maximum(self.floors[rows[last]], scores[last])
        self.rows, self.ids, self.scores = rows[kept], ids[kept], scores[kept]


def score_by_length(best: BestScores, asked: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                    query_lengths: np.ndarray, bucket: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
    """Score the vectors of a bucket, longest first, that are long enough for one of the queries ``asked``."""
    for begin in range(0, len(asked), SCORED_QUERIES):
        rows = asked[begin:begin + SCORED_QUERIES]
        floors = best.floors[rows]
        needed = np.where(floors > 0, floors / np.maximum(query_lengths[rows], 1), 0).min()
        count = len(lengths) - np.searchsorted(lengths[::-1], needed * (1 - SLACK))
        if not count:
            continue
        scores = products(queries[rows], bucket[:count], query_lengths[rows].max() * lengths[0])
        own = query_ids[rows, None] == ids[None, :count]
        scores[own] = NO_SCORE
        if count > best.k:
            floors = np.maximum(floors, np.partition(scores, count - best.k, axis=1)[:, count - best.k])
        row, column = np.nonzero((scores >= floors[:, None]) & ~own)
        best.add(rows[row], ids[column], scores[row, column])


def score_by_coordinates(best: BestScores, asked: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                         query_lengths: np.ndarray, bucket: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
    """Score the vectors of a bucket that the largest coordinates of each query ``asked`` don't rule out."""
    units = bucket / np.maximum(lengths, 1)[:, None]
    for row in asked:
        unit = queries[row] / query_lengths[row]
        largest = np.argsort(-np.abs(unit), kind="stable")[:COORDINATES]
        seen, own = units[:, largest], unit[largest]
        unseen = np.sqrt(np.maximum(1 - (seen ** 2).sum(axis=1), 0) * max(1 - (own ** 2).sum(), 0))
        reached = (seen @ own + unseen + SLACK) * lengths * query_lengths[row] >= best.floors[row]
        left = np.flatnonzero(reached & (ids != query_ids[row]))
        scores = products(queries[row:row + 1], bucket[left], query_lengths[row] * lengths[0])[0]
        left, scores = left[scores >= best.floors[row]], scores[scores >= best.floors[row]]
        best.add(np.full(len(left), row), ids[left], scores)


def search_chunk(queries: pa.Table, vectors: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query_id, vec_id, score) of the best ``k`` of ``vectors`` for each query that can beat its floor."""
    query_ids, ids = (t.column(name).to_numpy() for t, name in ((queries, "query_id"), (vectors, "vec_id")))
    query_lengths, lengths = (t.column("length").to_numpy() for t in (queries, vectors))
    asked, whole = matrix(queries), matrix(vectors)
    best = BestScores(queries.column("floor").to_numpy(), k)
    order = np.argsort(-lengths, kind="stable")
    for begin in range(0, len(order) if len(asked) else 0, BUCKET_ROWS):
        rows = order[begin:begin + BUCKET_ROWS]
        bucket = whole[rows], ids[rows], lengths[rows]
        cosines = best.floors / np.maximum(query_lengths * lengths[rows[0]], 0.5)
        close = cosines >= COORDINATES_FROM
        score_by_length(best, np.flatnonzero(~close), asked, query_ids, query_lengths, *bucket)
        score_by_coordinates(best, np.flatnonzero(close & (cosines <= 1 + SLACK)), asked, query_ids, query_lengths, *bucket)
    return query_ids[best.rows], best.ids, best.scores


def best_in_chunks(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score) of every chunk of ``vectors`` searched by the queries sent to it."""
    def search(asked: pa.Table, chunk: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("query_id", "vec_id", "score"), search_chunk(asked, chunk, k), strict=True)))

    keys = ["width", "length_class", "chunk", "part"]
    return (
        queries.select(*keys, "query_id", "whole", "length", "floor").groupBy(*keys)
        .cogroup(vectors.select(*keys, "vec_id", "whole", "length").groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score long"))


def cut(rows: Column, width: Column, numbers: int) -> Column:
    """Into how many pieces ``rows`` vectors are cut so that none holds many more than ``numbers`` components."""
    return F.ceil(rows * F.greatest(width, F.lit(1)) / numbers).cast("long")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    Both tables hold ``vec_id`` and ``embedding``; components are multiplied by 1024 and rounded
    down first. Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query gets fewer rows if there are fewer vectors. A vector with the query's own
    id is no candidate. Only vectors of equal width are compared. Vectors take no part if they are
    null, hold components that are null or not finite, or are longer than 2.9 million, where a
    score might not fit a long. Repeated rows are candidates of their own; of several queries with
    one id the smallest vector counts.
    """
    table = materialize(whole_vectors(vectors), "whole-vectors")
    asked = materialize(
        whole_vectors(queries).groupBy(F.col("vec_id").alias("query_id"))
        .agg(F.min(F.struct("whole", "length", "width")).alias("query")).select("query_id", "query.*"), "queries")
    # A row per width and length class: classes are at most 130, whatever the number of vectors.
    sizes = materialize(
        table.groupBy("width", "length_class").agg(F.count("*").alias("held"))
        .join(asked.groupBy("width").agg(F.count("*").alias("asked")), "width")
        .select("width", "length_class", "held", cut(F.col("held"), F.col("width"), CHUNK_NUMBERS).alias("chunks"),
                cut(F.col("asked"), F.col("width"), PART_NUMBERS).alias("parts"))
        # Of each width, the longest class with enough vectors is searched first.
        .withColumn("first", F.row_number().over(
            Window.partitionBy("width").orderBy(F.desc(F.least("held", F.lit(1000))), F.desc("length_class"))) == 1),
        "length-classes")
    chunks = (
        table.join(sizes, ["width", "length_class"])
        .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")))
        .withColumn("first", F.col("first") & (F.col("chunk") == 0))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    sent = asked.join(sizes, "width").withColumn("part", F.pmod(F.xxhash64("query_id"), F.col("parts")))
    early = materialize(best_in_chunks(
        sent.filter("first").withColumn("chunk", F.lit(0).cast("long")).withColumn("floor", F.lit(int(NO_SCORE) + 1)),
        chunks.filter("first"), k), "first-scores")
    floors = early.groupBy(F.col("query_id").alias("of_query")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("reached"))
    reachable = F.col("length") * F.pow(F.lit(2.0), (F.col("length_class") + 1) / 4) * (1 + SLACK)
    late = best_in_chunks(
        sent.join(floors, F.col("query_id") == F.col("of_query"), "left")
        .withColumn("floor", F.coalesce("reached", F.lit(int(NO_SCORE) + 1)))
        # Classes whose longest vectors can't reach the score are not searched.
        .filter((F.col("floor") <= 0) | (reachable >= F.col("floor")))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .filter(~(F.col("first") & (F.col("chunk") == 0))),
        chunks.filter(~F.col("first")), k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        early.unionByName(late).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_products(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
