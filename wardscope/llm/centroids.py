"""Cluster vectors around centroids with a progressive search in the Walsh-Hadamard domain.

The transform of integer vectors is exact and keeps distances up to a factor, their width.
Squared differences are added up from coarse coefficients to fine ones, and a centroid is
dropped for a vector once its partial sum is larger than another's whole distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscope.llm.frames import map_frames, materialize

WIDTH, SCALE = 64, 1024
# Larger components could give squared distances that a long can't hold.
LARGEST_COMPONENT = 1 << 27
# Coefficients that have been compared after each step of the search.
STEPS = (4, 16, 64)


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Transform each row; applied twice it gives the rows times their width."""
    count, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(count, width // (2 * step), 2, step)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(count, width)
        step *= 2
    return rows


# Coefficients by how often the sign changes along their pattern: coarse ones first.
COARSE_TO_FINE = np.argsort(
    (np.diff(walsh_hadamard(np.eye(WIDTH, dtype=np.int64)), axis=1) != 0).sum(axis=1), kind="stable")


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row (the smaller if tied) and the squared distance.

    Both arguments hold coefficients. Python integers take over where 64 bits are too few.
    """
    if int(np.abs(rows).max(initial=0)) + int(np.abs(centroids).max(initial=0)) >= 1 << 28:
        rows, centroids = rows.astype(object), centroids.astype(object)
    rows, centroids = rows[:, COARSE_TO_FINE], centroids[:, COARSE_TO_FINE]

    def added(row: np.ndarray, number: np.ndarray, begin: int, end: int) -> np.ndarray:
        return ((rows[row, begin:end] - centroids[number, begin:end]) ** 2).sum(axis=1)

    everyone = np.arange(len(rows))
    sums = np.stack([added(everyone, np.full(len(rows), k), 0, STEPS[0]) for k in range(len(centroids))], axis=1)
    # The centroid that looks best so far gives the distance that the others must not exceed.
    likely = sums.argmin(axis=1)
    bound = sums[everyone, likely] + added(everyone, likely, STEPS[0], WIDTH)
    left = sums <= bound[:, None]
    for begin, end in zip(STEPS[:-1], STEPS[1:], strict=True):
        row, number = np.nonzero(left)
        sums[row, number] += added(row, number, begin, end)
        left[row, number] = sums[row, number] <= bound[row]
    # Only finished sums are left; the others are put beyond every one of them.
    best = np.where(left, sums, sums.max(initial=0) + 1).argmin(axis=1)
    return best, sums[everyone, best] // WIDTH


def usable(embedding: Column) -> Column:
    """Vectors of the right width whose components are all finite and not too large."""
    return F.coalesce(
        (F.size(embedding) == WIDTH)
        & F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x * SCALE) < LARGEST_COMPONENT)), F.lit(False))


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) of 64 components, each scaled to a whole number.

    The vectors whose ids have the smallest digests are the first centroids. Each round assigns
    every vector to its nearest centroid and moves each centroid to the exact mean of its
    vectors, rounded down; one without vectors stays. Returns per vector vec_id, cluster,
    distance (squared), cluster_inertia, inertia and centroid (whole components). Left out are
    vectors that are null, of another width, or hold components that are null, not finite or
    131072 and more. Repeated rows are vectors of their own; fewer vectors than ``clusters``
    give as many clusters, none give an empty result.
    """
    def transform(frame: pd.DataFrame) -> pd.DataFrame:
        whole = np.stack(frame["whole"].to_numpy()).astype(np.int64)
        return pd.DataFrame({"vec_id": frame["vec_id"], "coefficients": list(walsh_hadamard(whole))})

    number = F.col("embedding").cast("array<double>").alias("embedding")
    table = materialize(
        vectors.select("vec_id", number).filter(usable(F.col("embedding")))
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x * SCALE)).alias("whole"))
        .mapInPandas(map_frames(transform), "vec_id long, coefficients array<long>"), "coefficients")
    first = table.orderBy(
        F.sha2(F.concat(F.lit("3:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256), "coefficients").limit(clusters)
    start = [row["coefficients"] for row in first.collect()]
    centroids = np.array(start, dtype=np.int64).reshape(len(start), WIDTH)

    def sums_of(centroids: np.ndarray) -> DataFrame:
        def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = np.stack(frame["coefficients"].to_numpy())
                own, _ = nearest(rows, centroids)
                for cluster in np.unique(own):
                    yield pd.DataFrame({"cluster": [cluster], "rows": [(own == cluster).sum()],
                                        "sums": [rows[own == cluster].sum(axis=0)]})
        return (
            table.select("coefficients").mapInPandas(run, "cluster int, rows long, sums array<long>")
            .select("cluster", "rows", F.posexplode("sums").alias("place", "part"))
            .groupBy("cluster", "place")
            .agg(F.sum("rows").alias("rows"), F.sum(F.col("part").cast("decimal(20,0)")).alias("total")))

    for _ in range(rounds if len(start) else 0):
        # One number per cluster and coefficient, however many vectors there are.
        totals, counts = np.zeros(centroids.shape, dtype=object), np.zeros(len(centroids), dtype=object)
        for row in sums_of(centroids).collect():
            totals[row["cluster"], row["place"]] = int(row["total"])
            counts[row["cluster"]] = row["rows"]
        filled = np.flatnonzero(counts)
        means = walsh_hadamard(totals[filled]) // WIDTH // counts[filled, None]
        centroids = centroids.copy()
        centroids[filled] = walsh_hadamard(means.astype(np.int64))

    def assign(frame: pd.DataFrame) -> pd.DataFrame:
        own, distance = nearest(np.stack(frame["coefficients"].to_numpy()), centroids)
        return pd.DataFrame({"vec_id": frame["vec_id"], "cluster": own, "distance": distance.astype(np.int64)})

    assigned = materialize(table.mapInPandas(map_frames(assign), "vec_id long, cluster int, distance long"), "clusters")
    inertia = {row["cluster"]: int(row["inertia"]) for row in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20,0)")).alias("inertia")).collect()}
    whole = walsh_hadamard(centroids) // WIDTH
    longest = (1 << 63) - 1
    summary = [(cluster, min(own, longest), min(sum(inertia.values()), longest), whole[cluster].tolist())
               for cluster, own in inertia.items()]
    of_cluster = assigned.sparkSession.createDataFrame(
        summary, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all embeddings; a centroid is given by the digest of its components."""
    found = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn(
        "centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
