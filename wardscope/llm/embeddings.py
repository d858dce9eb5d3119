"""Find near-duplicate vectors by Euclidean hashing with exact cosine checks.

Normalised vectors are projected on random directions (a 2-stable distribution), and the
projections are cut into steps. Vectors that fall into the same steps in one of several
tables are compared exactly, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscope.llm.frames import (
    complete_groups, connected_components, group_bounds, map_frames, materialize, pair_blocks)

STEP = 2.0
# Unrelated vectors that a bucket may hold on average, and vectors in one block of a full bucket.
BUCKET_NOISE, BLOCK_VECTORS = 8, 1000


def collision_chance(distance: float) -> float:
    """Chance that one projection puts two points at ``distance`` into the same step."""
    ratio = STEP / distance
    return (math.erf(ratio / math.sqrt(2))
            - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-ratio * ratio / 2)))


def table_shape(vectors: int, least_cosine: float, recall: float) -> tuple[int, int]:
    """Projections per table and tables: unrelated vectors stay rare, and pairs at the
    threshold are found with probability ``recall``."""
    apart, near = collision_chance(math.sqrt(2)), collision_chance(math.sqrt(2 - 2 * least_cosine))
    projections = max(4, math.ceil(math.log(max(vectors, 2) / BUCKET_NOISE) / -math.log(apart)))
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - near ** projections))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors scaled to length 1 in double precision; shorter ones are filled up with zeros."""
    rows = np.zeros((len(vectors), vectors.map(len).max()))
    for i, vector in enumerate(vectors):
        rows[i, :len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def component_labels(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row that links lead to, itself included."""
    labels = np.arange(len(linked), dtype=np.int32)
    while True:
        least = np.minimum(labels, np.where(linked, labels, np.int32(len(labels))).min(axis=1))
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.9, recall: float = 0.95,
                    seed: int = 17) -> DataFrame:
    """Group ``vectors`` (``vec_id``, ``embedding``) whose cosine is at least ``least_cosine``.

    Returns one row per row: vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable by links, itself included) and kept (vec_id = component_id).
    Only vectors with equally many components are compared. Those that are null or zero or hold
    null or non-finite components link with nothing. Equal vectors are compared once. No link lies below the
    threshold; a pair right at it is found with probability ``recall``, nearer pairs surely.
    """
    table = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (
        F.col("embedding").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    distinct = materialize(
        table.filter(F.coalesce(usable, F.lit(False))).groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    projections, tables = table_shape(distinct.count(), least_cosine, recall)
    mixer = np.random.default_rng(seed).integers(1, 1 << 62, projections + 1) * 2 + 1

    def hash_rows(frame: pd.DataFrame) -> pd.DataFrame:
        buckets, widths = np.empty((len(frame), tables), dtype=np.int64), frame["embedding"].map(len).to_numpy()
        for width in np.unique(widths):
            # Vectors of one width share their directions, and the width is part of the bucket.
            random = np.random.default_rng((seed, width))
            directions = random.standard_normal((width, projections * tables))
            shifts = random.uniform(0, STEP, projections * tables)
            own = widths == width
            units = unit_rows(frame["embedding"][own])
            steps = np.floor((units @ directions + shifts) / STEP).astype(np.int64).reshape(len(units), tables, projections)
            buckets[own] = (steps * mixer[1:]).sum(axis=2) + width * mixer[0]
        return frame.assign(buckets=list(buckets))

    hashed = materialize(
        distinct.mapInPandas(
            map_frames(hash_rows),
            "embedding array<double>, first_id long, copies long, buckets array<long>"), "hashed-vectors")
    buckets = hashed.select("first_id", F.posexplode("buckets").alias("table", "bucket"))
    full = (
        buckets.groupBy(F.col("table").alias("of_table"), F.col("bucket").alias("of_bucket"))
        .agg(F.count("*").alias("held")).filter("held > 1")
        .withColumn("blocks", F.floor((F.col("held") - 1) / BLOCK_VECTORS) + 1)
    )
    entries = materialize(
        buckets.join(full, (F.col("table") == F.col("of_table")) & (F.col("bucket") == F.col("of_bucket")))
        .select(F.col("first_id").alias("member"), "table", "bucket", "blocks",
                F.explode(pair_blocks(F.col("blocks"), F.xxhash64("first_id"))).alias("pair"))
        .select("member", "table", "bucket", "blocks", "pair.low", "pair.high"), "bucket-entries")
    keys = ["table", "bucket", "low", "high"]

    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in complete_groups(frames, keys, rows=5000):
            bounds = group_bounds(frame, keys)
            units = unit_rows(frame["embedding"])
            ids, copies, number, low, high, blocks = (
                frame[name].to_numpy() for name in ("first_id", "copies", "table", "low", "high", "block"))
            earlier = np.stack(frame["buckets"].to_numpy())
            found = []
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                linked = units[begin:end] @ units[begin:end].T >= least_cosine
                np.fill_diagonal(linked, False)
                near = np.flatnonzero(linked.any(axis=1))
                if not len(near):
                    continue
                linked, rows = linked[np.ix_(near, near)], near + begin
                labels = component_labels(linked)
                # Count a pair once: in its first common table, and there in the blocks of its two rows.
                for k in range(number[begin]):
                    linked &= earlier[rows, None, k] != earlier[None, rows, k]
                if low[begin] != high[begin]:
                    linked &= blocks[rows, None] != blocks[None, rows]
                found.append((ids[rows], ids[rows[labels]], linked @ copies[rows]))
            if found:
                yield pd.DataFrame(dict(zip(("a", "b", "links"), map(np.concatenate, zip(*found)))))

    compared = materialize(
        entries.join(hashed, F.col("member") == F.col("first_id"))
        .withColumn("block", F.pmod(F.xxhash64("first_id"), F.col("blocks")))
        .select(*keys, "first_id", "copies", "embedding", "buckets", "block")
        .repartition(*keys).sortWithinPartitions(*keys)
        .mapInPandas(compare, "a long, b long, links long").filter("a <> b OR links > 0"), "vector-links")
    groups = connected_components(compared.select("a", "b"))
    counts = compared.groupBy("a").agg(F.sum("links").alias("links"))
    found = materialize(
        distinct.join(groups, F.col("first_id") == F.col("node"), "left")
        .join(counts, F.col("first_id") == F.col("a"), "left")
        .select(F.col("embedding").alias("same"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "first_id").alias("component")), "vector-groups")
    return (
        table.join(found, F.col("embedding") == F.col("same"), "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
