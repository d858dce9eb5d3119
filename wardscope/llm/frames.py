"""Helpers shared by the text operators: scratch tables, row keys, bounded groups, graph components."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardscope.session import scratch_path

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Bits that mark the keys of a join, 64 in a row.
MARKS = 1 << 23
# Rows that go to Python together while a table is written. Both sides hold whole batches, so with
# long texts Spark's default of 10,000 takes hundreds of megabytes.
BATCH_ROWS, BATCH_SETTING = 1000, "spark.sql.execution.arrow.maxRecordsPerBatch"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    The table survives lost executors, is computed once however often it is read, and has a
    known size, so Spark broadcasts it in joins only where it is small.
    """
    path = scratch_path(df.sparkSession, label)
    settings = df.sparkSession.conf
    before = settings.get(BATCH_SETTING)
    if not 0 < int(before) <= BATCH_ROWS:
        settings.set(BATCH_SETTING, BATCH_ROWS)
    try:
        df.write.parquet(path)
    finally:
        settings.set(BATCH_SETTING, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``.

    Before a join this spares the shuffle of wide rows that find no partner. Each wanted key sets
    a bit by its hash, so what is broadcast stays below 131,073 rows however many keys there are.
    A row whose bit another key set stays, and the join drops it.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MARKS))
    row, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    marks = wanted.groupBy(row.alias("marks_row")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("marks"))
    return (rows.join(F.broadcast(marks), row == F.col("marks_row")).filter(F.getbit("marks", bit) == 1)
            .drop("marks_row", "marks"))


def complete_groups(frames: Iterable[pd.DataFrame], keys: list[str],
                    rows: int = 20_000) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by ``keys`` so that no group spans two of the frames yielded.

    Each frame holds about ``rows`` rows, or one group if that is larger; callers bound groups.
    """
    held: list[pd.DataFrame] = []
    count = 0
    for frame in frames:
        if frame.empty:
            continue
        held.append(frame)
        count += len(frame)
        if count < rows:
            continue
        joined = pd.concat(held, ignore_index=True)
        last = np.ones(len(joined), dtype=bool)
        for key in keys:
            values = joined[key].to_numpy()
            last &= values == values[-1]
        cut = len(joined) - int(last.sum())
        if cut:
            yield joined.iloc[:cut]
            joined = joined.iloc[cut:]
        held, count = [joined], 0 if cut else -len(joined)
    if held:
        yield pd.concat(held, ignore_index=True)


def group_bounds(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Offsets of the runs of equal ``keys`` in a sorted frame, its length last."""
    changed = np.zeros(max(len(frame) - 1, 0), dtype=bool)
    for key in keys:
        values = frame[key].to_numpy()
        changed |= values[1:] != values[:-1]
    return np.concatenate(([0], np.flatnonzero(changed) + 1, [len(frame)]))


def pair_blocks(blocks: Column, row_hash: Column) -> Column:
    """The (low, high) block pairs a row joins when its group is cut into ``blocks`` blocks.

    Rows fall into blocks by hash. Every two rows of a group meet in at least one pair of
    blocks, and no pair of blocks holds more than two blocks' rows, however large the group.
    """
    own = F.pmod(row_hash, blocks)
    return F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")),
    )


def merge_labels(labels: np.ndarray, members: np.ndarray) -> None:
    """Give the groups of ``members`` one label, the smallest, in ``labels``."""
    roots = np.unique(labels[members])
    if len(roots) > 1:
        labels[np.isin(labels, roots)] = roots[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Alternates two steps until nothing changes: hang each node's larger neighbours on its
    smallest one, then each node and its smaller neighbours on the smallest. The number of
    edges never grows, so hubs stay linear, and rounds grow with the logarithm of the size.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        least = materialize(pairs.groupBy("a").agg(F.min("b").alias("least")), "least")
        return pairs.join(least, "a").withColumn("least", F.least("a", "least"))

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = materialize(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges")
    before = state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = materialize(
            smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(),
            "large-star")
        small = smallest(large)
        current = materialize(
            small.select("a", F.col("least").alias("b"))
            .unionByName(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
            .filter("a <> b").distinct(), "small-star")
        after = state(current)
        if after == before:
            break
        before = after
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def release_memory() -> None:
    """Give memory that this process has freed back to the system.

    Arrow and the C library keep it for later. Python workers outlive their tasks, so it would
    count against the executor while other stages run.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU's C library has it
    if trim:
        trim(0)


def releasing(function: Callable[[Iterable], Iterator]):
    """``function`` for ``mapInPandas`` or a pandas UDF of iterators, releasing memory after each task."""
    @wraps(function)
    def run(frames: Iterable) -> Iterator:
        yield from function(frames)
        release_memory()
    return run


def map_frames(function: Callable[[pd.DataFrame], pd.DataFrame]):
    """Apply ``function`` to each non-empty pandas batch, for ``mapInPandas``."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield function(frame)
    return run
