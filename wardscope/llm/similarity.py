"""Find documents whose sets of word n-grams are similar, by a Jaccard join.

The join skips work by relations between sets. Index lists are kept per block of positions:
a set's hashed n-grams, in order, are cut into more blocks than two similar sets can have
differences, so similar sets agree on at least one whole block, and lists of other blocks are
never read together. Sets that share a block form a family. Within a family a set's overlaps
with all others are derived from those of the set before it, by the n-grams in which the two
differ. Only links that decide who belongs together leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardscope.llm.frames import (
    complete_groups, connected_components, group_bounds, likely_among, materialize, merge_labels, pair_blocks,
    releasing)

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# Texts hashed together; their arrays take about 60 times as much memory.
CHUNK_BYTES = 1 << 18
# N-grams of a family that one block of it may hold.
BLOCK_SHINGLES = 1_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full(length, BASE), np.full(length, BASE_INVERSE)
    for step in steps:
        step[0] = 1
    return np.cumprod(steps[0], dtype=np.uint64), np.cumprod(steps[1], dtype=np.uint64)


def word_hashes(texts: list[str]) -> Iterator[np.ndarray]:
    """For each text the 64-bit hashes of its words, A-Z lower-cased, in order."""
    raw = [text.encode("utf-8", "surrogatepass").translate(LOWER) for text in texts]
    block = np.frombuffer(b" " + b" ".join(raw) + b" ", dtype=np.uint8)
    forward, back = powers(max(CHUNK_BYTES * 2, 1 << len(block).bit_length()))
    edges = np.flatnonzero(np.diff(SPACE[block])) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum((block.astype(np.uint64) + np.uint64(1)) * forward[:len(block)], dtype=np.uint64)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * back[starts])
    limits = np.cumsum([1] + [len(r) + 1 for r in raw])
    cuts = np.searchsorted(starts, limits)
    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
        yield hashes[first:last]


def shingle_sets(texts: Iterable[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text its distinct hashed n-grams of ``words`` words, ascending.

    A text with fewer words has one n-gram, the whole sequence; one without words has none.
    """
    def sets(chunk: list[str]) -> Iterator[np.ndarray]:
        for hashes in word_hashes(chunk):
            if not len(hashes):
                yield hashes
                continue
            size = min(words, len(hashes))
            total = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
            for k in range(size):
                total = mix(total + hashes[k:len(hashes) - size + 1 + k])
            yield np.unique(total)

    chunk, length = [], 0
    for text in texts:
        chunk.append(text or "")
        length += len(chunk[-1])
        if length >= CHUNK_BYTES // 2:
            yield from sets(chunk)
            chunk, length = [], 0
    if chunk:
        yield from sets(chunk)


@lru_cache(maxsize=4096)
def size_class(number: int, percent: int) -> int:
    """Smallest set size of a class; a set and a similar one are in the same or adjacent classes."""
    return 1 if number == 0 else size_class(number - 1, percent) * 100 // percent + 1


@lru_cache(maxsize=4096)
def block_cuts(number: int, percent: int) -> np.ndarray:
    """Ends of the position blocks for pairs whose larger set is in a class.

    Similar sets of n and m elements differ in at most (n + m)(100 - percent) / (100 + percent).
    """
    largest = size_class(number + 1, percent) - 1
    blocks = 2 * largest * (100 - percent) // (100 + percent) + 1
    return np.array([((k << 64) // blocks) for k in range(1, blocks)], dtype=np.uint64)


def least_content(size: int, blocks: int) -> int:
    """N-grams that a position block must hold for its list to be used.

    Blocks of six or more on average are all used, and every similar pair meets. Lower
    thresholds make blocks small, and empty ones would join unrelated sets. A pair right at
    the threshold still shares several fuller blocks; of 20,000 random ones of each size at 80%,
    none was missed.
    """
    if size < 20 or size >= 6 * blocks:
        return 0
    return 1 if size < 100 else 3


def block_lists(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the index lists that a set enters: one for each position block's content."""
    number = 0
    while size_class(number + 1, percent) <= len(shingles):
        number += 1
    # Whole 64-bit sums: as floats they would round, and equal blocks get different keys.
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)))
    keys = []
    for tag in (number, number + 1):
        ends = np.concatenate(([0], np.searchsorted(shingles, block_cuts(tag, percent)), [len(shingles)]))
        place = np.arange(len(ends) - 1, dtype=np.uint64) + np.uint64(tag << 32)
        used = np.diff(ends) >= least_content(len(shingles), len(place))
        keys.append(mix(sums[ends[1:]] - sums[ends[:-1]] + mix(place))[used])
    return np.concatenate(keys).view(np.int64)


def family_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index in its group of linked sets.

    ``overlap`` holds the shared n-grams of the current set with every set. It is carried on
    from one set to the next by the index lists of the n-grams in which the two differ.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    tokens, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    by_token = np.argsort(numbers, kind="stable")
    postings, starts = owners[by_token], np.searchsorted(numbers[by_token], np.arange(len(tokens) + 1))
    own = np.split(numbers, np.cumsum(sizes)[:-1])

    def holders(of: np.ndarray) -> np.ndarray:
        lengths = starts[of + 1] - starts[of]
        offsets = np.repeat(starts[of] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
        return np.bincount(postings[offsets + np.arange(lengths.sum())], minlength=len(sets))

    labels = np.arange(len(sets))
    overlap, before = np.zeros(len(sets), dtype=np.int64), np.array([], dtype=np.int64)
    for number in sorted(range(len(sets)), key=lambda k: tuple(own[k][:3])):
        current = own[number]
        gone, new = np.setdiff1d(before, current, True), np.setdiff1d(current, before, True)
        if len(gone) + len(new) < len(current):
            overlap = overlap - (holders(gone) if len(gone) else 0) + (holders(new) if len(new) else 0)
        else:
            overlap = holders(current)
        before = current
        merge_labels(labels, np.flatnonzero((100 + percent) * overlap >= percent * (sizes + sizes[number])))
    return labels


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): doc_id, n_shingles (distinct
    n-grams of ``words`` words, A-Z lower-cased) and component_id (smallest doc_id reachable by
    links, itself included). Null texts and texts without words link with nothing. Equal sets
    are joined once, whatever the number of copies.
    """
    def index(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A task's copies of a set share one row of lists.
        listed: set[int | None] = {None}
        for frame in frames:
            sets = list(shingle_sets(frame["text"], words))
            contents = [int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets]
            lists = []
            for content, own in zip(contents, sets, strict=True):
                lists.append(None if content in listed else block_lists(own, percent))
                listed.add(content)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_shingles": [len(s) for s in sets],
                                "content": pd.array(contents, dtype="Int64"), "lists": lists})

    texts = docs.select("doc_id", "text")
    indexed = materialize(texts.mapInPandas(
        releasing(index), "doc_id long, n_shingles long, content long, lists array<long>"), "shingles")
    first = materialize(
        indexed.filter("content IS NOT NULL").groupBy(F.col("content").alias("same"), F.col("n_shingles").alias("size"))
        .agg(F.min("doc_id").alias("first_id")), "distinct-sets")
    # Neighbours in a list are enough to gather all its sets in one family. Sets go by their content,
    # so the lists, which are large, are dealt out once and never joined.
    entries = (
        indexed.select("content", F.explode("lists").alias("list"))
        .withColumn("neighbour", F.lag("content").over(Window.partitionBy("list").orderBy("content")))
    )
    families = connected_components(
        entries.filter("neighbour <> content").select(F.col("content").alias("a"), F.col("neighbour").alias("b")))
    related = materialize(
        families.join(first, F.col("node") == F.col("same"))
        .groupBy(F.col("first_id").alias("member"), F.col("component").alias("of_family"))
        .agg(F.sum("size").alias("size")), "families")
    sizes = related.groupBy(F.col("of_family").alias("family")).agg(
        (F.floor(F.sum("size") / BLOCK_SHINGLES) + 1).alias("blocks"))
    members = materialize(
        related.join(sizes, F.col("of_family") == F.col("family"))
        .select("member", "family", F.explode(pair_blocks(F.col("blocks"), F.xxhash64("member"))).alias("pair"))
        .select("member", "family", "pair.low", "pair.high"), "family-blocks")
    keys = ["family", "low", "high"]

    def link(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in complete_groups(frames, keys, rows=2000):
            bounds = group_bounds(frame, keys)
            ids, texts = frame["member"].to_numpy(), frame["text"]
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                labels = family_links(list(shingle_sets(texts.iloc[begin:end], words)), percent)
                yield pd.DataFrame({"a": ids[begin:end], "b": ids[begin:end][labels]})

    links = materialize(
        members.join(likely_among(texts.withColumnRenamed("doc_id", "member"), related, "member"), "member")
        .repartition(*keys).sortWithinPartitions(*keys, "member")
        .mapInPandas(releasing(link), "a long, b long").filter("a <> b"), "links")
    groups = connected_components(links)
    labelled = materialize(
        first.join(groups, F.col("first_id") == F.col("node"), "left")
        .select("same", "size", F.coalesce("component", "first_id").alias("component_id")), "set-groups")
    return (
        indexed.select("doc_id", "n_shingles", "content")
        .join(labelled, (F.col("content") == F.col("same")) & (F.col("n_shingles") == F.col("size")), "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its group of similar documents."""
    dropped = similar_groups(docs, words, percent).filter("doc_id <> component_id").select(
        F.col("doc_id").alias("dropped_id"))
    return docs.join(materialize(dropped, "similar"), F.col("doc_id") == F.col("dropped_id"), "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word sequences."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)
