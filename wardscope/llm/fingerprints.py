"""Document fingerprints that tell which pieces two versions of a text differ in.

A fingerprint is an invertible Bloom lookup table of hashed pieces, a few words each. Subtracting
two fingerprints cancels what the texts share; peeling the rest recovers the digests of the
differing pieces, and from which text each comes. Where more differ than the tables can hold,
larger ones are tried.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscope.llm.similarity import mix, word_hashes

# One word in eight ends a piece, whatever stands around it, so an edit changes the pieces it touches only.
ENDS_PIECE = np.uint64(8)
STEP = np.uint64(0x9E3779B97F4A7C15)
CHECK = np.uint64(0xA5A5A5A5)
CELLS, GROWTH, ROWS = 12, 4, 256
# Characters of the texts whose words are hashed together.
CHUNK_CHARS = 1 << 17


def piece_digests(texts: Iterable[str]) -> Iterator[np.ndarray]:
    """For each text one 64-bit digest per piece; repeats of a piece are numbered and so differ.

    Pieces are compared by their words, A-Z lower-cased, and not by the white space between them.
    """
    def digests(words: np.ndarray) -> np.ndarray:
        if not len(words):
            return words
        starts = np.concatenate(([0], np.flatnonzero(words[:-1] % ENDS_PIECE == 0) + 1))
        places = np.arange(len(words)) - np.repeat(starts, np.diff(starts, append=len(words)))
        found = np.sort(mix(np.add.reduceat(mix(words + (places + 1).astype(np.uint64) * STEP), starts)))
        repeats = (np.arange(len(found)) - np.searchsorted(found, found)).astype(np.uint64)
        return mix(found + repeats * STEP)

    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield from map(digests, word_hashes(chunk))
            chunk, size = [], 0
    if chunk:
        yield from map(digests, word_hashes(chunk))


class Sketches:
    """Lookup tables of ``cells`` cells for several documents at once: counts, key sums, check sums."""

    def __init__(self, pieces: list[np.ndarray], cells: int):
        self.documents, self.cells = len(pieces), cells
        self.counts = np.zeros(self.documents * cells, dtype=np.int64)
        self.keys = np.zeros(self.documents * cells, dtype=np.uint64)
        self.checks = np.zeros(self.documents * cells, dtype=np.uint64)
        rows = np.repeat(np.arange(self.documents), [len(p) for p in pieces])
        self.add(np.concatenate(pieces).astype(np.uint64), rows, np.ones(len(rows), dtype=np.int64))

    @classmethod
    def stored(cls, fingerprint: str) -> Sketches:
        """The table of one document from its fingerprint."""
        table = np.frombuffer(base64.b64decode(fingerprint), dtype=np.uint64).reshape(-1, 3)
        sketch = cls([np.empty(0, dtype=np.uint64)], len(table))
        sketch.counts, sketch.keys, sketch.checks = table[:, 0].astype(np.int64), table[:, 1].copy(), table[:, 2].copy()
        return sketch

    def add(self, digests: np.ndarray, rows: np.ndarray, signs: np.ndarray) -> None:
        """Put each digest in three cells, one in each third of its row's table."""
        factors, third = signs.astype(np.uint64), self.cells // 3
        checks = mix(digests ^ CHECK)
        for k in range(3):
            cell = rows * self.cells + k * third + (
                mix(digests + np.uint64(self.cells * 8 + k)) % np.uint64(third)).astype(np.int64)
            np.add.at(self.counts, cell, signs)
            np.add.at(self.keys, cell, digests * factors)
            np.add.at(self.checks, cell, checks * factors)

    def subtract(self, other: Sketches) -> None:
        self.counts -= other.counts
        self.keys -= other.keys
        self.checks -= other.checks

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recover digests until none stands alone.

        Returns their documents, the digests, their sides (1 or -1), and per document whether all came out.
        """
        found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64))]
        while True:
            single = np.flatnonzero(np.abs(self.counts) == 1)
            signs = self.counts[single]
            digests = self.keys[single] * signs.astype(np.uint64)
            pure = mix(digests ^ CHECK) * signs.astype(np.uint64) == self.checks[single]
            rows, digests, signs = single[pure] // self.cells, digests[pure], signs[pure]
            if not len(rows):
                break
            order = np.lexsort((digests, rows))
            rows, digests, signs = rows[order], digests[order], signs[order]
            once = np.concatenate(([True], (rows[1:] != rows[:-1]) | (digests[1:] != digests[:-1])))
            found.append((rows[once], digests[once], signs[once]))
            self.add(digests[once], rows[once], -signs[once])
        left = (self.counts != 0) | (self.keys != 0) | (self.checks != 0)
        return *map(np.concatenate, zip(*found, strict=True)), ~left.reshape(self.documents, self.cells).any(axis=1)

    def texts(self) -> list[str]:
        """Each document's table as text."""
        table = np.stack((self.counts.astype(np.uint64), self.keys, self.checks), axis=1)
        return [base64.b64encode(block.tobytes()).decode() for block in table.reshape(self.documents, -1)]


def fingerprint_difference(one: str, other: str) -> tuple[set[int], set[int]] | None:
    """Digests of the pieces that only one of two fingerprinted texts has; None if too many differ."""
    sketch = Sketches.stored(one)
    sketch.subtract(Sketches.stored(other))
    _, digests, sides, complete = sketch.peel()
    return (set(digests[sides > 0].tolist()), set(digests[sides < 0].tolist())) if complete[0] else None


def differences(some: list[np.ndarray], others: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces in which pairs of documents differ: the pair's number, the digest, and its side (1 or -1).

    The first try subtracts tables as small as the fingerprints; pairs that need more get larger ones.
    """
    found, open_pairs, cells = [], np.arange(len(some)), CELLS
    while len(open_pairs):
        failed = []
        # Fewer documents at a time as tables grow, so that memory stays bounded.
        step = max(1, ROWS * 48 // cells)
        for begin in range(0, len(open_pairs), step):
            pairs = open_pairs[begin:begin + step]
            sketches = Sketches([some[k] for k in pairs], cells)
            sketches.subtract(Sketches([others[k] for k in pairs], cells))
            rows, digests, sides, complete = sketches.peel()
            own = complete[rows]
            found.append((pairs[rows[own]], digests[own], sides[own]))
            failed.append(pairs[~complete])
        open_pairs, cells = np.concatenate(failed), cells * GROWTH
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def likeness(some: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Shared pieces over all pieces of each pair of documents; 1 where both have none."""
    pairs, _, _ = differences(some, others)
    differing = np.bincount(pairs, minlength=len(some))
    shared = (np.array([len(a) + len(b) for a, b in zip(some, others, strict=True)]) - differing) / 2
    return np.where(shared + differing > 0, shared / np.maximum(shared + differing, 1), 1.0)


def with_next(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (doc_id, text) dealt into ranges of doc_id, each followed by the next range's first row.

    Adds part and follows (true for the row that only follows). The last range is followed by
    the first row of all. There are four ranges for each shuffle partition, so the list of
    their first ids is as small as the cluster's settings make it.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)], 100 * ranges)).first()[0]
    cuts = sorted(set(cuts or []))
    steps = [1 << k for k in reversed(range(max(1, len(cuts)).bit_length()))]
    limits = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array(F.lit(0).cast("long"))
    part = F.reduce(F.array(*[F.lit(s) for s in steps]), F.lit(0), lambda at, step: F.when(
        F.coalesce(F.get(limits, at + step - 1) <= F.col("doc_id"), F.lit(False)), at + step).otherwise(at))
    dealt = docs.select("doc_id", "text", part.alias("part"))
    firsts = sorted((r["part"], r["first_id"]) for r in docs.select("doc_id", part.alias("part"))
                    .groupBy("part").agg(F.min("doc_id").alias("first_id")).collect() if r["first_id"] is not None)
    before = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}
    own = F.struct(F.col("part"), F.lit(False).alias("follows"))
    if not before:
        return dealt.select("doc_id", "text", own.alias("place")).select("doc_id", "text", "place.*")
    earlier = F.create_map(*[F.lit(x) for item in before.items() for x in item])[F.col("doc_id")]
    return (
        dealt.withColumn("earlier", earlier)
        .select("doc_id", "text", F.explode(F.when(
            F.col("earlier").isNotNull(), F.array(own, F.struct(F.col("earlier").alias("part"), F.lit(True).alias("follows")))
        ).otherwise(F.array(own))).alias("place"))
        .select("doc_id", "text", "place.*")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs`` (``doc_id``, ``text``) and an edited version of it.

    The edited text has its last quarter (rounded down) replaced by as many first characters
    of the next document by ascending doc_id, or all it has; the first document follows the
    last. Returns one row per row: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (shared pieces over all pieces of the two
    texts; 1 where both have none). Null texts count as empty. Rows that share a doc_id follow
    each other by a hash of their texts.
    """
    def compare(rows: list[tuple[int, str, str]]) -> pd.DataFrame:
        texts, following = [r[1] for r in rows], [r[2] for r in rows]
        edited = [text[:len(text) - len(text) // 4] + after[:len(text) // 4]
                  for text, after in zip(texts, following, strict=True)]
        own, changed, after = (list(piece_digests(side)) for side in (texts, edited, following))
        return pd.DataFrame({
            "doc_id": [r[0] for r in rows], "n_chars": [len(t) for t in texts],
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": Sketches(own, CELLS).texts(), "edited_fingerprint": Sketches(changed, CELLS).texts(),
            "near_edited": likeness(own, changed), "near_next": likeness(own, after)})

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready, held = [], None
        for frame in frames:
            columns = (frame[c] for c in ("doc_id", "text", "part", "follows"))
            for doc_id, text, part, follows in zip(*columns, strict=True):
                if held is not None and held[2] == part:
                    ready.append((held[0], held[1], text))
                held = None if follows else (doc_id, text, part)
                if len(ready) == ROWS:
                    yield compare(ready)
                    ready = []
        if ready:
            yield compare(ready)

    rows = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    return (
        rows.repartition("part").sortWithinPartitions("part", "follows", "doc_id", F.xxhash64("text"))
        .mapInPandas(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                          "edited_fingerprint string, near_edited double, near_next double")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return compare_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
