"""Pack documents into training sequences beside lexically similar ones.

Documents are sorted by their most telling tokens, over the whole corpus, and cut into shards in
that order, so related ones meet wherever they are stored. Each shard has an inverted index with
BM25 weights, whose document frequencies and mean length are those of the corpus. A seed document
queries it for unused neighbours, which fill the seed's window in order of score.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscope.llm.frames import map_frames, materialize, releasing
from wardscope.llm.tokens import tokenizer_definition, word_tokenizer

SEQUENCE, END_OF_DOCUMENT = 2048, 1
# A shard is packed when it holds this many tokens or documents. The ranges of related documents
# are estimated from this many of them for each range, so they aim at four fifths of a shard.
SHARD_TOKENS, SHARD_DOCUMENTS, SAMPLED = 1_000_000, 4000, 50
QUERY_TERMS = 12
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def telling_terms(document: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Tokens that the document shares with others, the most telling first."""
    ids = np.sort(document)
    first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    terms, times = ids[first], np.diff(first, append=len(ids))
    telling = rarity[terms] * times / (times + SATURATION)
    order = np.argsort(-telling, kind="stable")
    return terms[order[telling[order] > 0]]


class LexicalIndex:
    """BM25 weights of each token's documents, for a shard of token arrays.

    ``rarity`` has the corpus's weight of every token id, and ``mean_length`` its documents' mean.
    """

    def __init__(self, documents: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        self.size, self.rarity = len(documents), rarity
        lengths = np.array([len(d) for d in documents])
        entries = np.concatenate(documents).astype(np.int64)
        entries *= self.size
        entries += np.repeat(np.arange(self.size, dtype=np.int32), lengths)
        entries.sort()
        first = np.flatnonzero(np.concatenate(([True], entries[1:] != entries[:-1])))
        times = np.diff(first, append=len(entries)).astype(np.float32)
        entries = entries[first]
        tokens, self.holders = (entries // self.size).astype(np.int32), (entries % self.size).astype(np.int32)
        self.starts = np.searchsorted(tokens, np.arange(tokens[-1] + 2, dtype=np.int32))
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / mean_length).astype(np.float32)
        self.weights = rarity[tokens] * times * (SATURATION + 1) / (times + norm[self.holders])

    def neighbours(self, document: np.ndarray, free: np.ndarray) -> Iterator[int]:
        """Free documents that share the seed's most telling tokens, the best first.

        When these run out, those that share its next tokens follow, down to the last one.
        """
        terms = telling_terms(document, self.rarity)
        for first in range(0, len(terms), QUERY_TERMS):
            scores = np.zeros(self.size)
            for term in terms[first:first + QUERY_TERMS]:
                posting = slice(self.starts[term], self.starts[term + 1])
                scores[self.holders[posting]] += self.weights[posting]
            scores[~free] = 0
            found = np.flatnonzero(scores)
            yield from found[np.argsort(-scores[found], kind="stable")]


def pack_shard(documents: list[np.ndarray], rarity: np.ndarray,
               mean_length: float) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of each piece; every token is in one piece.

    Each document is shorter than a window and packed with its neighbours. The one that crosses
    a window's end is cut there and its rest stays available, so only a shard's last sequence
    is padded.
    """
    lengths = np.array([len(d) for d in documents])
    index = LexicalIndex(documents, rarity, mean_length)
    taken = np.zeros(len(documents), dtype=np.int64)
    free, seed, sequence = np.ones(len(documents), dtype=bool), 0, 0

    def fill() -> Iterator[int]:
        """The seed, all its neighbours, and only then whatever is next."""
        yield seed
        yield from index.neighbours(documents[seed], free)
        while True:
            following = int(np.argmax(free))
            if not free[following]:
                return
            yield following

    while free.any():
        seed = int(np.argmax(free))
        offset = 0
        for number in fill():
            if not free[number]:
                continue
            length = int(min(SEQUENCE - offset, lengths[number] - taken[number]))
            yield int(number), int(taken[number]), length, sequence, offset
            taken[number] += length
            offset += length
            free[number] = taken[number] < lengths[number]
            if offset == SEQUENCE:
                break
        sequence += 1


def token_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    """The documents' token ids, cut at every 2048; full pieces have a sequence_id of their own."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_dir))

    def encode(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(definition.value)
        next_sequence = TaskContext.get().partitionId() << 40

        def table(pieces: list[tuple]) -> pd.DataFrame:
            frame = pd.DataFrame(pieces, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "tokens"])
            return frame.astype({"doc_id": "Int64", "sequence_id": "Int64"})

        pieces, size = [], 0
        for frame in frames:
            for doc_id, ids in zip(frame["doc_id"], tokenizer.encode_all(frame["text"]), strict=True):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for start in range(0, len(ids), SEQUENCE):
                    piece = ids[start:start + SEQUENCE]
                    full = len(piece) == SEQUENCE
                    pieces.append((None if pd.isna(doc_id) else int(doc_id), start, len(piece), len(ids),
                                   next_sequence if full else None, piece.tobytes()))
                    next_sequence += full
                size += len(ids)
                if size >= SHARD_TOKENS:
                    yield table(pieces)
                    pieces, size = [], 0
        if pieces:
            yield table(pieces)

    return materialize(docs.select("doc_id", "text").mapInPandas(
        releasing(encode), "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                           "tokens binary"), "tokens")


def document_frequencies(pieces: DataFrame) -> np.ndarray:
    """For each token id the number of rows of ``pieces`` that hold it."""
    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(0, dtype=np.int64)
        for frame in frames:
            for tokens in frame["tokens"]:
                terms = np.frombuffer(tokens, dtype="<u4")
                largest = int(terms.max())
                if largest >= len(held):
                    held = np.concatenate((held, np.zeros(largest + 1, dtype=np.int64)))
                held[terms] += 1  # once for each term, however often the row has it
        terms = np.flatnonzero(held)
        yield pd.DataFrame({"term": terms, "held": held[terms]})

    found = pieces.select("tokens").mapInPandas(count, "term long, held long").groupBy("term").agg(
        F.sum("held").alias("held")).toPandas()
    held = np.zeros(int(found["term"].max()) + 1 if len(found) else 0, dtype=np.int64)
    held[found["term"]] = found["held"]
    return held


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences of 2048 tokens.

    A document is its text's token ids and an end mark, id 1; null texts are empty. Returns one
    row per piece: doc_id, start (the document's tokens before it), length, doc_tokens,
    sequence_id, offset (its place in the sequence) and tokens (ids as little-endian unsigned
    32-bit numbers). Pieces of a sequence leave no gap; what is missing to 2048 at its end is
    padding. Repeated rows are packed each.

    Documents of a window or more first fill windows of their own. What is left of each is
    sorted by its most telling tokens, those that more documents hold first. So the documents
    of a common token lie together, ordered by their next tokens where they fill many shards.
    """
    pieces = token_pieces(docs, tokenizer_dir)
    rests = pieces.filter("sequence_id IS NULL")
    number, total = rests.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = document_frequencies(rests)
    rarity = np.log1p((number - held + 0.5) / (held + 0.5)).astype(np.float32)
    rarity[held < 2] = 0
    place = np.empty(len(held), dtype=">u4")
    place[np.argsort(-held, kind="stable")] = np.arange(len(held))
    corpus = docs.sparkSession.sparkContext.broadcast((rarity, place, total / max(number, 1)))

    def sort_key(tokens: bytes) -> bytes:
        rarity, place, _ = corpus.value
        return np.sort(place[telling_terms(np.frombuffer(tokens, dtype="<u4"), rarity)[:QUERY_TERMS]]).tobytes()

    # A partition is cut into as many shards as it takes, so their number follows the cluster.
    partitions = min(int(total * 5 // (shard_tokens * 4)) + 1,
                     4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    # Keys of a few documents, as many for each partition, say where the ranges end. So every
    # document's own key is worked out once.
    share = min(1.0, SAMPLED * partitions / max(number, 1))
    sampled = rests.filter(F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 << 20)) < share * (1 << 20)).select("tokens")
    keys = sorted(row["telling"] for row in sampled.mapInPandas(map_frames(
        lambda frame: pd.DataFrame({"telling": frame["tokens"].map(sort_key)})), "telling binary").collect())
    ends = [bytes(keys[k * len(keys) // partitions]) for k in range(1, partitions)] if keys else []

    def with_keys(frame: pd.DataFrame) -> pd.DataFrame:
        telling = frame["tokens"].map(sort_key)
        return frame.assign(telling=telling, part=telling.map(lambda key: bisect_right(ends, key)))

    def pack(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # All texts are encoded by now; their words make room for the index.
        word_tokenizer.cache_clear()
        rarity, _, mean_length = corpus.value
        # The lower half of a partition's numbers belongs to full pieces.
        next_sequence = (TaskContext.get().partitionId() << 40) + (1 << 39)

        def packed(rows: list[tuple]) -> pd.DataFrame:
            documents = [np.frombuffer(row[3], dtype="<u4") for row in rows]
            found = list(pack_shard(documents, rarity, mean_length))
            return pd.DataFrame({
                "doc_id": pd.array([rows[p[0]][0] for p in found], dtype="Int64"),
                "start": [rows[p[0]][1] + p[1] for p in found], "length": [p[2] for p in found],
                "doc_tokens": [rows[p[0]][2] for p in found], "sequence_id": [next_sequence + p[3] for p in found],
                "offset": [p[4] for p in found],
                "tokens": [documents[n][start:start + length].tobytes() for n, start, length, _, _ in found]})

        rows, size = [], 0
        for frame in frames:
            ids = [None if pd.isna(i) else int(i) for i in frame["doc_id"]]
            for row in zip(ids, frame["start"], frame["doc_tokens"], frame["tokens"], strict=True):
                rows.append(row)
                size += len(row[3]) // 4
                if size >= shard_tokens or len(rows) >= SHARD_DOCUMENTS:
                    shard = packed(rows)
                    next_sequence = int(shard["sequence_id"].max()) + 1
                    rows, size = [], 0
                    yield shard
        if rows:
            yield packed(rows)

    order = ["part", "telling", "doc_id", "start"]
    together = (
        rests.select("doc_id", "start", "doc_tokens", "tokens")
        .mapInPandas(map_frames(with_keys),
                     "doc_id long, start long, doc_tokens long, tokens binary, telling binary, part int")
        .repartition(partitions, "part").sortWithinPartitions(*order)
        .mapInPandas(releasing(pack), "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                           "tokens binary"))
    return pieces.filter("sequence_id IS NOT NULL").select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"), "tokens",
    ).unionByName(together)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents packed into sequences, with a checksum of each piece's ids."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
