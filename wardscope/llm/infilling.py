"""Rearrange documents for fill-in-the-middle training with a piece table.

A document is a list of pieces, each naming a stretch of one of two buffers that never change:
its text and the three sentinels. Cutting splits a piece, an arrangement puts the pieces in
another order, and the inverse order restores the text. Digests are fed piece by piece, so the
rearranged text need not exist to be hashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SENTINELS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
# The order of the parts in each form; every part follows its sentinel.
ARRANGEMENTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
READING_ORDER = ("prefix", "middle", "suffix")
# Documents handed back at a time, so that long ones don't fill a worker.
ROWS = 128


class Piece(NamedTuple):
    """``length`` code points of a buffer from ``start`` on."""

    buffer: str
    start: int
    length: int


class PieceTable:
    """Text put together from pieces of named buffers."""

    def __init__(self, buffers: dict[str, str], pieces: Iterable[Piece]):
        self.buffers, self.pieces = buffers, list(pieces)

    def cut(self, position: int) -> None:
        """Split the last piece that begins at or before ``position``, which may leave an empty one."""
        begins = 0
        for number, (buffer, start, length) in enumerate(self.pieces):
            left = position - begins
            if left <= length and (left < length or number == len(self.pieces) - 1):
                self.pieces[number:number + 1] = [Piece(buffer, start, left), Piece(buffer, start + left, length - left)]
                return
            begins += length
        raise IndexError(f"position {position} lies outside the text")

    def stretches(self) -> Iterator[str]:
        for buffer, start, length in self.pieces:
            yield self.buffers[buffer][start:start + length]

    def text(self) -> str:
        return "".join(self.stretches())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for stretch in self.stretches():
            digest.update(stretch.encode())
        return digest.hexdigest()


def document_draws(doc_id: int | None) -> list[int]:
    """Four numbers that depend on the document's id alone, so that reruns agree."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]


def arrange(text: str, form: str, low: int, high: int) -> PieceTable:
    """``text`` cut at two positions, its parts in the order of ``form`` behind their sentinels."""
    table = PieceTable({"text": text, "sentinels": "".join(SENTINELS.values())}, [Piece("text", 0, len(text))])
    if form == "plain":
        return table
    table.cut(low)
    table.cut(high)
    parts = dict(zip(READING_ORDER, table.pieces, strict=True))
    marks = {part: Piece("sentinels", table.buffers["sentinels"].index(mark), len(mark))
             for part, mark in SENTINELS.items()}
    table.pieces = [piece for part in ARRANGEMENTS[form] for piece in (marks[part], parts[part])]
    return table


def restore(output: str, form: str) -> PieceTable:
    """The document's own text as pieces of ``output``, which holds each sentinel once."""
    if form == "plain":
        return PieceTable({"output": output}, [Piece("output", 0, len(output))])
    order = ARRANGEMENTS[form]
    marks = [output.index(SENTINELS[part]) for part in order]
    parts = {part: Piece("output", mark + len(SENTINELS[part]), end - mark - len(SENTINELS[part]))
             for part, mark, end in zip(order, marks, [*marks[1:], len(output)], strict=True)}
    return PieceTable({"output": output}, [parts[part] for part in READING_ORDER])


def in_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS).to_pylist()


def fill_in_middle(documents: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange the whole text of every document (``doc_id``, ``text``) for infilling.

    Two positions drawn from the document's id cut the text into prefix, middle and suffix.
    Returns one row per row: doc_id, n (code points), form, prefix_chars, middle_chars, pieces
    (the piece table), output (the rearranged text) and output_sha256. The form is ``plain`` for
    about ``plain_percent`` of the documents and for texts that are null, empty or hold a
    sentinel: those stay as they are, null as empty, and have null part lengths. Of the others
    ``suffix_first_percent`` are ``spm``, the rest ``psm``. Equal ids and texts give equal rows.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
        ("middle_chars", pa.int64()),
        ("pieces", pa.list_(pa.struct([("buffer", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))),
        ("output", pa.string()), ("output_sha256", pa.string())])

    def arranged(doc_id: int | None, text: str) -> dict:
        n, (first, second, plain, order) = len(text), document_draws(doc_id)
        low, high = sorted((first % (n + 1), second % (n + 1)))
        if not text or plain % 100 >= 100 - plain_percent or any(mark in text for mark in SENTINELS.values()):
            form = "plain"
        else:
            form = "spm" if order % 100 < suffix_first_percent else "psm"
        table = arrange(text, form, low, high)
        return {
            "doc_id": doc_id, "n": n, "form": form,
            "prefix_chars": None if form == "plain" else low, "middle_chars": None if form == "plain" else high - low,
            "pieces": [piece._asdict() for piece in table.pieces],
            "output": table.text(), "output_sha256": table.sha256()}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_parts(batches):
            yield pa.RecordBatch.from_pylist([arranged(r["doc_id"], r["text"] or "") for r in rows], schema=schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
             "pieces array<struct<buffer: string, start: long, length: long>>, output string, output_sha256 string")


def restored_digests(arranged: DataFrame) -> DataFrame:
    """The digest of each document's own text, rebuilt from ``output`` and ``form`` alone.

    Takes rows of :func:`fill_in_middle` and returns them without pieces and output, and with
    restored_sha256.
    """
    kept = arranged.drop("pieces")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                digests = [restore(output, form).sha256() for output, form in
                           zip(part.column("output").to_pylist(), part.column("form").to_pylist(), strict=True)]
                yield part.drop_columns(["output"]).append_column("restored_sha256", pa.array(digests, pa.string()))

    columns = [f"{name} {kind}" for name, kind in kept.drop("output").dtypes]
    return kept.mapInArrow(run, ", ".join([*columns, "restored_sha256 string"]))


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for infilling: its form, part lengths, and digests before and after restoring."""
    arranged = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return restored_digests(arranged).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
