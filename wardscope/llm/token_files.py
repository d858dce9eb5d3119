"""Count the tokens of each document in flat token files that have no index.

Blocks of the files are searched for end-of-document ids in parallel. A running total over the
blocks' few figures then tells where a document that crosses blocks began.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardscope.llm.frames import materialize

BLOCK_BYTES = 8 << 20


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Token counts of all documents in the files of ``folder``.

    Files hold little-endian unsigned ids of ``width`` bytes; ``separator`` ends a document.
    Returns one row per document: file, document (its number in the file, from 0), start (tokens
    and separators before it), n_tokens (without the separator) and ended (false for tokens
    after a file's last separator). Documents can be empty; an empty file has none.
    """
    span = block_bytes // width * width
    files = (
        spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), "length")
        .filter(F.col("length") > 0)
    )
    blocks = files.withColumn("block", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("length") - 1) / span)))).repartition("file", "block")

    def search(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSystem

        for frame in frames:
            for file, length, block in zip(frame["file"], frame["length"], frame["block"], strict=True):
                store, path = FileSystem.from_uri(re.sub(r"^(\w+):/(?=[^/])", r"\1:///", file))
                with store.open_input_file(path) as source:
                    source.seek(block * span)
                    ids = np.frombuffer(source.read(span), dtype=f"<u{width}")
                ends = np.flatnonzero(ids == separator) + block * span // width
                ended = not (block + 1) * span >= length or ids[-1] == separator
                if not ended:
                    ends = np.append(ends, length // width)
                yield pd.DataFrame({"file": [file], "block": [block], "ends": [ends], "ended": [ended]})

    found = materialize(
        blocks.mapInPandas(search, "file string, block long, ends array<long>, ended boolean"), "separators")
    earlier = Window.partitionBy("of_file").orderBy("of_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(
        F.col("file").alias("of_file"), F.col("block").alias("of_block"), F.size("ends").alias("held"),
        F.array_max("ends").alias("last")
    ).select("of_file", "of_block", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("documents"),
             (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("begun"))
    start = F.when(F.col("place") == 0, F.col("begun")).otherwise(F.get("ends", F.col("place") - 1) + 1)
    return (
        found.join(carried, (F.col("file") == F.col("of_file")) & (F.col("block") == F.col("of_block")))
        .select("*", F.posexplode("ends").alias("place", "end"))
        .select("file", (F.col("documents") + F.col("place")).alias("document"), start.alias("start"),
                (F.col("end") - start).alias("n_tokens"),
                (F.col("ended") | (F.col("place") < F.size("ends") - 1)).alias("ended"))
    )
