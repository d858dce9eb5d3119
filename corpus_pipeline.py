"""Prepare a training corpus from the ``documents`` table in five stages.

Each stage works on all that the one before it kept. Its result is written as Parquet and read
back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardscope.llm.frames import materialize
from wardscope.llm.language import UNDETERMINED, fit_language_model, identify_languages
from wardscope.llm.lines import drop_shared_lines
from wardscope.llm.mixing import mixed_documents
from wardscope.llm.packing import pack_documents
from wardscope.llm.similarity import one_of_each_group


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language the model knows; texts that are null or have no letter go."""
    found = identify_languages(docs, fit_language_model(docs))
    return found.filter(found.lang_pred != UNDETERMINED).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats across pages."""
    return drop_shared_lines(docs).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word sequences."""
    return one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences, each document beside lexically similar ones."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_boilerplate),
    ("similar", keep_one_of_similar),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
