"""Drop lines that many pages of one site share, such as menus, footers and notices.

A line's frequency is relative to its site: the pages that contain it divided by the site's
pages. A line above the limit stays on the first page that has it only, so where the repeated
lines are the content, as in edited copies of a page, one copy keeps its whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscope.llm.frames import materialize


def shared_lines(docs: DataFrame, ratio: float) -> DataFrame:
    """(site, drop): for each site the lines that more than ``ratio`` of its pages hold.

    ``drop`` maps a line's hash to the smallest doc_id with it. Exact copies of a text are one
    page, and the first page with a line does not count, so that a site of one page keeps its
    lines. A page has few lines on average, and each listed line is on a ``ratio`` of the pages,
    so a site's list holds at most the mean number of lines of a page divided by ``ratio``.
    """
    line_hashes = F.array_distinct(F.filter(F.transform(F.split("text", "\n"), lambda line: F.when(
        F.trim(line) != "", F.xxhash64(F.trim(line)))), lambda line: line.isNotNull()))
    texts = docs.filter("text IS NOT NULL").select(
        "doc_id", F.col("source").alias("site"), F.xxhash64("text").alias("content"), line_hashes.alias("lines"))
    pages = materialize(texts.groupBy("site", "content").agg(
        F.min("doc_id").alias("first_id"), F.any_value("lines").alias("lines")), "site-pages")
    # A null line stands for the page itself, whose count is the site's number of pages.
    marked = F.concat(F.col("lines"), F.array(F.lit(None).cast("long")))
    counts = materialize(
        pages.select("site", "first_id", F.explode(marked).alias("line")).groupBy("site", "line")
        .agg(F.count("*").alias("pages"), F.min("first_id").alias("first_id")).filter("pages > 1 OR line IS NULL"),
        "line-counts")
    sites = counts.filter("line IS NULL").select(F.col("site").alias("of_site"), F.col("pages").alias("all_pages"))
    return materialize(
        counts.filter("line IS NOT NULL").join(sites, F.col("site").eqNullSafe(F.col("of_site")))
        .filter(F.col("pages") - 1 > ratio * F.col("all_pages"))
        .groupBy("site").agg(F.map_from_entries(F.collect_list(F.struct("line", "first_id"))).alias("drop")),
        "shared-lines")


def drop_shared_lines(docs: DataFrame, ratio: float = 0.05) -> DataFrame:
    """``docs`` without the lines that more than ``ratio`` of their source's pages contain.

    Such a line stays in the document with the smallest doc_id that holds it, and goes from all
    others. Columns stay as they are, and three follow: lines (non-blank lines before), dropped_lines
    and n_chars_kept. Lines are compared without surrounding spaces; blank lines stay. Null
    texts stay null with 0 lines. Null sources form one site. ``n_chars`` keeps its old value.
    Only hashes of lines are shuffled. The sites' lists are joined, and Spark broadcasts them when
    they are small.
    """
    shared = shared_lines(docs, ratio)
    lines = F.split(F.col("document.text"), "\n")
    solid = lambda line: F.trim(line) != ""
    elsewhere = lambda line: F.try_element_at("drop", F.xxhash64(F.trim(line))) != F.col("document.doc_id")
    kept = F.filter(lines, lambda line: ~(solid(line) & F.coalesce(elsewhere(line), F.lit(False))))
    return (
        docs.select(F.col("source").alias("in_site"), F.struct("*").alias("document"))
        .join(shared, F.col("in_site").eqNullSafe(F.col("site")), "left")
        .withColumn("kept", kept)
        .select("document", F.array_join("kept", "\n").alias("kept_text"),
                F.coalesce(F.size(F.filter(lines, solid)), F.lit(0)).alias("lines"),
                F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("dropped_lines"))
        .select(*[(F.col("kept_text") if c == "text" else F.col("document")[c]).alias(c) for c in docs.columns],
                "lines", "dropped_lines", F.length("kept_text").alias("n_chars_kept"))
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines its source repeats across pages."""
    return drop_shared_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
