"""Find license notices with ordered signature rules.

A keyword prefilter decides which documents are worth scanning, and which rules to try on
each. Every rule is a regular expression over the document's words. Where detections overlap,
one that lies inside another of the same or a higher priority is suppressed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Words are runs of ASCII letters, digits and all non-ASCII characters; A-Z is lower-cased first.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
TEXT_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that always count, wherever their words stand consecutively, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@dataclass(frozen=True)
class Rule:
    """A signature: ``pattern`` matches whole words separated by single spaces."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


# Licenses with versions: label, keyword, name pattern, versions ("" for none stated).
VERSIONED = [
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e", ("3", "1")),
    ("agpl", "agpl", "agpl(?:v)?", ("3", "1")),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[sc]e", ("3", "2 1", "2")),
    ("lgpl", "library general", "(?:gnu )?library general public licen[sc]e", ("2 1", "2")),
    ("lgpl", "lgpl", "lgpl(?:v)?", ("3", "2 1", "2")),
    ("gpl", "general", "(?:gnu )?general public licen[sc]e", ("3", "2", "1")),
    ("gpl", "gpl", "(?:gnu )?gpl(?:v)?", ("3", "2", "1")),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[sc]e", ("1 3", "1 2", "1 1")),
    ("apache", "apache", "apache(?: software)?(?: licen[sc]e)?", ("2 0", "2", "1 1", "1 0")),
    ("mpl", "mozilla", "mozilla public licen[sc]e", ("2 0", "1 1", "1 0")),
    ("mpl", "mpl", "mpl", ("2 0", "1 1", "1 0")),
    ("epl", "eclipse", "eclipse public licen[sc]e", ("2 0", "1 0")),
    ("eupl", "european", "european union public licen[sc]e", ("1 2", "1 1", "1 0")),
    ("cddl", "development", "common development and distribution licen[sc]e", ("1 1", "1 0")),
    ("cpl", "common", "common public licen[sc]e", ("1 0",)),
    ("osl", "open", "open software licen[sc]e", ("3 0", "2 1", "2 0", "1 1", "1 0")),
    ("afl", "academic", "academic free licen[sc]e", ("3 0", "2 1", "2 0", "1 2", "1 1")),
    ("artistic", "artistic", "artistic licen[sc]e", ("2 0", "1 0")),
    ("bsl", "boost", "boost software licen[sc]e", ("1 0",)),
    ("busl", "business", "business source licen[sc]e", ("1 1", "1 0")),
    ("zpl", "zope", "zope public licen[sc]e", ("2 1", "2 0", "1 1")),
    ("python", "python", "python software foundation licen[sc]e", ("2",)),
    ("php", "php", "php licen[sc]e", ("3 01", "3 0")),
    ("ofl", "sil", "sil open font licen[sc]e", ("1 1", "1 0")),
    ("lppl", "latex", "latex project public licen[sc]e", ("1 3c", "1 3", "1 2", "1 1", "1 0")),
    ("cecill", "cecill", "cecill(?: b| c)?", ("2 1", "2 0", "1 0")),
    ("odbl", "database", "open (?:data commons open )?database licen[sc]e", ("1 0",)),
    ("llama", "community", "llama(?: [0-9])* community licen[sc]e", ("3", "2")),
]

# Creative Commons terms: label, abbreviation, name; each in the versions below.
CREATIVE_COMMONS = [
    ("cc-by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nd", "by nd", "attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-sa", "by sa", "attribution share ?alike"),
    ("cc-by-nc", "by nc", "attribution non ?commercial"),
    ("cc-by", "by", "attribution"),
]
CREATIVE_COMMONS_VERSIONS = ("4 0", "3 0", "2 5", "2 0", "1 0")

# Notices without versions: label, keyword, pattern, confidence.
NOTICES = [
    ("mit", "licen", "(?:the )?mit (?:x11 )?licen[sc]ed?", 0.95),
    ("mit", "licen", "licen[sc]ed? under (?:the )?mit", 0.95),
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy", 0.95),
    ("isc", "licen", "(?:the )?isc licen[sc]e", 0.9),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose", 0.9),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[sc]e)?", 0.95),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[sc]e)?", 0.95),
    ("bsd-2-clause", "freebsd", "freebsd licen[sc]e", 0.95),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[sc]e)?", 0.95),
    ("bsd", "bsd", "bsd(?: style)? licen[sc]e", 0.85),
    ("bsd", "redistribution", "redistribution and use in source and binary forms", 0.9),
    ("bsd-3-clause", "endorse", "neither the name of .{1,80} may be used to endorse or promote", 0.9),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e", 0.9),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty", 0.7),
    ("unlicense", "unlicen", "(?:the )?unlicen[sc]e", 0.85),
    ("unlicense", "public domain", "free and unencumbered software released into the public domain", 0.95),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?", 0.95),
    ("cc0", "creative", "creative commons zero(?: 1 0)?(?: universal)?", 0.95),
    ("public-domain", "public domain", "(?:released|placed|dedicated|is) (?:in|into|to) the public domain", 0.85),
    ("public-domain", "public domain", "public domain", 0.5),
    ("wtfpl", "wtfpl", "wtfpl", 0.95),
    ("postgresql", "postgresql", "postgresql licen[sc]e", 0.95),
    ("openssl", "openssl", "openssl licen[sc]e", 0.95),
    ("openrail", "openrail", "(?:creativeml |bigscience )?openrail(?: m)?", 0.9),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", 0.95),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e", 0.95),
    ("ogl", "open government", "open government licen[sc]e(?: v?[0-9](?: 0)?)?", 0.95),
    ("spdx", "spdx", "spdx licen[sc]e identifier [^ ]+", 0.9),
    ("proprietary", "proprietary", "(?:proprietary and confidential|confidential and proprietary)", 0.9),
    ("proprietary", "permission", "(?:may not|must not|no part .{1,60} may) be (?:reproduced|copied|distributed)"
     "(?: .{1,60})? without (?:the )?(?:prior |express )*(?:written )?(?:permission|consent)", 0.85),
    ("no-derivatives", "training", "(?:may not|must not|not) be used (?:for|to) (?:ai|machine learning|model) training", 0.9),
    ("non-commercial", "commercial", "(?:for )?non commercial use only", 0.8),
    ("non-commercial", "noncommercial", "(?:for )?noncommercial use only", 0.8),
    ("reserved", "reserved", "(?:all|some) rights (?:are )?reserved", 0.8),
    ("copyright", "copyright", "copyright (?:c )?(?:[0-9]{4} )*[0-9]{4}", 0.6),
    ("license-mention", "licen", "(?:released|licen[sc]ed|distributed|available) under (?:the )?(?:terms of (?:the )?)?[^ ]+", 0.3),
]


def signature_rules() -> list[Rule]:
    """All rules, the most specific first: versioned names, then names, then general notices."""
    joint = "(?: licen[sc]e)?(?: v| version| version v)? ?"
    rules = []
    for label, keyword, name, versions in VERSIONED:
        for version in versions:
            rules.append(Rule(f"{label}-{version.replace(' ', '.')}", keyword, f"{name}{joint}{version}", 3, 0.98))
        rules.append(Rule(label, keyword, name, 2, 0.85))
    for label, short, name in CREATIVE_COMMONS:
        for version in CREATIVE_COMMONS_VERSIONS:
            number = version.replace(" ", ".")
            rules.append(Rule(f"{label}-{number}", "cc", f"cc {short} {version}", 3, 0.98))
            rules.append(Rule(f"{label}-{number}", "creative", f"creative commons {name}{joint}{version}", 3, 0.98))
        rules.append(Rule(label, "cc", f"cc {short}", 2, 0.9))
        rules.append(Rule(label, "creative", f"creative commons {name}", 2, 0.9))
    rules += [Rule(label, keyword, pattern, 1, confidence) for label, keyword, pattern, confidence in NOTICES]
    return rules


def words_in(text: Column) -> Column:
    """Words in a text whose words each have one space before them."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def scan_table(rules: list[Rule]) -> Column:
    """The rules and the fixed phrases as one array column, numbered in order."""
    phrases = [Rule(label, phrase, phrase, 0, 0.9) for phrase, label in PHRASES.items()]
    return F.array(*[
        F.struct(F.lit(number).alias("number"), F.lit(r.label).alias("label"), F.lit(f" {r.keyword}").alias("keyword"),
                 F.lit(f" (?:{r.pattern})(?= )").alias("pattern"), F.lit(r.priority).alias("priority"),
                 F.lit(r.confidence).alias("confidence"))
        for number, r in enumerate(phrases + rules)])


def standing(spans: DataFrame, priorities: list[int]) -> Column:
    """True for spans not inside another span of the same or a higher priority in their text."""
    outer_first = Window.partitionBy("row").orderBy(
        F.col("start"), F.col("end").desc(), F.col("rule.priority").desc(), "rule.number"
    ).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.lit(False)
    for priority in priorities:
        reach = F.max(F.when(F.col("rule.priority") >= priority, F.col("end"))).over(outer_first)
        inside = F.when(F.col("rule.priority") == priority, F.coalesce(reach >= F.col("end"), F.lit(False))
                        ).otherwise(inside)
    return ~inside


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """License labels of each whole text of ``docs`` (``doc_id``, ``text``).

    Returns one row per row of ``docs``: doc_id, n_words, n_base (places where one of
    ``PHRASES`` stands), first_word and last_word (the smallest and largest start of such a
    place, counting words from 0; else null), base_labels and labels (with those of the rules;
    distinct, sorted, comma-joined), score (the highest confidence of a detection, 0 if none)
    and detections (label, first word and end word of each match that was not suppressed).
    Null texts count as empty. Repeated rows each get their own result.
    """
    rules = signature_rules() if rules is None else rules
    keywords = sorted({r.keyword.split(" ")[0] for r in rules} | {p.split(" ")[0] for p in PHRASES})
    gate = " OR ".join(f"contains(lowered, '{k}')" for k in keywords)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # Only texts with a keyword are cut into words; each word then has one space before it.
    words = F.regexp_replace(F.concat(F.lit(" "), F.translate("text", upper, upper.lower()), F.lit(" ")),
                             f"{NOT_WORD}+", " ")
    scanned = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("lowered", F.lower("text"))
        .select("doc_id", F.monotonically_increasing_id().alias("row"),
                F.regexp_count("text", F.lit(TEXT_WORD)).cast("long").alias("n_words"),
                F.when(F.expr(gate), words).alias("words"))
    )
    tried = scanned.withColumn("rule", F.explode_outer(F.when(
        F.col("words").isNotNull(),
        F.filter(scan_table(rules), lambda r: F.contains(F.col("words"), r["keyword"])))))
    # The words of the gaps before the matches and of the matches themselves add up to positions.
    matches = F.regexp_extract_all("words", F.col("rule.pattern"), F.lit(0))
    found = tried.withColumn("matches", matches).select(
        "doc_id", "row", "n_words", F.col("rule").dropFields("keyword", "pattern").alias("rule"),
        F.posexplode_outer(F.when(F.size("matches") > 0, F.zip_with(
            F.slice(F.split("words", F.col("rule.pattern")), F.lit(1), F.size("matches")), "matches",
            lambda gap, match: F.struct(words_in(gap).alias("gap"), words_in(match).alias("length"))))
        ).alias("place", "span"))
    through = F.sum(F.col("span.gap") + F.col("span.length")).over(
        Window.partitionBy("row", "rule.number").orderBy("place"))
    spans = found.withColumn("end", through).withColumn("start", F.col("end") - F.col("span.length"))
    is_base = F.col("end").isNotNull() & (F.col("rule.priority") == 0)
    kept = F.col("end").isNotNull() & (F.col("stands") | is_base)
    join = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("rule.label")))), ",")
    return (
        spans.withColumn("stands", standing(spans, sorted({r.priority for r in rules})))
        .groupBy("row", "doc_id", "n_words")
        .agg(F.count_if(is_base).alias("n_base"),
             F.min(F.when(is_base, F.col("start"))).cast("long").alias("first_word"),
             F.max(F.when(is_base, F.col("start"))).cast("long").alias("last_word"),
             join(is_base).alias("base_labels"), join(kept).alias("labels"),
             F.coalesce(F.max(F.when(kept, F.col("rule.confidence"))), F.lit(0.0)).alias("score"),
             F.array_sort(F.collect_list(F.when(kept, F.struct("start", "end", "rule.label")))).alias("detections"))
        .drop("row")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
