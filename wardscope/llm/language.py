"""Identify a text's language: first its family, then the language within the family.

Every decision is made by linear support vector machines, one for each pair of classes, over
hashed character sequences of the whole text. Closely related languages are thus only
compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscope.llm.frames import materialize, releasing

UNDETERMINED = "und"

# Families of common languages by ISO 639-1 code; each other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "uralic": "fi et hu",
    "indic": "hi bn pa gu mr ne ur si",
    "turkic": "tr az kk uz ky tt",
    "semitic": "ar he mt am",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

BITS = 13
# Texts whose features are held in memory together.
TEXTS_AT_ONCE = 128


def features(text: str | None) -> np.ndarray | None:
    """Share of each hashed sequence of one to three bytes in the lower-cased letters of a text.

    None if the text has no letter. Runs of anything else count as one space.
    """
    if not text:
        return None
    lowered = text.lower()
    if lowered.isascii():
        raw = np.frombuffer(lowered.encode(), dtype=np.uint8)
        letter = (raw >= 97) & (raw <= 122)
    else:
        others = {ord(c): " " for c in set(lowered) if not c.isalpha()}
        raw = np.frombuffer(lowered.translate(others).encode("utf-8", "replace"), dtype=np.uint8)
        letter = raw != 32
    if not letter.any():
        return None
    space = ~letter
    codes = np.where(space, 32, raw)[~(space & np.concatenate(([False], space[:-1])))].astype(np.uint32)
    codes = np.concatenate(([32], codes, [32])).astype(np.uint32)
    pairs = codes[:-1] * 257 + codes[1:]
    triples = pairs[:-1] * 263 + codes[2:]
    hashed = np.concatenate((codes, pairs * np.uint32(2654435761) >> np.uint32(32 - BITS),
                             triples * np.uint32(2246822519) >> np.uint32(32 - BITS)))
    counts = np.sqrt(np.bincount(hashed, minlength=1 << BITS).astype(np.float32))
    return counts / np.linalg.norm(counts)


@dataclass(frozen=True)
class Pairwise:
    """One-versus-one machines: the class with the most votes wins, ties by summed margins."""

    classes: tuple[str, ...]
    pairs: tuple[tuple[int, int], ...]
    weights: np.ndarray
    biases: np.ndarray

    def decide(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class number and confidence (0 to 1) per row."""
        if not self.pairs:
            return np.zeros(len(rows), dtype=int), np.ones(len(rows))
        margins = rows @ self.weights.T + self.biases
        votes = np.zeros((len(rows), len(self.classes)))
        for k, (first, second) in enumerate(self.pairs):
            sure = 1 / (1 + np.exp(-3 * np.clip(margins[:, k], -9, 9)))
            votes[:, first] += (sure > 0.5) + sure
            votes[:, second] += (sure <= 0.5) + 1 - sure
        return votes.argmax(axis=1), votes.max(axis=1) / (2 * (len(self.classes) - 1))


@dataclass(frozen=True)
class LanguageModel:
    families: Pairwise
    languages: dict[str, Pairwise]

    def predict(self, texts: pd.Series) -> tuple[list[str], np.ndarray]:
        """Language and score per text; ``und`` and 0 for texts without a letter."""
        labels, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for begin in range(0, len(texts), TEXTS_AT_ONCE):
            rows = {begin + i: f for i, text in enumerate(texts.iloc[begin:begin + TEXTS_AT_ONCE])
                    if (f := features(text)) is not None}
            if not rows or not self.families.classes:
                continue
            where, matrix = np.array(list(rows)), np.stack(list(rows.values()))
            family, sure = self.families.decide(matrix)
            for number, name in enumerate(self.families.classes):
                own = family == number
                if own.any():
                    language, surer = self.languages[name].decide(matrix[own])
                    scores[where[own]] = sure[own] * surer
                    for i, k in zip(where[own], language, strict=True):
                        labels[i] = self.languages[name].classes[k]
        return labels, scores


def fit_pairwise(sample: DataFrame, column: str, classes: list[str]) -> Pairwise:
    pairs, weights, biases = [], [], []
    for first, second in combinations(range(len(classes)), 2):
        rows = sample.filter(F.col(column).isin(classes[first], classes[second])).select(
            "features", (F.col(column) == classes[first]).cast("double").alias("label"))
        machine = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(rows)
        pairs.append((first, second))
        weights.append(machine.coefficients.toArray())
        biases.append(machine.intercept)
    return Pairwise(tuple(classes), tuple(pairs), np.array(weights, dtype=np.float32), np.array(biases))


def fit_language_model(labelled: DataFrame, per_language: int = 600) -> LanguageModel:
    """Learn from ``labelled`` (``text``, ``lang``), from about ``per_language`` texts of each language.

    The sample is drawn by a hash of the text. Rows with a null text or language, or without a
    letter, teach nothing. Without any rows the model answers ``und``.
    """
    known = labelled.filter("text IS NOT NULL AND lang IS NOT NULL")
    counts = known.groupBy("lang").agg(F.least(F.lit(1.0), per_language / F.count("*")).alias("share"))

    def extract(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for begin in range(0, len(frame), TEXTS_AT_ONCE):
                part = frame.iloc[begin:begin + TEXTS_AT_ONCE]
                rows = [(lang, where := np.flatnonzero(f), f[where]) for lang, text in
                        zip(part["lang"], part["text"], strict=True) if (f := features(text)) is not None]
                yield pd.DataFrame(rows, columns=["lang", "places", "shares"])

    # Texts use few of the sequences, and the sample is small, so its vectors are built row by row.
    vector = F.udf(lambda places, shares: SparseVector(1 << BITS, places, shares), VectorUDT())

    sample = materialize(
        known.join(F.broadcast(counts), "lang")
        .filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
        .select("text", "lang").mapInPandas(extract, "lang string, places array<int>, shares array<double>"),
        "language-sample")
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    family_of = {lang: FAMILY_OF.get(lang, lang) for lang in languages}
    families = sorted(set(family_of.values()))
    named = F.create_map(*[F.lit(x) for item in family_of.items() for x in item]) if languages else None
    rows = sample.select(
        "lang", vector("places", "shares").alias("features"),
        *([named[F.col("lang")].alias("family")] if languages else [])).cache()
    model = LanguageModel(
        fit_pairwise(rows, "family", families),
        {family: fit_pairwise(rows, "lang", [x for x in languages if family_of[x] == family]) for family in families})
    rows.unpersist()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score added, from each whole ``text`` alone.

    ``lang_pred`` is a learned language, or ``und`` with score 0 where the text is null or has
    no letter. Columns of ``docs`` with these two names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    @releasing
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            labels, scores = model.value.predict(texts)
            yield pd.DataFrame({"lang_pred": labels, "score": scores})

    kept = [docs[c] for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predict("text").alias("language_found")).select(
        *[c for c in docs.columns if c not in ("lang_pred", "score")], "language_found.*")


def held_out() -> Column:
    """True for the fifth of the documents kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(docs.filter(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
