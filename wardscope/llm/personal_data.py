"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscope.llm.frames import map_frames

# Kinds in the order in which spans that start together are listed.
ALWAYS_KEPT = ("email", "ip", "card", "phone")
KINDS = (*ALWAYS_KEPT, "iban", "ssn")

# Score of a confirmed span without context, and words that raise it when they stand close before it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.4}
CONTEXT = {
    "email": ("mail", "email", "contact", "write", "reach"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "debit", "pay", "payment"),
    "phone": ("phone", "telephone", "call", "tel", "mobile", "fax", "contact"),
    "iban": ("iban", "account", "bank", "transfer"),
    "ssn": ("ssn", "social", "security", "tax"),
}
CONTEXT_WORDS = {kind: re.compile(rf"(?<!\w)(?:{'|'.join(words)})s?(?!\w)") for kind, words in CONTEXT.items()}
CONTEXT_CHARS, CONTEXT_GAIN, LEAST_SCORE = 40, 0.3, 0.6

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
# A match cannot begin inside a run of digits whose start failed, hence the look-behinds.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

Spans = Iterator[tuple[int, int]]


def emails(text: str) -> Spans:
    """Leftmost non-overlapping addresses, found from each @ so that long texts take linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def addresses(text: str) -> Spans:
    for m in ADDRESS.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            yield m.span()


def cards(text: str) -> Spans:
    for m in CARD.finditer(text):
        if m.end() - m.start() <= 37 and 12 <= len(digits := digits_of(m.group())) <= 19 and passes_luhn(digits):
            yield m.span()


def phones(text: str) -> Spans:
    return (m.span() for m in PHONE.finditer(text) if 9 <= len(digits_of(m.group())) <= 15)


def ibans(text: str) -> Spans:
    """Account numbers; what follows a number is left out by trying shorter ends, and searched next."""
    place = 0
    while m := IBAN.search(text, place):
        account, place = m.group(), m.start() + 4
        while len(account.replace(" ", "")) >= 15:
            if passes_mod97(account.replace(" ", "")):
                place = m.start() + len(account)
                yield m.start(), place
                break
            account = account.rpartition(" ")[0]


def ssns(text: str) -> Spans:
    return (m.span() for m in SSN.finditer(text))


FINDERS: dict[str, Callable[[str], Spans]] = {
    "email": emails, "ip": addresses, "card": cards, "phone": phones, "iban": ibans, "ssn": ssns}


def personal_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by start, then kind; code points, end exclusive."""
    if not text:
        return []
    kinds = ("email",) * ("@" in text) + KINDS[1:] * bool(DIGIT.search(text))
    found = []
    for kind in kinds:
        for start, end in FINDERS[kind](text):
            before = text[max(0, start - CONTEXT_CHARS):start].lower()
            score = min(1.0, SCORES[kind] + CONTEXT_GAIN * bool(CONTEXT_WORDS[kind].search(before)))
            if kind in ALWAYS_KEPT or score >= LEAST_SCORE:
                found.append((start, KINDS.index(kind), kind, end, score))
    return [(kind, start, end, score) for start, _, kind, end, score in sorted(found)]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) per row of ``docs`` (``doc_id``, ``text``).

    ``spans`` lists kind, start, end and score over the whole text. Null and empty texts have
    none. E-mail addresses, IP addresses, card numbers and phone numbers are always listed;
    bank accounts and social security numbers only from a score of 0.6.
    """
    def scan(frame: pd.DataFrame) -> pd.DataFrame:
        spans = [[{"kind": k, "start": s, "end": e, "score": v} for k, s, e, v in personal_spans(text)]
                 for text in frame["text"]]
        return pd.DataFrame({"doc_id": frame["doc_id"], "spans": spans})

    return docs.select("doc_id", "text").mapInPandas(
        map_frames(scan), "doc_id long, spans array<struct<kind string, start long, end long, score double>>")


def personal_data_report(found: DataFrame) -> DataFrame:
    """Counts per kind, all spans as text, and a digest of the always-listed ones."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*ALWAYS_KEPT))
    return found.select(
        "doc_id", *[count(kind) for kind in ALWAYS_KEPT], F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), *[count(kind) for kind in KINDS[len(ALWAYS_KEPT):]],
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("top_score"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet")))
