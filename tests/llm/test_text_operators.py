"""Text operators against brute force, exact round trips and held-out accuracy, on small rows built here.

All texts, names and numbers are made up for the tests.
"""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardscope.llm import embeddings, fingerprints, language, licenses, lines, mixing, packing, personal_data, similarity
from wardscope.llm.frames import BATCH_SETTING, connected_components, likely_among, materialize
from wardscope.llm.token_files import count_tokens
from wardscope.llm.tokens import Words, WordTokenizer, tokenizer_definition

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "pu") for b in ("ra", "se", "ti", "vo", "zu", "x")]


def documents(spark, texts, sources=("a",), langs=(None,)):
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


def odd_documents(spark):
    """Null, empty, blank, symbols, one word, very long, repeated rows, null keys, clashing column names."""
    texts = [None, "", " \n\t", "!!! 12 ???", "word", prose(1, 30_000), "Ünï cödé 😀 text\nline", prose(2, 50), prose(2, 50)]
    docs = documents(spark, texts, sources=("a", None, "b"), langs=("en", None))
    docs = docs.unionByName(docs.filter("doc_id = 7"))
    for name in ("size", "rank", "score", "lines", "site", "copies", "document", "part", "row", "kept"):
        docs = docs.withColumn(name, F.lit("x"))
    return docs


def everything(spark, docs):
    return {
        "language": language.identify_languages(docs, language.fit_language_model(docs)),
        "lines": lines.drop_shared_lines(docs),
        "similar": similarity.similar_groups(docs),
        "one of each": similarity.one_of_each_group(docs),
        "mix": mixing.mix_sources(docs),
        "mixed": mixing.mixed_documents(docs),
        "pack": packing.pack_documents(docs),
        "licenses": licenses.scan_licenses(docs),
        "personal": personal_data.find_personal_data(docs),
        "fingerprints": fingerprints.compare_with_edits(docs),
    }


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    rows = docs.count()
    for name, result in everything(spark, docs).items():
        count = result.count()
        if name not in ("pack", "mixed", "one of each"):
            assert count == rows, name
    for name, result in everything(spark, docs.filter("false")).items():
        assert result.count() == 0, name


def test_similar_groups_equal_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for family in range(12):
        base = prose(family, rng.choice((3, 12, 40, 150))).split()
        for _ in range(6):
            words = list(base)
            for _ in range(rng.choice((0, 1, 2, 6))):
                words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
            texts.append(" ".join(words))
    texts += ["one", "One", "", None]
    for words, percent in ((3, 90), (5, 80)):
        sets = []
        for text in texts:
            w = (text or "").lower().split()
            sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
        label = list(range(len(texts)))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    old, new = max(label[i], label[j]), min(label[i], label[j])
                    label = [new if x == old else x for x in label]
        found = similarity.similar_groups(documents(spark, texts), words, percent).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
            i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_index_lists_are_dealt_out_once_however_large_the_tables(spark, monkeypatch):
    plans = []

    def components(edges):
        plans.append(edges._jdf.queryExecution().executedPlan().toString())
        return connected_components(edges)

    monkeypatch.setattr(similarity, "connected_components", components)
    texts = [prose(seed // 2, 40) for seed in range(12)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # No table counts as small enough to be broadcast by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = similarity.similar_groups(documents(spark, texts)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i // 2 * 2 for i in range(12)}
    assert "Join" not in plans[0] and plans[0].count("Exchange hashpartitioning") == 1


def test_rows_without_a_partner_mostly_go_before_a_join(spark):
    rows = spark.range(-20_000, 20_000).withColumnRenamed("id", "key")
    wanted = rows.filter("key % 100 = 0")
    left = likely_among(rows, wanted, "key")
    assert left.columns == ["key"]
    assert left.join(wanted, "key", "left_semi").count() == 400
    assert left.count() < 500


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_at_the_threshold_share_an_index_list(percent):
    rng = np.random.default_rng(1)
    for size in (10, 19, 27, 40, 100, 150, 400, 1000):
        common = -(-2 * size * percent // (100 + percent))
        for _ in range(200):
            tokens = rng.integers(0, 1 << 64, 2 * size - common, dtype=np.uint64)
            one, other = np.sort(tokens[:size]), np.sort(np.delete(tokens, np.s_[common:size]))
            assert np.intersect1d(similarity.block_lists(one, percent), similarity.block_lists(other, percent)).size


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{k: 100 for k in range(100, 140)}}


def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    vectors = [(centres[i % 40] + rng.standard_normal(16) * 0.05).tolist() for i in range(160)]
    vectors += [vectors[0], [0.0] * 16, None, [float("nan")] * 16, [1.0] * 3, [None] + [1.0] * 15]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    unit = np.array(vectors[:161]) / np.linalg.norm(vectors[:161], axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    found = {r["vec_id"]: r for r in embeddings.near_duplicates(rows).collect()}
    assert [found[i]["n_links"] for i in range(161)] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(161, 166))
    assert found[160]["component_id"] == 0 and not found[160]["kept"]


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(5)
    base = {width: rng.standard_normal(width) for width in (3, 5, 16)}
    vectors = [(base[width] * scale + rng.standard_normal(width) * 0.001).tolist()
               for width, count in ((3, 30), (5, 2), (16, 4)) for scale in range(1, count + 1)] + [[2.0], [3.0], [-1.0], []]
    for number, name in enumerate(("width", "links", "member", "block")):
        rows = spark.createDataFrame([(i, v, str(number)) for i, v in enumerate(vectors)], f"vec_id long, embedding array<double>, {name} string")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.near_duplicates(rows).collect()}
    expected = {i: (29, 0) for i in range(30)} | {30: (1, 30), 31: (1, 30)} | {i: (3, 32) for i in range(32, 36)}
    assert found == expected | {36: (1, 36), 37: (1, 36), 38: (0, 38), 39: (0, 39)}
    assert embeddings.near_duplicates(rows.filter("false")).count() == 0


def test_base_patterns_equal_plain_regular_expressions():
    rng = random.Random(8)
    alphabet = "a1.@ +-(5)\n0Zé2"
    for _ in range(3000):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(60)))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert list(personal_data.emails(text)) == emails, text
        addresses = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                     if all(int(p) <= 255 for p in m.group().split("."))]
        assert list(personal_data.addresses(text)) == addresses, text
        runs = [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)]
        assert [m.span() for m in personal_data.CARD.finditer(text)] == runs, text


def test_checksums_confirm_personal_data():
    text = "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; IBAN GB82 WEST 1234 5698 7654 32 OK; SSN: 123-45-6789"
    kinds = [(kind, text[start:end]) for kind, start, end, _ in personal_data.personal_spans(text)]
    assert kinds == [("card", "4111 1111 1111 1111"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789")]


def test_accounts_in_a_row_and_whole_context_words():
    # Made-up numbers with valid checksums.
    text = "GB82 WEST 1234 5698 7654 32 DE89 3704 0044 0532 0130 00"
    assert [text[start:end] for kind, start, end, _ in personal_data.personal_spans(text) if kind == "iban"] == [
        "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"]
    assert personal_data.personal_spans("taxi 123-45-6789") == []
    assert [s[0] for s in personal_data.personal_spans("taxes: no; tax 123-45-6789")] == ["ssn"]


def test_license_phrases_and_rules(spark):
    texts = ["Some CC-BY text, cc by", "GNU General Public License, version 3.", "All  rights\nreserved", "nothing", None]
    found = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in found] == [
        (6, 2, 1, 4, "cc-by"), (6, 1, 1, 1, "gpl"), (3, 1, 0, 0, "reserved"), (1, 0, None, None, ""), (0, 0, None, None, "")]
    rest = licenses.scan_licenses(documents(spark, ["the FreeBSD license", "for noncommercial use only"])).orderBy("doc_id")
    assert [r["labels"] for r in rest.collect()] == ["bsd-2-clause", "non-commercial"]
    # The versioned license covers the plain name, which only stays as a fixed phrase.
    assert found[1]["labels"] == "gpl,gpl-3"


def lines_by_hand(docs, ratio=0.05):
    """Kept texts of (doc_id, source, text) rows, counted page by page."""
    pages = {}
    for doc_id, source, text in docs:
        if text is not None:
            pages.setdefault(source, {}).setdefault(text, []).append(doc_id)
    kept = {}
    for doc_id, source, text in docs:
        lines = []
        for line in (text or "").split("\n"):
            holders = [min(ids) for other, ids in pages.get(source, {}).items()
                       if line.strip(" ") in [x.strip(" ") for x in other.split("\n")]]
            if not line.strip(" ") or len(holders) - 1 <= ratio * len(pages[source]) or min(holders) == doc_id:
                lines.append(line)
        kept[doc_id] = None if text is None else "\n".join(lines)
    return kept


def test_shared_lines_equal_counting_page_by_page(spark):
    menu = "\n".join(f"menu entry {i}" for i in range(15))
    pages = [f"{menu}\n{prose(i, 10)}" for i in range(40)] + ["copied page\n second line "] * 30 + [None, "", " \n"]
    sources = ("a", "a", None)
    docs = documents(spark, pages, sources=sources)
    kept = {r["doc_id"]: r["text"] for r in lines.drop_shared_lines(docs).collect()}
    assert kept == lines_by_hand([(i, sources[i % 3], text) for i, text in enumerate(pages)])
    # A long menu goes although it is most of the page; only each site's first page keeps it.
    assert [i for i in range(40) if "menu entry" in kept[i]] == [0, 2]
    assert kept[41] == pages[41]


def test_one_of_many_edited_copies_keeps_its_text(spark):
    # Made-up copies of one page: each has another word changed in one of its twelve lines.
    page = [prose(100 + k, 12).split() for k in range(12)]
    copies = []
    for number in range(12):
        edited = [list(line) for line in page]
        edited[number][5] = f"edit{number}"
        copies.append("\n".join(["Menu and footer", *map(" ".join, edited)]))
    pages = [f"Menu and footer\n{prose(i, 30)}" for i in range(24)] + copies
    kept = {r["doc_id"]: r["text"] for r in lines.drop_shared_lines(documents(spark, pages)).collect()}
    assert kept == lines_by_hand([(i, "a", text) for i, text in enumerate(pages)])
    assert kept[24] == copies[0].removeprefix("Menu and footer\n").replace("\n\n", "\n")
    assert all(f"edit{i}" in kept[24 + i] for i in range(12))


def test_mix_comes_near_its_targets(spark):
    docs = documents(spark, [prose(i, 20 + i % 50) for i in range(3000)], sources=("a", "b", "b", "b", "b", "c", "c", None))
    mixed = mixing.mix_sources(docs)
    again = mixing.mix_sources(docs.repartition(7))
    assert sorted(mixed.collect()) == sorted(again.collect())
    total = mixed.agg(F.sum("size")).first()[0]
    sources = docs.select("doc_id", "source").join(mixed, "doc_id").groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum("taken").alias("taken")).collect()
    assert sum(r["target"] for r in sources) == pytest.approx(total)
    assert all(r["target"] <= 3 * r["size"] * 1.000001 and abs(r["taken"] - r["target"]) < 100 for r in sources)
    assert mixed.filter("taken > 3 * size").count() == 0


def test_long_documents_have_higher_odds(spark):
    # Two sources of equal size: the first is cut to two thirds, the second takes a third of its documents twice.
    docs = documents(spark, [prose(i, 2000 if i % 4 < 2 else 100) for i in range(1600)], sources=("a", "b"))
    found = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.avg(F.when(F.col("size") == 2000, F.col("copies"))), F.avg(F.when(F.col("size") == 100, F.col("copies"))))
    # Words lie in long documents almost only, so those keep their source's rate and short ones fall below it.
    lean = (166 - (800 * 2000 + 166 * 100) / 2100) / 1000
    for source, long, short in found.collect():
        whole, chance = (0, 2 / 3) if source == "a" else (1, 1 / 3)
        assert long == pytest.approx(whole + chance, abs=0.02)
        assert short == pytest.approx(whole + chance + chance * (1 - chance) * lean, abs=0.07)


def test_mix_equals_taking_documents_in_order(spark):
    docs = documents(spark, [prose(i, 5 + i * 37 % 90) for i in range(120)], sources=("a", "b", "b", "c", None))
    drawn = docs.select("doc_id", "source", F.pmod(F.xxhash64(F.lit(17), "doc_id"), F.lit(1 << 52)).alias("draw"))
    length = lambda words: words * 1000 // (words + 500)
    sources = {}
    for row in mixing.mix_sources(docs).join(drawn, "doc_id").collect():
        sources.setdefault(row.source, []).append(row)
    assert len(sources) == 4
    for rows in sources.values():
        whole = int(rows[0].target / rows[0].source_size + 1e-9)
        left = rows[0].target - whole * rows[0].source_size
        chance = left / rows[0].source_size
        mean = sum(row["size"] * length(row["size"]) for row in rows) / rows[0].source_size

        def rank(row):
            draw = (row.draw + 0.5) / (1 << 52)
            own = chance + chance * (1 - chance) * (length(row["size"]) - mean) / 1000
            return draw / (1 - draw) * (1 - own) / own if chance > 1e-9 else 0

        waiting, taken = sorted(rows, key=rank), set()
        while left > 1e-6 and waiting and waiting[0]["size"] <= left:
            left -= waiting[0]["size"]
            taken.add(waiting.pop(0).doc_id)
        last = min(waiting, key=lambda row: abs(row["size"] - left), default=None)
        if last and abs(last["size"] - left) < left:
            taken.add(last.doc_id)
        assert {row.doc_id: row.copies for row in rows} == {row.doc_id: whole + (row.doc_id in taken) for row in rows}


def test_packed_pieces_hold_every_token_once(spark):
    texts = [prose(i, n) for i, n in enumerate((5, 900, 4000, 1, 0, 300, 300, 2500))] + [None, "Don't... stop, ok.  3.5_x"]
    tokenizer = WordTokenizer(tokenizer_definition()).tokenizer
    pieces = packing.pack_documents(documents(spark, texts)).toPandas()
    for number, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["tokens"]), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(texts[number] or "", add_special_tokens=False).ids, 1]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 2048


def test_related_documents_meet_across_partitions_and_shards(spark):
    # Made-up subjects: each has ten words of its own, and its documents are in all partitions.
    rng = random.Random(6)
    subjects = [[f"{a}{b}" for a in VOCABULARY[k::12][:2] for b in VOCABULARY[k::6][:5]] for k in range(12)]
    texts = [" ".join(rng.choice(subjects[i % 12]) for _ in range(60)) for i in range(960)]
    docs = documents(spark, texts).repartition(32, "doc_id")
    pieces = packing.pack_documents(docs, shard_tokens=20_000).toPandas()
    pieces["subject"] = pieces["doc_id"] % 12
    shares = pieces.groupby(["sequence_id", "subject"])["length"].sum().groupby("sequence_id")
    assert shares.max().sum() > 0.8 * pieces["length"].sum()


def test_related_documents_fill_a_window_before_others():
    # Two subjects in turn, 20 tokens a document: a window takes over a hundred of them.
    rng = np.random.default_rng(2)
    shorts = [rng.integers(100 * (i % 2), 100 * (i % 2) + 100, 20).astype("<u4") for i in range(240)]
    held = np.bincount(np.concatenate([np.unique(d) for d in shorts]))
    rarity = np.log1p((240 - held + 0.5) / (held + 0.5)).astype(np.float32)
    first = [number for number, _, _, sequence, _ in packing.pack_shard(shorts, rarity, 20.0) if sequence == 0]
    assert len(first) == 103 and all(number % 2 == 0 for number in first)


def test_words_are_encoded_as_the_tokenizer_does(monkeypatch):
    from wardscope.llm import tokens
    # A small cache, so that words are forgotten and met again.
    monkeypatch.setattr(tokens, "KEPT_WORDS", 200)
    monkeypatch.setattr(tokens, "CHUNK_CHARS", 3000)
    rng = random.Random(7)
    words = [f"{rng.choice(VOCABULARY)}{rng.choice(VOCABULARY)}{rng.choice(['', '', 's', '7', 'é', '.', ',', '...'])}" for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(80))) for _ in range(400)] + [None, "", "A\x1cB", words[0]]
    tokenizer = WordTokenizer(tokenizer_definition())
    for text, ids in zip(texts, tokenizer.encode_all(texts), strict=True):
        assert ids.tolist() == tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids
    assert len(tokenizer.words) < 900


def test_odd_signs_are_encoded_as_the_tokenizer_does():
    rng = random.Random(3)
    texts = ["".join(rng.choice("'stremvld.,_-1$ aéQß\x01\x7f|<>\u0301\u1112\u1161\n\xa0") for _ in range(60)) for _ in range(500)]
    tokenizer = WordTokenizer(tokenizer_definition())
    for text, ids in zip(texts, tokenizer.encode_all(texts), strict=True):
        assert ids.tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_repeated_words_are_looked_up_once_for_many_texts():
    looked_up = []

    class Noted(Words):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    tokenizer = WordTokenizer(tokenizer_definition())
    tokenizer.words = Noted()
    assert len(list(tokenizer.encode_all(["the same words"] * 50))) == 50
    assert sorted(looked_up) == ["same", "the", "words"]


def test_python_gets_few_rows_at_once_while_a_table_is_written(spark):
    def sizes(frames):
        for frame in frames:
            yield frame.head(1).assign(id=len(frame))

    before = spark.conf.get(BATCH_SETTING)
    rows = materialize(spark.range(0, 5000, 1, 1).mapInPandas(sizes, "id long"), "sizes").collect()
    assert [row.id for row in rows] == [1000] * 5
    assert spark.conf.get(BATCH_SETTING) == before


def test_token_counts_cross_blocks(spark, tmp_path):
    rng = np.random.default_rng(4)
    ids = np.where(rng.random(5000) < 0.02, 9, 7).astype("<u2")
    ids[-1] = 7
    (tmp_path / "tokens").mkdir()
    ids.tofile(tmp_path / "tokens" / "shard.bin")
    (tmp_path / "tokens" / "empty.bin").touch()
    found = count_tokens(spark, str(tmp_path / "tokens"), 9, block_bytes=64).orderBy("document").collect()
    ends = [*np.flatnonzero(ids == 9), 5000]
    starts = [0, *(e + 1 for e in ends[:-1])]
    assert [(r["document"], r["start"], r["n_tokens"]) for r in found] == [
        (i, s, e - s) for i, (s, e) in enumerate(zip(starts, ends, strict=True))]
    assert [r["ended"] for r in found] == [True] * (len(ends) - 1) + [False]


def test_fingerprints_equal_plain_comparison(spark):
    texts = [prose(k, n) for k, n in enumerate((3, 40, 200, 1, 9000, 60))] + [None, "", "Ünï 😀 x", prose(2, 200)]
    ids = [5, 3, 90, 12, 7, 40, 41, 1, 8, 77]
    docs = documents(spark, texts).withColumn("doc_id", F.element_at(F.array(*map(F.lit, ids)), F.col("doc_id").cast("int") + 1))
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs.repartition(4)).collect()}
    ordered = sorted(zip(ids, (t or "" for t in texts), strict=True))

    def like(one, other):
        a, b = (set(found.tolist()) for found in fingerprints.piece_digests([one, other]))
        return len(a & b) / len(a | b) if a | b else 1.0

    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        row = rows.pop(doc_id)
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row["near_edited"] == pytest.approx(like(text, edited)) and row["near_next"] == pytest.approx(like(text, following))
        assert row["edited_fingerprint"] == fingerprints.Sketches(list(fingerprints.piece_digests([edited])), 12).texts()[0]
        assert row["fingerprint"] == fingerprints.Sketches(list(fingerprints.piece_digests([text])), 12).texts()[0]
    assert not rows


def test_an_inserted_word_changes_the_pieces_around_it_only():
    text = prose(3, 200)
    for place in (0, 300, len(text)):
        edited = f"{text[:place]} inserted {text[place:]}"
        one, other = fingerprints.piece_digests([text, edited])
        assert fingerprints.likeness([one], [other])[0] > 0.8
        stored = [fingerprints.Sketches([pieces], 12).texts()[0] for pieces in (one, other)]
        a, b = set(one.tolist()), set(other.tolist())
        assert fingerprints.fingerprint_difference(*stored) == (a - b, b - a)
    far = fingerprints.Sketches(list(fingerprints.piece_digests([prose(4, 2000)])), 12).texts()[0]
    assert fingerprints.fingerprint_difference(stored[0], far) is None


def test_languages_of_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = language.document_languages(spark, sf_dir).join(docs.select("doc_id", "lang"), "doc_id")
    unseen = found.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert unseen > 0.95
    assert zlib.crc32(b"7") % 5 == 0 or not found.filter("doc_id = 7").first()["held_out"]
