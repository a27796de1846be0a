"""Each corpus step against plain loops over the odd rows, and on small made-up rows."""

from __future__ import annotations

import itertools
import os

import numpy as np
import plain
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logsift.llm import (
    decontamination,
    language_id,
    line_dedup,
    mixing,
    quality,
    secrets,
    shared,
    similarity_join,
    surrogates,
    token_archive,
    url_filter,
    words,
)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def odd_docs(spark, odd_dir):
    return [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]


def agrees(found, expected, key="doc_id"):
    rows = found.collect()
    assert len(rows) == len(expected)
    width = len(next(iter(expected.values())))
    assert {r[key]: tuple(r)[1:width + 1] for r in rows} == expected


@pytest.mark.parametrize("report, expected", [
    (token_archive.token_archive_report, plain.tokens), (similarity_join.similarity_report, plain.components),
    (quality.quality_report, plain.quality), (line_dedup.shared_lines_report, plain.shared_lines),
    (secrets.secrets_report, plain.secrets)])
def test_odd_documents(spark, odd_dir, odd_docs, report, expected):
    agrees(report(spark, odd_dir), expected(odd_docs))


def test_odd_contamination(spark, odd_dir, odd_docs):
    items = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").collect()]
    agrees(decontamination.contamination_report(spark, odd_dir), plain.contamination(odd_docs, items))


def test_contamination_in_blocks(spark):
    # Made-up texts: the second item is shorter than a window.
    docs = spark.createDataFrame([(1, "a b c d e f g"), (2, "x y"), (3, "d e"), (4, None), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([("one", "B, c. D"), ("two", "X-Y"), ("none", None), ("three", "e f g h")], "item_id string, text string")
    for block in (1 << 20, 8):
        found = decontamination.find_test_passages(docs, items, keep=["doc_id"], window=3, block_bytes=block).collect()
        assert sorted((r.doc.doc_id, r.n_hit, tuple(r["items"])) for r in found) == [
            (1, 6, ("one", "three")), (2, 2, ("two",)), (3, 0, ()), (4, 0, ()), (4, 0, ())]


@pytest.mark.parametrize("piece", [7, 1 << 18])
def test_words_are_hashed_alike_in_any_piece(monkeypatch, piece):
    # Made-up texts with a word longer than a piece.
    texts = pa.array(["One two  three", None, "", f"two {'x' * 300_000} one", "é\tthree"])
    monkeypatch.setattr(words, "PIECE_BYTES", piece)
    found = words.find_words(texts, words.WHITE_SPACE)
    own = [found.text(i) for i in range(len(found.hashes))]
    assert own == [b"one", b"two", b"three", b"two", b"x" * 300_000, b"one", "é".encode(), b"three"]
    assert found.hashes[0] == found.hashes[5] and found.hashes[1] == found.hashes[3] and found.hashes[2] == found.hashes[7]
    assert len(set(found.hashes.tolist())) == 5 and found.first.tolist() == [0, 3, 3, 3, 6, 8]


def test_large_family_in_several_subtrees(spark):
    # Made-up near copies: each differs from the first in one word.
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(w if k != i else "other" for k, w in enumerate(base))) for i in range(60)]
    rows += [(100, rows[0][1]), (101, "alone in the world"), (102, None), (103, " \n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = plain.components(rows)
    agrees(similarity_join.join_similar(docs, size=3, percent=90), expected)
    agrees(similarity_join.join_similar(docs, size=3, percent=90, subtree=500), expected)


@pytest.mark.parametrize("words, percent", [(69, 90), (94, 90), (268, 90), (71, 80), (266, 80)])
def test_copy_with_a_word_more(spark, words, percent):
    # Made-up near copies, whose sizes lie on two sides of a step.
    text = " ".join(f"w{i}" for i in range(words))
    rows = [(1, text), (2, f"{text} more")]
    found = similarity_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), size=3, percent=percent)
    agrees(found, plain.components(rows, percent=percent))


def test_a_shared_run_alone_makes_no_family(spark):
    # Made-up sets of 50 runs, all different but for one that they share.
    sets = [np.random.default_rng(i).integers(1 << 63, size=50).astype(np.uint64) for i in range(60)]
    rows = [(i, 50, bytearray(similarity_join._signature(np.sort(x)))) for i, x in enumerate([*sets, sets[0]])]
    classes = spark.createDataFrame(rows, "print_a long, n_shingles long, signature binary")
    found = similarity_join._near(classes.select(F.lit(1).cast("long").alias("key"), "print_a"), classes, 90)
    assert {tuple(r) for r in found.collect() if r[0] != r[1]} == {(60, 0)}


@pytest.mark.parametrize("most", [0, 100])
@pytest.mark.parametrize("step", [quality.keep_good, similarity_join.keep_one_of_each])
def test_texts_stay_where_they_are(spark, monkeypatch, step, most):
    # Made-up rows, one of them twice: each step drops document 2, and moves texts only if it drops too many.
    text = "the old man and the sea that he had been to in the days of his youth"
    rows = spark.createDataFrame([(1, text, "en"), (2, text if step is similarity_join.keep_one_of_each else None, "en"), (1, text, "en")],
                                 "doc_id long, text string, lang string")
    monkeypatch.setattr(shared, "MOST_SENT", most)
    found = step(rows)
    assert [tuple(r) for r in found.collect()] == [(1, text, "en")] * 2
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert ("strategy=broadcast" in plan) == (most > 0)


def test_runs_of_rare_words_lead(spark):
    # Made-up texts that differ in one rare word; all runs seem to be equally frequent.
    common = " ".join(f"w{i}" for i in range(15))
    docs = spark.createDataFrame([(f"{common} {rare} {common}",) for rare in ("ibex", "okapi")], "text string")
    counts = np.full((2, similarity_join.COUNTERS), 1000)
    rare = words.find_words(pa.array(["ibex okapi"]), words.WHITE_SPACE).hashes
    counts[1, similarity_join._counters(rare)] = 1
    keys = similarity_join._leading_shingles(docs, counts, 3, 90).collect()
    assert len(keys) == len({r.key for r in keys}) == 4


def test_prose_in_a_language_without_a_word_list(spark):
    # Made-up texts: grammar words of Italian and English between words that differ.
    def prose(i, grammar):
        return ". ".join(f"{w} parola{chr(97 + i)}{chr(97 + k)} {v}" for k in range(12) for w, v in zip(grammar, grammar[3:], strict=False))

    italian, english = "di che il un non per sono con".split(), "the of and to in that was with".split()
    rows = [(i, prose(i, italian), "it") for i in range(9)] + [(10 + i, prose(i, english), "en") for i in range(9)]
    rows += [(20, rows[0][1], None), (21, " ".join(f"x{i}" for i in range(200)), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {r[0] for r in rows} - {21}


def test_languages_held_out(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language_id.language_report(spark, folder).join(labels, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_mixed_languages():
    # Made-up sentences.
    model = language_id.learn([("the cat and the dog with the house", "en"), ("der hund und die katze mit dem haus", "de"),
                               ("кот и собака", "ru")])
    texts = pa.record_batch({"text": pa.array(["the dog and the house die katze und der hund mit dem haus", "собака", "12", None])})
    lang, score, spans = language_id._label(texts, model, 2.0)
    assert lang.to_pylist()[1:] == ["ru", "und", "und"] and score.to_pylist()[2:] == [0, 0]
    assert [s["lang"] for s in spans[0].as_py()] == ["en", "de"]


def test_mixture(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    rows = mixing.mixture_report(spark, folder).collect()
    assert sorted(rows) == sorted(mixing.mixture_report(spark, folder).collect())
    assert all(r.taken <= 2 * r.size for r in rows)
    total, sizes = sum(r.taken for r in rows), sum(r.size for r in rows)
    assert abs(total / (1.5 * sizes) - 1) < 0.03
    assert mixing.mixture_targets({"a": 10, "b": 10, None: 100}, {"a": 5, "b": 2, None: 1}, 1.5, 2.0) == {"a": 20, "b": 20, None: 140}


def test_urls(spark, odd_dir):
    pages = spark.createDataFrame([
        (1, "http://A.Example.org/en/12?x"), (2, "https://example.org/es/"), (3, "http://x.net"), (4, "http://m.casino.net/a"),
        (5, None), (6, "no address"), (7, "http://shop.com/de/#a"), (7, "http://shop.com/de/#a")], "page_id long, url string")
    sites = spark.createDataFrame([("casino.net",), (None,), ("casino.net",)], "host string")
    expected = [(1, "example.org/en/1", "block"), (2, "example.org/es/", "block"), (3, None, "allow"), (4, None, "block"),
                (5, None, "allow"), (6, None, "allow"), (7, "com/de/", "block"), (7, "com/de/", "block")]
    for most in (1000, 2):
        found = url_filter.judge_urls(pages, url_filter.RULES, sites, keep=["page_id"], most_listed=most).collect()
        assert sorted((r.doc.page_id, r.rule, r.verdict) for r in found) == expected


def test_odd_pages(spark, odd_dir):
    pages = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "url").collect()]
    found = [tuple(r) for r in url_filter.url_report(spark, odd_dir).collect()]
    assert sorted(found, key=str) == sorted(plain.urls(pages, url_filter.RULES, url_filter.UNWANTED_NAMES), key=str)


def test_owners_of_secrets(spark):
    # Made-up credentials: one copied by four owners, one of a single owner, one without an owner.
    common, own, lost = (f"token = {x * 8}" for x in ("abc1", "xyz2", "pqr3"))
    rows = [(i, f"see {common}", f"r{i}", f"o{i}") for i in range(4)] + [(4, own, "r4", "o4"), (5, own, "r5", "o4"), (6, lost, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repository string, owner string")
    found = secrets.find_secrets(docs, keep=["doc_id"], repository="repository", owner="owner", most_owners=2).collect()
    spread = {r.doc.doc_id: {(s.owners, s.repositories, s.live) for s in r.secrets if s.kind == "assign"} for r in found}
    assert spread == {i: {(4, 4, False)} for i in range(4)} | {4: {(1, 2, True)}, 5: {(1, 2, True)}, 6: {(0, 0, True)}}


def test_best_labels_are_those_of_all_ways():
    # Made-up scores for a few short texts and three languages.
    rng = np.random.default_rng(4)
    lengths = [5, 0, 1, 6, 3]
    first, scores = np.concatenate([[0], np.cumsum(lengths)]), rng.normal(size=(sum(lengths), 3))
    found = language_id.best_labels(scores, first, 0.8)
    for a, b in zip(first[:-1], first[1:], strict=True):
        ways = itertools.product(range(3), repeat=int(b - a))
        best = max(ways, key=lambda w: sum(scores[a + i, k] for i, k in enumerate(w)) - 0.8 * sum(x != y for x, y in itertools.pairwise(w)))
        assert tuple(found[a:b]) == best
    many = np.zeros((3, 300))
    many[[0, 1, 2], [299, 0, 299]] = 9
    assert language_id.best_labels(many, np.array([0, 3]), 1.0).tolist() == [299, 0, 299]


def test_words_score_alike_in_any_piece():
    # Made-up sentences with accents and a long word.
    model = language_id.learn([("the cat and the dog", "en"), ("été où élève à la forêt", "fr")])
    texts = pa.array(["Où est the dog", "", "élève-été " + "a" * 99, None, "x"])
    found = words.find_words(texts, language_id._NOT_LETTERS)
    parts = list(found.pieces(8))
    assert len(parts) > 5 and [p.text(i) for p in parts for i in range(len(p.starts))] == [found.text(i) for i in range(len(found.starts))]
    assert np.allclose(np.concatenate([language_id._word_scores(p, model) for p in parts]), language_id._word_scores(found, model))


def test_copies_follow_the_running_sum(spark):
    # Made-up documents of two sources; with one stretch for each source, the sum is easily followed.
    rows = [(i, None if i % 3 else "a", 1 + i * i % 7, 0.3 if i % 3 else 1.7) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, expected double")
    found = {r.doc_id: r.copies for r in mixing.systematic_copies(docs).collect()}
    for source, expected in (("a", 1.7), (None, 0.3)):
        own = [i for _, i in sorted((size, i) for i, s, size, _ in rows if s == source)]
        unit = round(expected * mixing.UNIT)
        offsets = [offset for offset in range(0, mixing.UNIT, mixing.UNIT // 4096) if all(
            found[i] == (offset + (k + 1) * unit) // mixing.UNIT - (offset + k * unit) // mixing.UNIT for k, i in enumerate(own))]
        assert offsets


def test_surrogates(spark):
    # Made-up personal data.
    text = "Mrs Anna Smith, ann.smith@mail.com, +1 (212) 555-0101, 10.0.0.7, 4111111111111111."
    docs = spark.createDataFrame([(1, text), (2, "Mr Smith, again 10.0.0.7"), (3, None), (4, "")], "doc_id long, text string")
    found = {r.doc.doc_id: r.text for r in surrogates.replace_personal(docs, b"key", keep=["doc_id"]).collect()}
    assert found[3] is None and found[4] == ""
    assert not any(x in found[1] for x in ("Anna", "Smith", "ann.", "212", "10.0.0.7", "4111111111111111"))
    family, address = found[2].split(",")[0].removeprefix("Mr "), found[2].split()[-1]
    assert family in found[1] and address in found[1]
    card = found[1].split()[-1].rstrip(".")
    assert surrogates._check_digit(card[:-1]) == card[-1]
    codes = {surrogates._recoded(f"{i:03}", ("0123456789",), b"key", "t") for i in range(1000)}
    assert len(codes) == 1000


def test_numbers_of_other_forms():
    # Made-up numbers and addresses, and what only looks like them.
    text = "Call 212-555-0101 or (212) 555-0102. No 078-05-1120; 2001:DB8::7, 2001:db8:0:0:0:0:0:7 at 12:30:45, std::dec a::b 1-212-555-0101 10.0.0.7"
    found = [(kind, text[a:b]) for a, b, kind in surrogates.find_personal(text)]
    assert found == [("local phone", "212-555-0101"), ("local phone", "(212) 555-0102"), ("social security", "078-05-1120"),
                     ("ipv6", "2001:DB8::7"), ("ipv6", "2001:db8:0:0:0:0:0:7"), ("ip", "10.0.0.7")]
    new = [surrogates._replaced(kind, value, b"key", {}) for kind, value in found]
    assert new[3] == new[4] and len(set(new)) == 5 and not set(new) & {value for _, value in found}
    assert [kind for value in new for *_, kind in surrogates.find_personal(value)] == [kind for kind, _ in found]


def test_names_with_few_surrogates(spark):
    # Made-up names: letters of other alphabets, and all that a short format allows.
    names = ["Frau Öz", "Dr. 王伟", "Monsieur ça", *(f"Mr {c}o" for c in "BCDFGHJKLMNPQRSTVWXYZ")]
    docs = spark.createDataFrame(list(enumerate(names)), "doc_id long, text string")
    rows = surrogates.replace_personal(docs, b"key", keep=["doc_id"]).collect()
    assert sorted(rows) == sorted(surrogates.replace_personal(docs, b"key", keep=["doc_id"], most_exceptions=0).collect())
    found = [r.text.split()[1] for r in rows]
    assert len(set(found)) == len(names) and not set(found) & {n.split()[1] for n in names}
    # Made-up addresses without a letter to replace.
    docs = spark.createDataFrame([(1, "_@-.com"), (2, "_@-.org")], "doc_id long, text string")
    assert len({r.text for r in surrogates.replace_personal(docs, b"key", keep=["doc_id"]).collect()}) == 2


def test_whole_names_and_mentions():
    # Made-up people.
    for text, names in {
        "Mrs Anna Maria Smith left.": ["Anna Maria Smith"], "Mr. John Q. Smith, Mr J.R. O'Neil": ["John Q. Smith", "J.R. O'Neil"],
        "Mrs Anna Smith came. Smith left, SMITH's car": ["Anna Smith", "Smith", "SMITH"], "Smithson met Mr Smith": ["Smith"],
        "Prof. Dr. Hans von der Au und Frau Öz": ["Hans von der Au", "Öz"], "Madame Dupont était là": ["Dupont"],
        "Dr. 王伟 said: 王伟走了": ["王伟", "王伟"]}.items():
        assert [text[a:b] for a, b, _ in surrogates.find_personal(text)] == names
    new = surrogates._replaced("name", "Anna Q. Smith", b"key", {})
    assert not {"Anna", "Q.", "Smith"} & set(new.split())
    assert surrogates._replaced("name", "SMITH", b"key", {}) == new.split()[2].upper()


def test_archive_gives_single_documents(spark, scratch):
    path = f"{scratch}/archive"
    docs = spark.createDataFrame([(5, "two words"), (3, None), (9, "x" * 5000)], "doc_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_archive.write_archive(docs, path, file, end_id=2)
    rows = {r.doc_id: list(r.ids) for r in token_archive.read_archive(spark, path).collect()}
    assert rows[3] == [2] and token_archive.read_document(spark, path, 5) == rows[5] and token_archive.read_document(spark, path, 1) == []


def test_new_words_are_encoded_in_runs():
    """Made-up texts with marks, blanks and symbols at the ends of words, where joined words could run together."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_archive.WordEncoder(file.read())
    tokenizer, asked = encoder.tokenizer, []

    class Counted:
        def __getattr__(self, name):
            def call(texts, **options):
                asked.extend(texts)
                return getattr(tokenizer, name)(texts, **options)
            return call

    encoder.tokenizer = Counted()
    ends = ["", "\u0301", "\u00a0", "\u0085", "\u0130", "'s", "\U0001f600", "\u1112", "\u1161", "<|endoftext|>"]
    texts = [f"{a}word{i} {b}\t{a}{b}\n{b}{i}{a}" for i, (a, b) in enumerate(itertools.product(ends, ends))]
    found = encoder.encode(pa.array([*texts, None, ""]))
    assert [x.tolist() for x in found] == [tokenizer.encode(x, add_special_tokens=False).ids for x in texts] + [[], []]
    assert len(asked) < len(encoder.keys) / 20


def test_one_document_costs_one_block(spark, scratch):
    # Made-up texts in small blocks, several to a file.
    docs = spark.range(400).selectExpr("id as doc_id", "concat('text ', id) as text")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_archive.write_archive(docs, f"{scratch}/archive", file, end_id=2, block_bytes=100)
    blocks = spark.read.parquet(f"{scratch}/archive/blocks").count()
    found = token_archive.frames_of(spark, f"{scratch}/archive", 123)
    assert blocks > 40 and len(found.collect()) == 1
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() == 1


STEPS = {
    "quality": lambda d: quality.keep_good(d), "similar": lambda d: similarity_join.keep_one_of_each(d),
    "contaminated": lambda d: decontamination.drop_contaminated(d, d.select(F.lit(1).alias("item_id"), "text").where("text = 'none'")),
    "mixture": lambda d: mixing.mix_sources(d), "lines": lambda d: line_dedup.drop_shared_lines(d),
}


@pytest.mark.parametrize("step", STEPS)
def test_empty_tables_and_other_columns(spark, step):
    assert STEPS[step](spark.createDataFrame([], COLUMNS)).collect() == []
    rows = spark.createDataFrame([(1, None, None, None, None), (1, None, None, None, None), (2, "a few words", "en", "s", 1)], COLUMNS)
    clashing = rows.withColumns({c: F.lit(7) for c in ("size", "key", "n_words", "component_id", "copies", "doc", "row")})
    found = STEPS[step](clashing)
    assert found.count() <= 5 and set(clashing.columns) <= set(found.columns)


def test_blanks_inside_lines(spark):
    # Made-up lines: a blank before a line separator is not at the end, and a million blanks take no longer than other text.
    long = f"begin{' ' * 1_000_000}end"
    rows = [(1, "hello wide world  "), (2, "hello wide world "), (3, f" \t{long}\r\v"), (4, f"{long.upper()}\nother")]
    found = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_dropped for r in found] == [0, 0, 0, 1] and found[3].text == "other"
