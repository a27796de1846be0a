"""Reject documents whose characters and words aren't distributed like language.

Two histograms describe a text: its characters by class, and its common words.  Each
is compared with those of reference languages by the Jensen-Shannon distance, which is
0 for equal and 1 for disjoint distributions.  A text far from every language is no
prose: tables, capitals throughout, symbols on every word.  Short texts are not judged,
as their histograms say little.

The references are the histograms of all documents labelled with a language, so each
text is scanned once, for its own histograms, and only those are read again.  Languages
without a list of common words here get one from the corpus: the words that most of their
documents hold.  Their texts, which are scanned once more for it, are also compared with
their own language.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.shared import documents, staged, without_listed

# Frequent words that carry grammar rather than meaning, by language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit ist nicht ein",
    "en": "the of and to in a is that it for was with",
    "es": "de la que el en y los del se las por con",
    "fr": "de la le et les des en un du que est pour",
}
#: Common words of a language that isn't listed.
MOST_COMMON = 12
#: Farthest distance from the nearest language, and fewest words of a text to be judged by it.
MOST_CLASS_DISTANCE, CLASS_WORDS = 0.23, 50
MOST_WORD_DISTANCE, WORD_WORDS = 0.265, 100

_SPACE = "\\x20\\x09-\\x0D"
_BLANKS = " \t\n\x0b\f\r"
# Character classes that are counted in what remains without small letters and white space;
# all other characters of words are a class too.
_CLASSES = {"symbols": "#*$%&|<>", "digits": "\\p{N}", "endings": ".,;:!?", "capitals": "\\p{Lu}"}


def _let(value: Column, use: object) -> Column:
    """use(value) with the value computed once, however often it is used."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def _total(numbers: Column | str) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def _paired(left: str, right: str, by: int) -> Column:
    """Hashes of each element of `left` with the one of `right` that lies `by` further on."""
    return F.zip_with(left, F.slice(right, F.lit(by + 1), F.greatest(F.size(right) - by, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def _repeated_words(runs: Column) -> Column:
    """How many words lie in runs of five that occur twice or more, given the hash of each run."""
    def covered(places: Column) -> Column:
        # Each repeated run covers its words up to where the next one begins.
        return _total(F.transform(places, lambda p, i: F.least(F.lit(5), F.coalesce(F.get(places, i + 1) - p, F.lit(5))).cast("long")))

    def twice(sorted_runs: Column) -> Column:
        same = F.filter(sorted_runs, lambda r, i: F.coalesce(r["run"] == F.get(sorted_runs, i - 1)["run"], F.lit(False))
                        | F.coalesce(r["run"] == F.get(sorted_runs, i + 1)["run"], F.lit(False)))
        return _let(F.sort_array(F.transform(same, lambda r: r["at"])), covered)

    return _let(F.sort_array(F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("at")))), twice)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_SPACE}]+"), "")


def _with_own_words(docs: DataFrame, text: str) -> DataFrame:
    """The documents with the common words of their language in `_own`, null if it's listed or not named."""
    others = docs.where(~F.col("_lang").isin(list(COMMON_WORDS)))
    if others.select("_lang").isEmpty():
        return docs.withColumn("_own", F.lit(None).cast("array<string>"))
    having = (others.select("_lang", F.explode(F.array_distinct(_words(F.col(f"`{text}`")))).alias("word"))
              .groupBy("_lang", "word").agg(F.count("*").alias("n")))
    first = Window.partitionBy("_lang").orderBy(F.desc("n"), "word")
    own = (having.withColumn("place", F.row_number().over(first)).where(F.col("place") <= MOST_COMMON)
           .groupBy(F.col("_lang").alias("_of")).agg(F.sort_array(F.collect_list("word")).alias("_own")))
    return docs.join(staged(own, "common-words"), F.col("_lang") == F.col("_of"), "left").drop("_of")


def _counts(docs: DataFrame, keep: list[str], text: str, common: list[str]) -> DataFrame:
    """Per document its base figures and histograms; that of its own language's words if it has `_own`.

    Each step's columns serve several expressions of the next one, so that a text is
    split once and not for each of its figures.
    """
    parts = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).select(
        "doc", reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), _BLANKS, F.col("text")).alias("plain"),
        _words(F.col("text")).alias("words"),
        F.regexp_replace("text", f"[\\p{{Ll}}{_SPACE}]+", "").alias("marks"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "").alias("lines"))
    hashed = parts.select(
        "doc", F.length("plain").cast("long").alias("word_chars"), F.size("words").cast("long").alias("n_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("one"), F.filter("words", lambda w: w.isin(common)).alias("known"),
        F.when(F.col("doc._own").isNotNull(), F.filter("words", lambda w: F.array_contains("doc._own", w))).alias("own_known"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        *[F.length(F.regexp_replace("marks", f"[^{own}]+", "")).cast("long").alias(name) for name, own in _CLASSES.items()])
    runs = (hashed.withColumn("two", _paired("one", "one", 1)).withColumn("four", _paired("two", "two", 2))
            .withColumn("runs", F.slice(_paired("four", "one", 4), F.lit(1), F.greatest(F.size("one") - 4, F.lit(0)))))
    return runs.select(
        "doc", "n_words", "word_chars", F.col("symbols").alias("n_symbols"), "n_dup_lines",
        F.when(F.size(F.array_distinct("runs")) == F.size("runs"), 0).otherwise(_repeated_words(F.col("runs"))).cast("long").alias("n_repeat_words"),
        F.array(*_CLASSES, F.col("word_chars") - sum(F.col(c) for c in _CLASSES)).alias("classes"),
        F.array(*[F.size("known") - F.size(F.array_remove("known", w)) for w in common], F.col("n_words") - F.size("known")).alias("common"),
        F.concat(F.transform("doc._own", lambda w: (F.size("own_known") - F.size(F.array_remove("own_known", w))).cast("long")),
                 F.array(F.col("n_words") - F.size("own_known"))).alias("own"))


def _distance(own: Column, reference: Column) -> Column:
    """The Jensen-Shannon distance between a histogram and a distribution."""
    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    total = F.greatest(_total(own), F.lit(1))
    terms = F.zip_with(own, reference, lambda n, q: _let(n / total, lambda p: term(p, q) + term(q, p)))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def _references(counts: DataFrame, lang: str, column: str, size: int) -> list[list[float]]:
    """The distribution of `column` over all documents of each reference language."""
    sums = (counts.where(F.col(lang).isin(list(COMMON_WORDS))).groupBy(lang)
            .agg(*[F.sum(F.get(column, F.lit(i))).alias(str(i)) for i in range(size)]).collect())
    return [[n / total for n in row[1:]] for row in sorted(sums) if (total := sum(row[1:]))]


def _own_references(counts: DataFrame) -> DataFrame:
    """Per language that isn't listed the distributions of `classes` and `own` over all its documents."""
    sums = counts.where("own is not null").groupBy(F.col("doc._lang").alias("_of")).agg(*[
        F.array(*[F.coalesce(F.sum(F.get(column, F.lit(i))), F.lit(0)) for i in range(size)]).alias(column)
        for column, size in (("classes", len(_CLASSES) + 1), ("own", MOST_COMMON + 1))])
    return sums.select("_of", *[_let(F.greatest(_total(column), F.lit(1)), lambda n, c=column: F.transform(c, lambda x: x / n)).alias(f"{column}_of")
                                for column in ("classes", "own")])


def judge_quality(docs: DataFrame, *, keep: list[str], text: str = "text", lang: str = "lang",
                  most_class_distance: float = MOST_CLASS_DISTANCE, most_word_distance: float = MOST_WORD_DISTANCE,
                  class_words: int = CLASS_WORDS, word_words: int = WORD_WORDS) -> DataFrame:
    """Per document its columns `keep` in a struct `doc`, its figures, and whether to keep it.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words describe the text;
    base_failed says that it has fewer than 10 words or that more than a fifth of them
    lie in repeated runs of five.  class_distance and word_distance are those to the
    nearest language, of those listed and the document's own; null if the text has fewer
    than `class_words` or `word_words` words or if there is no reference.  word_distance is
    also null if the document's language isn't known, as it may be one without a reference.  kept is false if the base failed or a
    distance is over its limit.

    A null text counts as empty and is not kept.  Repeated rows are judged each.
    """
    common = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
    named = _with_own_words(docs.withColumn("_lang", F.col(f"`{lang}`")), text)
    counts = staged(_counts(named, [*keep, "_lang", "_own"], text, common), "histograms")
    found = counts.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    others = not counts.where("own is not null").isEmpty()
    if others:
        found = found.join(staged(_own_references(counts), "references"), F.col("doc._lang") == F.col("_of"), "left")
    for column, size, name, fewest, own in (("classes", len(_CLASSES) + 1, "class_distance", class_words, "classes"),
                                            ("common", len(common) + 1, "word_distance", word_words, "own")):
        each = [_distance(F.col(column), F.array(*[F.lit(float(q)) for q in reference]))
                for reference in _references(counts, "doc._lang", column, size)]
        if others:
            each.append(F.when(F.col("_of").isNotNull(), _distance(F.col(own), F.col(f"{own}_of"))))
        nearest = F.array_min(F.array(*each)) if each else F.lit(None).cast("double")
        judged = F.col("n_words") >= fewest
        found = found.withColumn(name, F.when(judged & F.col("doc._lang").isNotNull() if column == "common" else judged, nearest))
    far = (F.col("class_distance") > most_class_distance) | (F.col("word_distance") > most_word_distance)
    return found.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).drop("classes", "common", "own", "_of", "classes_of", "own_of").withColumn(
        "doc", F.struct(*[F.col("doc")[c].alias(c) for c in keep]))


def keep_good(docs: DataFrame, *, doc_id: str = "doc_id", **options: object) -> DataFrame:
    """The documents, in their own columns, that judge_quality keeps."""
    bad = judge_quality(docs, keep=[doc_id], **options).where("not kept").select(F.col("doc")[doc_id])
    return without_listed(docs, doc_id, bad)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like language, and the figures behind it."""
    found = judge_quality(documents(spark, folder), keep=["doc_id"])
    return found.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                        "class_distance", "word_distance")
