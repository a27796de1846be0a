"""Tell the languages of texts, also of texts that mix them.

Every word gets a score per language: how much more likely its letter groups are in
that language than on average.  The ranges of its script first narrow the languages
down to those written in it.  The most likely labelling of a text's words, where each
change of language costs a fixed penalty (Viterbi's algorithm), gives its spans.

The letter groups are counted on a bounded sample of labelled texts.  Prediction
reads whole texts, needs no shuffle and works on many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.shared import documents
from logsift.llm.words import Words, find_words, mix, slices

#: About so many labelled texts of each language, of at most so many characters, are learned from.
TEXTS_PER_LANGUAGE = 1500
LONGEST_LEARNED = 20_000
#: What a change of language costs, in the logarithm of likelihoods.
SWITCH_PENALTY = 12.0

_GROUPS = 1 << 17
_IMPOSSIBLE = -100.0
_NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

# First code points of script ranges; words of one range are compared with languages that use it.
SCRIPTS = {"Latin": 0x0000, "Greek": 0x0370, "Cyrillic": 0x0400, "Armenian": 0x0530, "Hebrew": 0x0590, "Arabic": 0x0600,
           "Devanagari": 0x0900, "Bengali": 0x0980, "Gurmukhi": 0x0A00, "Gujarati": 0x0A80, "Tamil": 0x0B80, "Telugu": 0x0C00,
           "Thai": 0x0E00, "Georgian": 0x10A0, "Latin, extended": 0x1E00, "Greek, extended": 0x1F00, "Symbols": 0x2000,
           "Kana": 0x3040, "Han": 0x3400, "Hangul": 0xAC00, "Other": 0xD7B0}


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # per letter group and language
    allowed: np.ndarray  # per script and language


def _groups(words: Words) -> np.ndarray:
    """A number for the three bytes around each byte, word edges included, capitals folded."""
    data = np.where(_NOT_LETTERS[words.data], np.uint8(32), words.data)
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] < 0x9F)
    padded = np.concatenate([[32], data + np.uint8(32) * accented, [32]]).astype(np.uint64)
    edges = np.zeros(len(padded), bool)  # a text's neighbours aren't its own letters
    edges[words.offsets + 1] = True
    before = np.where(edges[1:-1], np.uint64(32), padded[:-2])
    after = np.where(edges[2:], np.uint64(32), padded[2:])
    return (mix((before << np.uint64(16)) | (padded[1:-1] << np.uint64(8)) | after) >> np.uint64(47)).astype(np.int64)


def _scripts(words: Words) -> np.ndarray:
    """The script of each word: that of its last character outside the Latin ranges, else Latin."""
    d = np.concatenate([words.data, np.zeros(3, np.uint8)]).astype(np.int64)
    lead = np.flatnonzero(words.data >= 0xC0)
    a, b, c, e = (d[lead + i] for i in range(4))
    point = np.where(a < 0xE0, (a & 31) << 6 | b & 63, np.where(
        a < 0xF0, (a & 15) << 12 | (b & 63) << 6 | c & 63, (a & 7) << 18 | (b & 63) << 12 | (c & 63) << 6 | e & 63))
    script = np.searchsorted(np.array(list(SCRIPTS.values())), point, side="right") - 1
    out = np.zeros(len(words.starts), np.int64)
    out[np.searchsorted(words.starts, lead[script > 0], side="right") - 1] = script[script > 0]
    return out


def learn(texts: list[tuple[str, str]]) -> LanguageModel:
    """A model from (text, language) pairs; empty if there are none."""
    languages = sorted({language for _, language in texts})
    counts = np.zeros((_GROUPS, len(languages)))
    scripts = np.zeros((len(SCRIPTS), len(languages)))
    for k, language in enumerate(languages):
        own = pa.record_batch({"text": pa.array([t for t, x in texts if x == language], pa.string())})
        for batch in slices(own, "text"):
            words = find_words(batch.column("text"), _NOT_LETTERS)
            counts[:, k] += np.bincount(_groups(words), minlength=_GROUPS)
            scripts[:, k] += np.bincount(_scripts(words), minlength=len(SCRIPTS))
    likely = np.log((counts + 0.1) / (counts + 0.1).sum(axis=0, keepdims=True)) if languages else counts
    allowed = scripts >= 0.001 * scripts.sum(axis=0, keepdims=True)
    allowed &= scripts > 0
    allowed[~allowed.any(axis=1)] = True
    return LanguageModel(languages, (likely - likely.mean(axis=1, keepdims=True) if languages else likely).astype(np.float32), allowed)


def _word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """How much each word speaks for each language, worked out for a piece of the texts at a time."""
    found = [np.zeros((0, len(model.languages)), np.float32)]
    for part in words.pieces():
        sums = np.zeros((len(part.data) + 1, len(model.languages)))
        np.cumsum(model.scores[_groups(part)], axis=0, out=sums[1:])
        scores = sums[part.ends] - sums[part.starts]
        found.append(np.where(model.allowed[_scripts(part)], scores, _IMPOSSIBLE).astype(np.float32))
    return np.concatenate(found)


def best_labels(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The most likely language of every word; first: where each text's words begin, and their end.

    All texts advance together, a word at a time, the longest first in order, so that
    those still running are always the first ones.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    own = np.arange(scores.shape[1], dtype=np.min_scalar_type(scores.shape[1]))
    came_from = np.empty(scores.shape, own.dtype)
    last = np.zeros(len(lengths), np.int64)
    best = np.zeros((len(lengths), scores.shape[1]), np.float64)
    for step, n in enumerate(running.tolist()):
        if n < len(best):
            last[n:len(best)] = best[n:].argmax(axis=1)
            best = best[:n]
        at = begins[:n] + step
        top = best.argmax(axis=1)
        switched = best[np.arange(n), top][:, None] - penalty
        stay = best >= switched
        came_from[at] = np.where(stay, own, top[:, None])
        best = np.where(stay, best, switched) + scores[at]
    last[:len(best)] = best.argmax(axis=1)
    labels = np.empty(len(scores), np.int64)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        at = begins[:n] + step
        labels[at] = last[:n]
        last[:n] = came_from[at, last[:n]]
    return labels


def _label(batch: pa.RecordBatch, model: LanguageModel, penalty: float) -> list[pa.Array]:
    """Language, score and spans of each text of a batch."""
    scores, counts, letters = [], [], []
    for part in slices(batch, "text"):
        words = find_words(part.column("text"), _NOT_LETTERS)
        scores.append(_word_scores(words, model))
        counts.append(np.diff(words.first))
        letters.append(words.ends - words.starts)
    first = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    letters, n, k = np.concatenate(letters), len(batch), len(model.languages)
    labels = best_labels(np.concatenate(scores), first, penalty)
    text_of = np.repeat(np.arange(n), np.diff(first))
    share = np.bincount(text_of * k + labels, weights=letters, minlength=n * k).reshape(n, k)
    top, total = share.argmax(axis=1), share.sum(axis=1)

    new = np.ones(len(labels), bool)
    new[1:] = (labels[1:] != labels[:-1]) | (text_of[1:] != text_of[:-1])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(labels))
    names = pa.array(model.languages, pa.string())
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - first[text_of[starts]]), pa.array(ends - first[text_of[starts]]), names.take(pa.array(labels[starts]))],
        names=["start", "end", "lang"])
    cuts = pa.array(np.searchsorted(text_of[starts], np.arange(n + 1)).astype(np.int32))
    texts = batch.column("text")
    # Words may also be runs of other characters than letters; such texts are rare.
    lettered = [bool(t) and (c is True or any(map(str.isalpha, texts[i].as_py())))
                for i, (t, c) in enumerate(zip(total.tolist(), _plain(texts), strict=True))]
    found = pa.array(lettered)
    return [pa.array([model.languages[i] if ok else "und" for i, ok in zip(top.tolist(), lettered, strict=True)], pa.string()),
            pa.array(np.where(found.to_numpy(zero_copy_only=False), share.max(axis=1) / np.maximum(total, 1), 0.0)),
            pa.ListArray.from_arrays(cuts, spans)]


def _plain(texts: pa.Array) -> list[bool | None]:
    import pyarrow.compute as pc

    return pc.match_substring_regex(texts, "[A-Za-z]").to_pylist()


def label_languages(docs: DataFrame, model: LanguageModel, *, keep: list[str], text: str = "text",
                    penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Per document: its columns `keep` in a struct `doc`, lang_pred, score and spans.

    lang_pred is the language that most letters are labelled with and score their
    share; spans are runs of words of one language, words being runs of letters.
    A null text, one without a letter, and any text if the model knows no language
    are `und` with score 0.  Repeated rows are labelled as they come.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col(f"`{text}`").alias("text"))
    schema = rows.select("doc", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                         F.expr("cast(array() as array<struct<start: long, end: long, lang: string>>)").alias("spans"))
    if not model.languages:
        return schema

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([batch.column("doc"), *_label(batch, model, penalty)],
                                                 names=["doc", "lang_pred", "score", "spans"])

    return rows.mapInArrow(label, schema.schema)


def learn_from(labelled: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id",
               per_language: int = TEXTS_PER_LANGUAGE, longest: int = LONGEST_LEARNED) -> LanguageModel:
    """A model from about `per_language` texts of each language, chosen by the hash of `key`.

    Texts of more than `longest` characters aren't learned from; rows without text
    or language are skipped.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(key).alias("hash")).where(
        F.col("lang").isNotNull() & F.length("text").between(1, longest))
    counts = {r["lang"]: r["count"] for r in labelled.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("lang")).count().collect()}
    if not counts:
        return learn([])
    parts = {language: max(1, n // per_language) for language, n in counts.items()}
    part = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])[F.col("lang")]
    return learn([tuple(r) for r in rows.where(F.pmod("hash", part) == 0).select("text", "lang").collect()])


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, folder)
    held_out = F.expr("crc32(cast(cast(doc_id as string) as binary)) % 4 = 2")
    model = learn_from(docs.where(~held_out))
    return label_languages(docs, model, keep=["doc_id"]).select("doc.doc_id", F.expr(
        "crc32(cast(cast(doc.doc_id as string) as binary)) % 4 = 2").alias("held_out"), "lang_pred", "score", "spans")
