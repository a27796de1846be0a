"""Rearrange documents so that a model learns to fill in their middle.

A text is cut at two drawn places into prefix, middle and suffix, and the middle moves
to the end.  Cuts fall between units, lines or characters, so a batch of texts needs two
answers for each cut: how many units lie before a place, and where the k-th unit ends.

Both come from the UTF-8 bytes, read eight at a time as 64-bit words.  A few arithmetic
operations mark every byte of a word that ends a unit, bitwise_count adds the marks up
by word, a search in these sums finds the word that holds the k-th mark, and one more
multiplication finds its byte.  No text is decoded, and none is walked through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsift.llm.shared import documents
from logsift.llm.words import slices

#: Marks before the prefix, the suffix and the middle.  Texts that hold one stay as they are.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = "<[PSM]>"

# The same byte eight times over: 1, the highest bit, and all other bits.
_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_REST = ~_HIGH


def newlines(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that is a line feed."""
    x = words ^ (_ONES * np.uint64(ord("\n")))
    return ~(((x & _REST) + _REST) | x | _REST)


def continued(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that continues a character."""
    return words & (~words << np.uint64(1)) & _HIGH


def character_ends(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that ends a character: the next one continues none."""
    begins = ~continued(words) & _HIGH
    return (begins >> np.uint64(8)) | (np.append(begins[1:], _HIGH) << np.uint64(56))


UNITS = {"line": newlines, "character": character_ends}


class Marked:
    """Marked bytes of a buffer, given as words with the highest bit of each set."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def rank(self, places: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each place."""
        word = places >> 3
        below = (np.uint64(1) << ((places & 7) << 3).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def select(self, numbers: np.ndarray) -> np.ndarray:
        """Where the marked bytes of these numbers lie, counted from 0."""
        word = np.searchsorted(self.before, numbers, side="right") - 1
        rest = (numbers - self.before[word]).astype(np.uint64)
        # Each byte of the product holds the marks up to and with that byte.
        upto = (self.words[word] >> np.uint64(7)) * _ONES
        return (word << 3) + np.bitwise_count(((rest * _ONES | _HIGH) - upto) & _HIGH)


def _draws(ids: list[int | None], seed: int) -> np.ndarray:
    """Four 32-bit numbers for each document, from its id alone."""
    texts = (f"{seed}:{'' if i is None else i}".encode() for i in ids)
    return np.frombuffer(b"".join(hashlib.sha256(x).digest()[:16] for x in texts), ">u4").reshape(-1, 4).astype(np.int64)


def _rearranged(ids: list[int | None], texts: pa.Array, unit: str, percent: int, suffix_first: int, seed: int) -> dict[str, pa.Array]:
    """text, form, n_units, prefix_chars and middle_chars of a batch of texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    start, end = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    # Filled up with zeros, at least one, so that the place after the last byte is in a word too.
    words = np.concatenate([data, np.zeros(8 - len(data) % 8, np.uint8)]).view("<u8")

    ends, inner = Marked(UNITS[unit](words)), Marked(continued(words))
    first, last = ends.rank(start), ends.rank(end)
    unfinished = (end > start) & (ends.rank(np.maximum(end - 1, 0)) == last)
    n = last - first + unfinished

    draws = _draws(ids, seed)
    cuts = []
    for k in np.sort(draws[:, :2] % (n + 1)[:, None], axis=1).T:
        inside = (k > 0) & (first + k <= last)
        place = np.where(k > 0, end, start)
        place[inside] = ends.select((first + k - 1)[inside]) + 1
        cuts.append(place)
    a, b = cuts
    plain = (start == end) | (draws[:, 2] % 100 >= percent) | pc.match_substring_regex(texts, _MARKS).to_numpy(zero_copy_only=False)
    swapped = draws[:, 3] % 100 < suffix_first

    raw, out = data.tobytes(), []
    for s, i, j, e, whole, swap in zip(*(x.tolist() for x in (start, a, b, end, plain, swapped)), strict=True):
        if whole:
            out.append(raw[s:e])
        else:
            parts = [PREFIX.encode() + raw[s:i], SUFFIX.encode() + raw[j:e]]
            out.append(b"".join([*(reversed(parts) if swap else parts), MIDDLE.encode(), raw[i:j]]))
    chars = [np.where(plain, 0, y - x - inner.rank(y) + inner.rank(x)) for x, y in ((start, a), (a, b))]
    return {"text": pa.array(out, pa.binary()).cast(pa.string()),
            "form": pa.array(np.where(plain, "plain", np.where(swapped, "spm", "psm")).tolist(), pa.string()),
            "n_units": pa.array(n), "prefix_chars": pa.array(chars[0], mask=plain), "middle_chars": pa.array(chars[1], mask=plain)}


def fill_in_middle(docs: DataFrame, *, keep: list[str], doc_id: str = "doc_id", text: str = "text", unit: str = "line",
                   percent: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Per document: its columns `keep` in a struct `doc`, text, form, n_units, prefix_chars, middle_chars.

    About `percent` of the documents are rearranged, `suffix_first` per cent of them
    with the suffix first (form "spm"), the others with the prefix first ("psm").  The
    rest, texts that are empty and texts that hold one of the marks keep their text
    (form "plain") and have no prefix_chars and middle_chars.  `unit` is "line" or
    "character"; a last line without a line feed counts too, and prefix, middle and
    suffix may be empty.

    What happens to a document depends on its id and the seed alone, so reruns agree
    and rows with equal ids draw alike; rows without an id share one draw.  A null
    text is taken as empty.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col(f"`{doc_id}`").alias("id"),
                       F.col(f"`{text}`").alias("text"))

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                found = _rearranged(batch.column("id").to_pylist(), batch.column("text"), unit, percent, suffix_first, seed)
                yield pa.RecordBatch.from_arrays([batch.column("doc"), *found.values()], names=["doc", *found])

    more = StructType.fromDDL("text string, form string, n_units long, prefix_chars long, middle_chars long")
    return rows.mapInArrow(arrange, StructType([rows.schema["doc"], *more]))


def restored(text: Column | str, form: Column | str) -> Column:
    """The document's own text, from its rearranged one and its form."""
    text, form = (F.col(x) if isinstance(x, str) else x for x in (text, form))

    def joined(order: tuple[int, ...]) -> Column:
        # An array of one binds the parts to a name, so that the text is split once.
        return F.transform(F.array(F.split(text, _MARKS)), lambda parts: F.concat(*[parts[i] for i in order]))[0]

    return F.when(form == "psm", joined((1, 3, 2))).when(form == "spm", joined((2, 3, 1))).otherwise(text)


def fill_in_middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged by lines, with checksums of the result and of the text rebuilt from it."""
    found = fill_in_middle(documents(spark, folder), keep=["doc_id"])
    return found.select(
        "doc.doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored("text", "form").cast("binary"), 256).alias("restored_sha256"))
