"""Find and remove passages of test sets in training documents.

Test items are cut into runs of words.  Their hashes go to every executor; each task
slides the same window over its documents, and where a hash matches it compares
the words themselves, so a hit is never a hash collision.  Documents are read
once and nothing is shuffled.

A large test set is broadcast in blocks of bounded size.  Documents pass through
one block after another and carry along what they have hit so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsift.llm.shared import documents
from logsift.llm.words import NOT_ALPHANUMERIC, Words, find_words, slices, windows
from logsift.sources.tables import read_table

WINDOW = 10
#: Bytes of test items that one broadcast block holds at most, but for a longer single item.
BLOCK_BYTES = 16 << 20

_FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"
_ARROW = {"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()),
          "spans": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))}


class TestWindows:
    """The windows of a block of test items, in arrays that take about eight times the items' text.

    by_size: for each length, the different windows in the order of their hashes, the
    first word of each, where its items begin in the list that follows, and that list.
    """

    __test__ = False

    def __init__(self, items: list[tuple[object, str | None]], window: int):
        words = find_words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC)
        self.names = [None if item is None else str(item) for item, _ in items]
        lengths = np.diff(words.first)
        sizes, owner = np.minimum(lengths, window), np.repeat(np.arange(len(items), dtype=np.int32), lengths)
        self.by_size, self.seen = {}, {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            keys = windows(words.hashes, size)
            at = np.flatnonzero((owner[:len(keys)] == owner[size - 1:]) & (sizes[owner[:len(keys)]] == size))
            at = at[np.argsort(keys[at], kind="stable")]
            keys = keys[at]
            new = np.ones(len(at), bool)
            for i in (np.flatnonzero(keys[1:] == keys[:-1]) + 1).tolist():
                new[i] = _words_at(words, at[i], size) != _words_at(words, at[i - 1], size)
            begins = np.flatnonzero(new)
            self.by_size[size] = keys[begins], at[begins], np.append(begins, len(at)), owner[at]
            self.seen[size] = np.zeros(1 << 20, bool)
            self.seen[size][keys >> np.uint64(44)] = True
        self.words = replace(words, hashes=words.hashes[:0])

    def hits(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, length and items of every window that occurs in the texts."""
        text_of = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        for size, (keys, firsts, begins, owners) in self.by_size.items():
            found = windows(words.hashes, size)
            at = np.flatnonzero(self.seen[size][found >> np.uint64(44)])
            at = at[text_of[at] == text_of[at + size - 1]]
            low, high = (np.searchsorted(keys, found[at], side) for side in ("left", "right"))
            named: dict[int, set[str]] = {}
            for i in np.flatnonzero(low < high).tolist():
                own = _words_at(words, at[i], size)
                for k in range(low[i], high[i]):
                    if own == _words_at(self.words, firsts[k], size):
                        if k not in named:
                            named[k] = {self.names[x] for x in owners[begins[k]:begins[k + 1]]} - {None}
                        yield int(at[i]), size, named[k]


def _words_at(words: Words, at: int, size: int) -> bytes:
    return b" ".join(words.text(i) for i in range(at, at + size))


def _scan(batch: pa.RecordBatch, text: str, tests: TestWindows, before: dict[str, list] | None) -> dict[str, list]:
    """What each text of a batch has hit, with what it had hit before."""
    words = find_words(batch.column(text), NOT_ALPHANUMERIC)
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    items: list[set[str]] = [set(x) for x in before["items"]] if before else [set() for _ in range(len(batch))]
    for row, spans in enumerate(before["spans"] if before else []):
        for span in spans:
            edges[words.first[row] + span["start"]] += 1
            edges[words.first[row] + span["end"]] -= 1
    for at, size, owners in tests.hits(words):
        edges[at] += 1
        edges[at + size] -= 1
        items[int(np.searchsorted(words.first, at, side="right")) - 1] |= owners
    hit = np.cumsum(edges[:-1]) > 0
    total = np.concatenate([[0], np.cumsum(hit)])[words.first]
    spans: list[list[dict[str, int]]] = [[] for _ in range(len(batch))]
    for row in np.flatnonzero(np.diff(total)).tolist():
        own = np.diff(np.concatenate([[0], hit[words.first[row]:words.first[row + 1]].astype(np.int8), [0]]))
        spans[row] = [{"start": a, "end": b} for a, b in
                      zip(np.flatnonzero(own == 1).tolist(), np.flatnonzero(own == -1).tolist(), strict=True)]
    return {"n_words": np.diff(words.first).tolist(), "n_hit": np.diff(total).tolist(),
            "items": [sorted(x) for x in items], "spans": spans}


def _blocks(items: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[list]:
    """The test items in blocks of bounded size, each collected when its turn comes."""
    rows = items.select(F.col(item_id).alias("item"), F.col(text).alias("text")).where("text is not null").distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total * 2 // block_bytes) if total > block_bytes else 1
    for i in range(n):
        part = rows if n == 1 else rows.where(F.expr(f"pmod(xxhash64(item, text), {n}) = {i}"))
        yield [tuple(r) for r in part.collect()]


def find_test_passages(docs: DataFrame, items: DataFrame, *, keep: list[str], text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: its columns `keep`, and what it shares with the test items.

    n_words: its words, runs of letters, digits and non-ASCII characters with A-Z
    folded; n_hit: words inside a window of a test item; items: ids of the items
    hit, as strings; spans: hit runs of words.  A window is `window` words of an
    item, or the whole of a shorter one.

    A null or empty text has no words and hits nothing; null or empty items are
    skipped, items without an id mark words but aren't listed.  Repeated rows are
    scanned as they come, and columns of `keep` may have any name: the result
    holds them in a struct `doc`.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col(f"`{text}`").alias("text"))
    found = rows
    for block in _blocks(items, item_id, item_text, block_bytes):
        tests = TestWindows(block, window)
        fresh = "n_hit" not in found.columns

        def scan(batches: Iterator[pa.RecordBatch], tests=tests, fresh=fresh) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in slices(whole, "text"):
                    before = None if fresh else {c: batch.column(c).to_pylist() for c in ("items", "spans")}
                    got = _scan(batch, "text", tests, before)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc"), batch.column("text"), *(pa.array(got[c], t) for c, t in _ARROW.items())],
                        names=["doc", "text", *_ARROW])

        found = found.mapInArrow(scan, StructType([*rows.schema, *StructType.fromDDL(_FOUND)]))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, *, most_hit: int = 0, text: str = "text",
                      **options: object) -> DataFrame:
    """The documents, in their own columns, without those in which more than `most_hit` words are hit."""
    found = find_test_passages(docs, items, keep=docs.columns, text=text, **options)
    return found.where(F.col("n_hit") <= most_hit).select("doc.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many words and of which items?"""
    found = find_test_passages(documents(spark, folder), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")).cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
