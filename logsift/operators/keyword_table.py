"""Match records with keywords kept as table rows, however many there are.

Each task searches its records for all keywords at once with an Aho-Corasick
automaton, so neither the query plan nor the time per record grows with the list.
A long table is sent to the tasks in blocks of bounded size; records pass through
one block after another and collect their labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most keywords that are collected, and held by a task, at a time.
BLOCK_KEYWORDS = 200_000


def label_records(records: DataFrame, terms: DataFrame, block: int = BLOCK_KEYWORDS) -> DataFrame:
    """One row per valid-client record and label of the keywords it contains: client_id, label.

    ``records`` has client_id and record_lc; ``terms`` has keyword and label, the
    empty keyword and nulls aside.  A record gets a label once, however many of the
    label's keywords it contains.
    """
    terms = terms.select("keyword", "label").where("keyword != '' and label is not null").distinct()
    n = -(-terms.count() // block)
    found = records.select("client_id", "record_lc", F.array().cast("array<string>").alias("labels"))
    for i in range(n):
        part = terms.where(F.pmod(F.xxhash64("keyword"), F.lit(n)) == i)
        pairs = [tuple(r) for r in part.collect()]

        def search(batches: Iterator[pa.RecordBatch], pairs=pairs) -> Iterator[pa.RecordBatch]:
            import ahocorasick

            labels: dict[str, set[str]] = {}
            for keyword, label in pairs:
                labels.setdefault(keyword, set()).add(label)
            words = ahocorasick.Automaton()
            for keyword, own in labels.items():
                words.add_word(keyword, own)
            words.make_automaton()
            for batch in batches:
                texts, before = batch.column("record_lc").to_pylist(), batch.column("labels").to_pylist()
                hits = [sorted(set(old).union(*(own for _, own in words.iter(text)))) for text, old in zip(texts, before, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("client_id"), batch.column("record_lc"), pa.array(hits, pa.list_(pa.string()))],
                                                 names=["client_id", "record_lc", "labels"])

        if pairs:
            found = found.mapInArrow(search, "client_id string, record_lc string, labels array<string>")
    return found.select("client_id", F.explode("labels").alias("label"))
