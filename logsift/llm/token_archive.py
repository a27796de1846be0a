"""Token ids in compressed files that give any single document cheaply.

An archive is a folder of Parquet tables that Spark writes and reads, so it can
lie in any store the cluster uses, and a task that fails leaves nothing behind:

    blocks      documents in the order of their ids, packed into blocks.  `data`
                holds one zstandard frame per document; `index` says for each
                document where its frame begins in `data`, how long it is, how many
                ids it has and how many ids of the same part come before it.  `first_id`
                and `last_id` let a reader skip all blocks but the one it needs.
    parts       per part of the order, the ids in all parts before it
    dictionary  the zstandard dictionary that every frame shares, and its SHA-256,
                which each block names too

Ids are little-endian, 2 bytes each if the vocabulary allows, else 4.  Frames are
compressed one by one, so reading a short document costs a few hundred bytes; the
shared dictionary, trained on the id arrays of a sample of documents, makes up for
what such short frames lose.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import zlib
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsift.llm.shared import documents
from logsift.llm.words import WHITE_SPACE, find_words, slices
from logsift.plans.workspace import new_folder

#: About how many documents' ids train the dictionary, the longest text among them, and the dictionary's size.
SAMPLE_DOCUMENTS = 2000
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 64 << 10
#: A block is closed once it holds so many bytes.
BLOCK_BYTES = 4 << 20
#: Blocks are written as Parquet pages of their own, so that one can be read without its neighbours.
_PAGES = {"parquet.page.row.count.limit": 1, "parquet.page.size.row.check.min": 1, "parquet.block.size.row.check.min": 1}
#: Words whose ids a task remembers, and new words that the tokenizer gets at once.
REMEMBERED_WORDS = 2_000_000
WORDS_AT_ONCE = 64

_INDEX = "array<struct<doc_id: long, offset: long, length: long, n_tokens: long, start: long>>"
_BLOCKS = f"part int, block int, first_id long, last_id long, dictionary string, width int, index {_INDEX}, data binary"


def _ids_per_word(words: list[str], offsets: list[tuple[int, int]]) -> np.ndarray:
    """How many ids each word has, given where the ids' characters lie in the words joined by spaces."""
    ends = np.cumsum([len(word) + 1 for word in words])
    begins = np.array([begin for begin, _ in offsets], np.int64)
    return np.bincount(np.searchsorted(ends, begins, side="right"), minlength=len(words))


class WordEncoder:
    """Encodes texts with a tokenizer that splits at white space and drops it.

    Such a tokenizer gives a word the same ids wherever it stands, so each different
    word is encoded once and its ids are copied to all its places.  It takes the
    text of the tokenizer's file, and builds the tokenizer where it meets a new word.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "tokenizer"}

    def forget(self) -> None:
        self.keys, self.starts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.counts, self.ids = np.empty(0, np.int64), np.empty(0, np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are parallel already
        runs = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        # One text for a run of words costs about half of what a text for each word does.
        encoded = self.tokenizer.encode_batch([" ".join(run) for run in runs], add_special_tokens=False)
        counts = np.concatenate([_ids_per_word(run, x.offsets) for run, x in zip(runs, encoded, strict=True)])
        starts = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, *[np.array(x.ids, np.uint32) for x in encoded]])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null and empty texts have none."""
        words = find_words(texts, WHITE_SPACE, lower=False)
        keys, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED_WORDS:
            self.forget()
        new = ~np.isin(keys, self.keys, assume_unique=True, kind="sort")
        if new.any():
            self._learn(keys[new], words.texts(at[new]))
        place = np.searchsorted(self.keys, keys)[inverse]
        counts, starts = self.counts[place], self.starts[place]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        return np.split(ids, np.concatenate([[0], ends])[words.first[1:-1]])


def _with_end(encoder: WordEncoder, texts: pa.Array, end_id: int) -> list[np.ndarray]:
    end = np.array([end_id], np.uint32)
    return [np.concatenate([ids, end]) for ids in encoder.encode(texts)]


def _train(docs: DataFrame, encoder: WordEncoder, end_id: int, sample: int) -> tuple[bytes, int]:
    """A dictionary for the id arrays, and the bytes of an id; the encoder learns the words met.

    The dictionary is empty if there is too little to train one.  One task does
    this, as the sample doesn't grow with the documents.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        samples = [ids.astype(f"<u{width}").tobytes() for whole in batches for part in slices(whole, "text")
                   for ids in _with_end(encoder, part.column("text"), end_id)]
        try:
            shared = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:
            shared = b""
        words = pickle.dumps((encoder.keys, encoder.starts, encoder.counts, encoder.ids))
        yield pa.RecordBatch.from_pylist([{"shared": shared, "words": words, "width": width}])

    some = docs.sample(min(1.0, sample / max(docs.count(), 1)), seed=1).where(F.length("text").between(1, SAMPLE_CHARS)).select("text")
    # With one more text, an empty one, there is a task even if no document is chosen.
    one = docs.sparkSession.range(1).select(F.lit("").alias("text"))
    found = some.union(one).repartition(1).mapInArrow(train, "shared binary, words binary, width long").first()
    encoder.keys, encoder.starts, encoder.counts, encoder.ids = pickle.loads(found["words"])
    return bytes(found["shared"]), found["width"]


def write_archive(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int, doc_id: str = "doc_id",
                  text: str = "text", sample: int = SAMPLE_DOCUMENTS, block_bytes: int = BLOCK_BYTES) -> None:
    """Encode every text, append `end_id` to each and write the archive into the new folder `path`.

    Documents follow each other by ascending id, repeated ids next to each other in
    any order.  A null or empty text has the end id only; rows without an id come
    first.  The dictionary is trained on about `sample` documents, without those of
    more than SAMPLE_CHARS characters.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    encoder = WordEncoder(Path(tokenizer_file).read_text("utf-8"))
    shared, width = _train(docs, encoder, end_id, sample)
    name = hashlib.sha256(shared).hexdigest()
    spark.createDataFrame([(name, bytearray(shared))], "hash string, data binary").write.parquet(f"{path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None,
                                          write_content_size=True, write_dict_id=False)
        schema = pa.schema([
            ("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("dictionary", pa.string()), ("width", pa.int32()),
            ("index", pa.list_(pa.struct([(c, pa.int64()) for c in ("doc_id", "offset", "length", "n_tokens", "start")]))),
            ("data", pa.binary())])
        part, block, start, size = 0, 0, 0, 0
        index: list[dict] = []
        data: list[bytes] = []

        def close() -> pa.RecordBatch:
            known = [x["doc_id"] for x in index if x["doc_id"] is not None] or [None]
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "first_id": known[0], "last_id": known[-1], "dictionary": name,
                "width": width, "index": index, "data": b"".join(data)}], schema)

        for whole in batches:
            for batch in slices(whole, "text"):
                part = batch.column("part")[0].as_py()
                for own, ids in zip(batch.column("doc_id").to_pylist(), _with_end(encoder, batch.column("text"), end_id), strict=True):
                    frame = frames.compress(ids.astype(f"<u{width}").tobytes())
                    index.append({"doc_id": own, "offset": size, "length": len(frame), "n_tokens": len(ids), "start": start})
                    data.append(frame)
                    start, size = start + len(ids), size + len(frame)
                    if size >= block_bytes:
                        yield close()
                        block, size, index, data = block + 1, 0, [], []
        if index:
            yield close()

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
     .select(F.spark_partition_id().alias("part"), "doc_id", "text")
     .mapInArrow(pack, _BLOCKS).write.options(**_PAGES).parquet(f"{path}/blocks"))

    # One row per part, thus as many as the write had tasks.
    sizes = (spark.read.parquet(f"{path}/blocks").select("part", F.inline("index"))
             .groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
     .coalesce(1).write.parquet(f"{path}/parts"))


def read_archive(spark: SparkSession, path: str, *, ids: bool = True) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and, if asked for, the ids."""
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    name, shared = dictionary["hash"], bytes(dictionary["data"])
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * ids

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
        for batch in batches:
            for i in range(len(batch)):
                if batch.column("dictionary")[i].as_py() != name:
                    raise ValueError(f"a block of {path} names another dictionary")
                kind = np.dtype(f"<u{batch.column('width')[i].as_py()}")
                data, before = batch.column("data")[i].as_buffer(), batch.column("before")[i].as_py()
                rows = {c: [] for c in ("doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * ids)}
                for x in batch.column("index")[i].as_py():
                    own = np.frombuffer(frames.decompress(data[x["offset"]:x["offset"] + x["length"]]), kind)
                    rows["doc_id"].append(x["doc_id"])
                    rows["start"].append(before + x["start"])
                    rows["n_tokens"].append(len(own))
                    rows["ids_crc32"].append(zlib.crc32(own.astype("<u4").tobytes()))
                    if ids:
                        rows["ids"].append(own.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, pa.list_(pa.int64()) if c == "ids" else pa.int64()) for c, v in rows.items()], list(rows))

    blocks, parts = spark.read.parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/parts")
    return blocks.join(F.broadcast(parts), "part").mapInArrow(unpack, schema)


def frames_of(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """The compressed frames of a document and the bytes of an id: width, frame.  Other blocks are skipped."""
    blocks = spark.read.parquet(f"{path}/blocks").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    return (blocks.select("width", "data", F.inline("index")).where(F.col("doc_id") == doc_id)
            .select("width", F.expr("substring(data, int(offset) + 1, int(length))").alias("frame")))


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int]:
    """The ids of one document, with its end id, from its block alone; [] if there is none."""
    found = frames_of(spark, path, doc_id).first()
    if found is None:
        return []
    shared = bytes(spark.read.parquet(f"{path}/dictionary").first()["data"])
    frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
    return np.frombuffer(frames.decompress(bytes(found["frame"])), f"<u{found['width']}").tolist()


def archive_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the documents to a new archive in the work folder and say what it holds of each."""
    spark = docs.sparkSession
    path = new_folder(spark, "token-archive")
    write_archive(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=end_id)
    return read_archive(spark, path, ids=False)


def token_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the archive, how many there are, and their checksum."""
    return archive_documents(documents(spark, folder))
