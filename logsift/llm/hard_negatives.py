"""Mine hard negatives: rows of another label that score almost as high as a true match.

Training an embedding model needs, for an anchor and a row of its own label (a
positive), rows of other labels that are nearly as close.  A score is an inner product
of whole numbers, so results are exact.

Vectors are stored in blocks that hold one dimension after another.  A block is scanned
for an anchor vertically, dimensions in which the anchor is largest first.  After a few
dimensions, the smallest and largest values of the others bound what each row can still
gain, so most rows can no longer reach a place among the results, and a bitmap of
candidates shrinks until only rows with exact scores are left.

Anchors are a stated set of queries.  They meet all blocks in blocks of their own, dealt
over all tasks, first for the positives and then, with the ranges of scores that these
set, for the negatives.  Each meeting returns a few rows, which are ranked per anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.shared import staged
from logsift.sources.tables import read_table

#: Steps of a component of 1, and the largest component that takes part: sums of products then fit 64 bits.
SCALE = 256
LARGEST = 1 << 18
#: About how many vectors a block holds, and how many anchors.
BLOCK_ROWS = 4096
BLOCK_ANCHORS = 512
#: Beyond any score.
UNLIMITED = 1 << 62
#: Dimensions read before candidates are looked at again.
STEP = 8

_BLOCK = "block long, n long, ids array<long>, labels array<long>, columns binary"
_FOUND = "anchor_id long, of long, high long, vec_id long, score long"
_WINDOWS = "array<struct<of: long, low: long, high: long>>"


def usable_vectors(vectors: DataFrame, vec_id: str, label: Column, vector: str) -> DataFrame:
    """vec_id, label and vector in whole numbers, without rows that have no place in a score."""
    x = F.col(f"`{vector}`")
    return (vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), label.cast("long").alias("label"), x.alias("vector"))
            .where("vec_id is not null and label is not null")
            .where(F.forall("vector", lambda v: F.coalesce(F.abs(v) < LARGEST, F.lit(False))))
            .withColumn("vector", F.transform("vector", lambda v: F.floor(v.cast("double") * SCALE).cast("int"))))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """A row per vector; shorter ones are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max(sizes.max(initial=0), 1)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _packed(rows: pa.Table) -> pa.Table:
    """One block of vectors, dimension by dimension; rows that share an id are copies."""
    rows = rows.sort_by([("vec_id", "ascending"), ("label", "ascending")]).combine_chunks()
    ids = rows.column("vec_id").to_numpy()
    rows = rows.filter(pa.array(np.concatenate([[True], ids[1:] != ids[:-1]]))).combine_chunks()
    columns = np.ascontiguousarray(_matrix(rows.column("vector").chunk(0)).T.astype("<i4"))
    return pa.table({"block": rows.column("block").slice(0, 1), "n": pa.array([rows.num_rows], pa.int64()),
                     "ids": pa.array([rows.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                     "labels": pa.array([rows.column("label").to_pylist()], pa.list_(pa.int64())),
                     "columns": pa.array([columns.tobytes()], pa.binary())})


class VerticalBlock:
    """Vectors stored by dimension, with the least and the largest value of each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, columns
        self.least, self.most = columns.min(axis=1), columns.max(axis=1)

    def first_of(self, anchor: np.ndarray, alive: np.ndarray, windows: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each window its number, and places and scores of the first k rows inside.

        alive: the places of the candidates; windows: a row of least and largest score
        each.  Higher scores come first, then smaller ids.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.least, anchor * self.most]), axis=0)[:, order]
        # What the dimensions from each one on can still add at least, and at most.
        below, above = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in ends)
        scores = np.zeros(len(alive), anchor.dtype)
        for at in range(0, len(order), STEP):
            now = order[at:at + STEP]
            scores += anchor[now] @ self.columns[now[:, None], alive]
            left = at + len(now)
            low, high = scores + below[left], scores + above[left]
            wanted = np.zeros(len(alive), bool)
            for least, most in windows:
                fits = (high >= least) & (low <= most)
                sure = low[(low >= least) & (high <= most)]
                if len(sure) >= k:  # k rows inside score at least so much
                    fits &= high >= np.partition(sure, len(sure) - k)[len(sure) - k]
                wanted |= fits
            alive, scores = alive[wanted], scores[wanted]
            if not len(alive):
                return
        for number, (least, most) in enumerate(windows):
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            inside = inside[np.lexsort((self.ids[alive[inside]], -scores[inside]))[:k]]
            yield number, alive[inside], scores[inside]


def _meet(block: VerticalBlock, anchors: pa.StructArray, k: int, same_label: bool) -> pa.RecordBatch:
    """The first k rows of a block in every window of every anchor."""
    asked = dict(zip(anchors.type.names, anchors.flatten(), strict=True))
    vectors = _matrix(asked["vector"])[:, :len(block.columns)]  # where one has more dimensions, they add nothing
    most = np.abs(vectors).max(initial=0) * np.abs(block.columns).max(initial=0) * vectors.shape[1]
    # Floating-point sums are exact up to 2**53, and much faster than those of whole numbers.
    kind = np.float64 if most < 1 << 53 else np.int64
    vectors, block = vectors.astype(kind), VerticalBlock(block.ids, block.labels, block.columns[:vectors.shape[1]].astype(kind))
    found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 5]
    for anchor, own, label, windows in zip(vectors, *(asked[c].to_pylist() for c in ("vec_id", "label", "windows")), strict=True):
        windows = windows or [{"of": own, "low": -UNLIMITED, "high": UNLIMITED}]
        alive = np.flatnonzero(((block.labels == label) == same_label) & (block.ids != own))
        for number, places, scores in block.first_of(anchor, alive, np.array([[x["low"], x["high"]] for x in windows]), k):
            n, window = len(places), windows[number]
            found.append((np.full(n, own), np.full(n, window["of"]), np.full(n, window["high"]), block.ids[places], scores.astype(np.int64)))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["anchor_id", "of", "high", "vec_id", "score"])


def _scan(anchors: DataFrame, blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first k rows of each window of each anchor: anchor_id, of, high, vec_id, score, rank.

    anchors: vec_id, label, vector and windows, of which null is one without limits.
    """
    tasks = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_anchors, n_vectors = max(1, anchors.count()), max(1, blocks.agg(F.sum("n")).first()[0] or 0)
    # All tasks form a grid; its shape keeps the copies of anchors and vectors together few.
    rows = min(tasks, math.ceil(math.sqrt(tasks * n_vectors / n_anchors)))
    columns = -(-tasks // rows)
    asked = (anchors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(-(-n_anchors // BLOCK_ANCHORS))).alias("column"))
             .agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
             .select("anchors", F.pmod("column", F.lit(columns)).alias("column"), F.explode(F.expr(f"sequence(0L, {rows - 1}L)")).alias("row")))
    cells = blocks.withColumn("row", F.pmod("block", F.lit(rows))).withColumn("column", F.explode(F.expr(f"sequence(0L, {columns - 1}L)")))
    # Spark sees neither side's copies in its estimates, and would send all of them through the driver.
    pairs = cells.hint("merge").join(asked, ["row", "column"]).select("n", "ids", "labels", "columns", "anchors")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, ids, labels, columns, anchors in zip(*batch.columns, strict=True):
                yield _meet(VerticalBlock(ids.values.to_numpy(), labels.values.to_numpy(),
                                          np.frombuffer(columns.as_buffer(), "<i4").reshape(-1, n.as_py())), anchors.values, k, same_label)

    first = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "vec_id")
    return pairs.mapInArrow(scan, _FOUND).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, vec_id: str = "vec_id", label: Column | None = None,
                   vector: str = "embedding", positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Each component x counts as floor(256 * x), and a score is the inner product of two
    such vectors.  The positives of an anchor are the `positives` other rows of its
    label that score highest; each gets the `negatives` highest rows of other labels
    that score at least `least` per cent of the positive's score and at most as much.
    Ties go to the smaller vec_id; where there are fewer, all are returned.

    is_anchor tells the anchors by vec_id.  Rows without id, label or vector, or with a
    component that is null, not finite or beyond LARGEST, take no part.  Rows that share
    an id are copies, of which one takes part.  A vector of fewer dimensions is filled
    up with zeros.
    """
    rows = usable_vectors(vectors, vec_id, F.col("label") if label is None else label, vector)
    n = max(1, -(-vectors.count() // BLOCK_ROWS))
    blocks = staged(rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n))).groupBy("block").applyInArrow(_packed, _BLOCK), "vector-blocks")
    asked = staged(rows.where(is_anchor).groupBy("vec_id").agg(F.min_by("vector", "label").alias("vector"), F.min("label").alias("label")), "anchors")

    near = staged(_scan(asked.withColumn("windows", F.lit(None).cast(_WINDOWS)), blocks, positives, True), "positives")
    low = F.expr(f"(score * {least} + 99) div 100")
    windows = (near.where(F.col("score") >= 0).groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.collect_list(F.struct(F.col("vec_id").alias("of"), low.alias("low"), F.col("score").alias("high"))).alias("windows")))
    found = _scan(asked.join(windows, "vec_id"), blocks, negatives, False)
    return found.select("anchor_id", F.col("of").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
                        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))


def hard_negatives_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, where every seventh one carries the next label by mistake."""
    vectors = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0, label=label)
