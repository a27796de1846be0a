"""Find near-duplicate vectors with learned binary codes, and check them exactly.

1.  Equal vectors of one label form a class and are compared as one.
2.  A rotation is learned from a sample of the vectors, step by step, so that the signs
    of the rotated components lose as little as possible (iterative quantisation).
    These signs are a binary code, in which each bit is set for about half of the
    vectors, and in which near vectors differ in few bits.
3.  The code is cut into several parts, each the key of a Hamming table of its own.
    Vectors that differ in few bits agree in all bits of at least one part, so they
    meet in the bucket of that part.  The bits of a part grow with the vectors, and
    the number of parts follows from them and the similarity asked for.
4.  Within a bucket, cosines of the original vectors decide.  A bucket of many vectors
    is cut into tiles, and each two tiles are compared in a task of their own.

A task returns how many links each vector has and the vector that it is connected to,
never the links themselves.  A pair that meets in several tables counts in the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.components import connected_components, smallest_reachable
from logsift.llm.shared import join_hot, staged
from logsift.sources.tables import read_table

#: About how many vectors teach the rotation.
SAMPLE = 4096
#: The share of pairs, of those just similar enough, that the tables must bring together.
RECALL = 0.97
#: About how many vectors of a label should share a bucket, and how many a tile holds.
BUCKET = 64
TILE = 1024


def learned_planes(sample: np.ndarray, bits: int, rounds: int = 50, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The mean of a sample and directions, one per bit, on whose sides vectors lie evenly.

    More bits than dimensions come from several rotations, each learned from another start.
    """
    random, mean = np.random.default_rng(seed), sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes, planes = axes[:, ::-1][:, :bits], []
    projected = centred @ axes
    while sum(x.shape[1] for x in planes) < bits:
        rotation = np.linalg.qr(random.standard_normal((axes.shape[1],) * 2))[0]
        for _ in range(rounds):
            codes = np.where(projected @ rotation > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(projected.T @ codes)
            rotation = left @ right
        planes.append(axes @ rotation)
    return mean, np.concatenate(planes, axis=1)[:, :bits]


def table_sizes(vectors: int, least: float) -> tuple[int, int]:
    """How many tables, and the bits of each, for so many vectors of one label."""
    bits = min(30, max(4, math.ceil(math.log2(max(1, vectors / BUCKET)))))
    # Two vectors lie on different sides of a plane in proportion to their angle.
    agree = (1 - math.acos(least) / math.pi) ** bits
    return math.ceil(math.log(1 - RECALL) / math.log(1 - agree)) if agree < 1 else 1, bits


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length scaled to length 1, one per row."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _with_keys(classes: DataFrame, mean: np.ndarray, planes: np.ndarray, tables: int) -> DataFrame:
    """The classes with the key of each of their table entries."""
    weights = 1 << np.arange(planes.shape[1] // tables)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            keys = np.zeros((len(batch), tables), np.int64)
            for size in np.unique(sizes):
                own, n = np.flatnonzero(sizes == size), min(size, len(mean))
                x = _units(batch.column("vector").take(pa.array(own)))[:, :n] - mean[:n]
                keys[own] = (x @ planes[:n] > 0).reshape(len(own), tables, -1) @ weights
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))], names=[*batch.schema.names, "keys"])

    return classes.mapInArrow(encode, classes.withColumn("keys", F.lit(None).cast("array<long>")).schema)


def _compared(rows: pa.Table, least: float) -> pa.Table:
    """rep, root, n_links: what the vectors of one tile, or of two, have among each other."""
    rows = rows.sort_by("rep").combine_chunks()
    rep, n, high = (rows.column(c).to_numpy() for c in ("rep", "n", "is_high"))
    table, x = rows.column("table")[0].as_py(), _units(rows.column("vector").chunk(0))
    keys = rows.column("keys").chunk(0).flatten().to_numpy().reshape(len(rep), -1)[:, :table]
    within = rows.column("low")[0] == rows.column("high")[0]
    one, two = np.flatnonzero(~high), np.flatnonzero(~high if within else high)
    i, j = np.nonzero(x[one] @ x[two].T >= least)
    i, j = one[i], two[j]
    if within:
        i, j = i[i < j], j[i < j]
    fresh = ~(keys[i] == keys[j]).any(axis=1)
    links = np.bincount(i[fresh], n[j[fresh]], len(rep)) + np.bincount(j[fresh], n[i[fresh]], len(rep))
    root = smallest_reachable(len(rep), i, j)
    told = (links > 0) | (root != np.arange(len(rep)))
    return pa.table({"rep": rep[told], "root": rep[root[told]], "n_links": links[told].astype(np.int64)})


def _meetings(classes: DataFrame, tile: int) -> DataFrame:
    """rep and the comparisons it takes part in: table, key, low and high tile, is_high."""
    entries = classes.select("rep", "label", "size", F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "size", "table", "key"]
    shared = entries.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1").withColumn("tiles", F.ceil(F.col("n") / tile).cast("int"))
    own = join_hot(entries, shared, bucket, "rep").withColumn("own", F.pmod(F.xxhash64("rep"), F.col("tiles")).cast("int"))
    return (own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .select("rep", "table", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    (F.col("own") > F.col("other")).alias("is_high")))


def link_near_vectors(vectors: DataFrame, *, vec_id: str = "vec_id", label: str = "label", vector: str = "embedding",
                      least: float = 0.98, tile: int = TILE) -> DataFrame:
    """vec_id, n_links, component_id, kept: groups of vectors with a cosine of at least `least`.

    Only vectors of equal label and length are compared.  n_links counts the other rows
    a vector is linked to, component_id is the smallest id that links lead to, its own
    if there are none, and kept tells whether that is the vector itself.

    Every link returned is exact.  Of pairs just at the limit, a few per cent may be
    missed; nearer ones are found almost always.  Rows without an id or label, and vectors that are null,
    empty, zero or hold a null or a number that isn't finite, are linked with nothing.
    Repeated rows count as vectors of their own.
    """
    x = F.col(f"`{vector}`")
    number = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))) & F.exists(x, lambda v: v != 0)
    all_rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{label}`").alias("label"), x.alias("vector"),
                              F.coalesce(number, F.lit(False)).alias("usable"))
    usable = F.col("usable") & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    prints = [F.when(usable, F.xxhash64(F.lit(i), "label", "vector")).alias(c) for i, c in enumerate(("a", "b"))]
    classes = staged(all_rows.where(usable).groupBy(*prints).agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("n"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).withColumn("size", F.size("vector")), "vector-classes")

    counts = classes.groupBy("label").agg(F.count("*").alias("n")).agg(F.sum("n").alias("all"), F.max("n").alias("most")).first()
    tables, bits = table_sizes(counts["most"] or 0, least)
    some = classes.where(F.pmod(F.xxhash64("a"), F.lit(-(-(counts["all"] or 1) // SAMPLE))) == 0).select("vector", "size").toArrow()
    if not some.num_rows:
        some = classes.select("vector", "size").limit(1).toArrow()
    size = max(some.column("size").to_pylist(), default=1)
    same = some.filter(pa.array([n == size for n in some.column("size").to_pylist()], pa.bool_())).column("vector").combine_chunks()
    mean, planes = learned_planes(_units(same) if len(same) else np.ones((1, 1)), tables * bits)

    coded = staged(_with_keys(classes, mean, planes, tables), "vector-codes")
    compared = (coded.select("rep", "n", "label", "size", "vector", "keys").join(_meetings(coded, tile), "rep")
                .groupBy("label", "size", "table", "key", "low", "high")
                .applyInArrow(lambda rows: _compared(rows, least), "rep long, root long, n_links long"))
    compared = staged(compared, "vector-links")
    components = connected_components(compared.where("rep != root").select("rep", "root"))
    found = (classes.select("a", "b", "rep", "n").join(compared.groupBy("rep").agg(F.sum("n_links").alias("more")), "rep", "left")
             .join(components.withColumnRenamed("node", "rep"), "rep", "left")
             .select("a", "b", (F.col("n") - 1 + F.coalesce("more", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component_id")))
    return (join_hot(all_rows.select("vec_id", *prints), found, ["a", "b"], "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_vectors_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label that are almost the same."""
    return link_near_vectors(read_table(spark, folder, "embeddings"))
