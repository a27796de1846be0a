"""Join documents whose sets of word runs are alike, exactly, by signature trees.

Two documents link when the runs of words (shingles) they share make up at least a
given part of the runs of both.  Comparing all pairs is out of the question, so:

1.  Documents with equal sets form one class and are compared as one.
2.  Shingles are put in an order, rare ones first.  Two sets that are alike enough
    must share one of the first few shingles of each.  The order rests on counts of
    shingles and of words over all documents in tables of fixed size; any order gives
    the same links, a good one few classes that share a leading shingle by chance.
    Classes that do meet where the shingle's rows lie, and size and signature of each
    two must also allow a link; only where thousands share one, as in very large groups
    of near copies, all are taken to belong together.  This makes families.
3.  Each family becomes a signature tree.  Its nodes hold the smallest and largest
    size of the sets below and a bitmap of their shingles, combined by OR.  Walking
    two subtrees at once, a pair of nodes is dropped if the sizes are too far apart,
    if the bitmaps leave room for too small an overlap, or if all its documents are
    connected already.  Where two leaves meet, sets are compared exactly.
4.  A family too large for one task is cut by size into several subtrees.  Every
    pair of them that the sizes allow is walked in a task of its own.

A walk returns for each document the smallest one that it is connected to, never the
pairs; components of these links are the components of all links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.components import connected, connected_components
from logsift.llm.shared import MOST_SENT, documents, join_hot, staged, without_listed
from logsift.llm.words import WHITE_SPACE, Words, find_words, mix, slices, windows

#: Counters in each of the two tables that order shingles, one of shingles and one of words.
COUNTERS = 1 << 19
#: Shingles of one subtree, but for a longer single document; a task holds two subtrees.
SUBTREE_SHINGLES = 1 << 20
#: Documents in a leaf, and bits of the signatures in a tree.
LEAF = 32
SIGNATURE_BITS = 1 << 14
#: Classes that may share a leading shingle to be compared with each other by signature, all in one task.
MOST_COMPARED = 4096
#: Pairs whose signatures are compared at a time.
PAIRS = 1 << 14


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted hashes of each text's runs of `size` words; a shorter text is one run."""
    return _sets_of(find_words(texts, WHITE_SPACE), size)


def _sets_of(words: Words, size: int) -> list[np.ndarray]:
    runs = windows(words.hashes, size)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        else:
            out.append(windows(words.hashes[a:b], b - a) ^ np.uint64(b - a) if b > a else np.empty(0, np.uint64))
    return out


def _fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell a set from others, as two signed longs."""
    two = np.array([shingles.sum(), mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()], np.uint64)
    return tuple(mix(two + np.uint64(len(shingles))).view(np.int64).tolist())


def _counters(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def _signature(shingles: np.ndarray) -> bytes:
    """For each of n/2 to n places, 64 at least, whether an odd number of the n shingles falls on it."""
    size = max(64, 1 << (len(shingles) // 2).bit_length())
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document its number of shingles, and the fingerprint and signature of its set.

    The last row of each task has nothing but `counts`: in how many of its documents
    the shingles of each counter occur, and then how often the words of each do.
    """
    names = ["doc_id", "n_shingles", "print_a", "print_b", "signature", "counts"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, COUNTERS), np.int64)
        for whole in batches:
            for batch in slices(whole, "text"):
                words = find_words(batch.column("text"), WHITE_SPACE)
                sets = _sets_of(words, size)
                for counts, hashes in zip(total, (np.concatenate(sets), words.hashes), strict=True):
                    counts += np.bincount(_counters(hashes), minlength=COUNTERS)
                prints = [_fingerprint(x) for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array([a for a, _ in prints], pa.int64()),
                     pa.array([b for _, b in prints], pa.int64()),
                     pa.array([_signature(x) for x in sets], pa.binary()), pa.nulls(len(batch), pa.binary())], names=names)
        yield pa.RecordBatch.from_arrays([*[pa.nulls(1, pa.int64())] * 4, pa.nulls(1, pa.binary()), pa.array([_packed(total)], pa.binary())], names=names)

    return docs.mapInArrow(scan, "doc_id long, n_shingles long, print_a long, print_b long, signature binary, counts binary")


def _packed(counts: np.ndarray) -> bytes:
    return np.minimum(counts, 2**31 - 1).astype(np.int32).tobytes()


def _counts(sets: DataFrame) -> np.ndarray:
    """The counters of all tasks, summed in a tree of tasks."""
    def add(a: bytes, b: bytes) -> bytes:
        return _packed(np.frombuffer(a, np.int32).astype(np.int64) + np.frombuffer(b, np.int32)) if a and b else a or b

    total = (sets.where("counts is not null").select("counts").rdd.map(lambda row: bytes(row[0]))
             .treeAggregate(b"", add, add))
    return np.frombuffer(total or bytes(8 * COUNTERS), np.int32).reshape(2, COUNTERS)


def _ranks(words: Words, runs: np.ndarray, often: np.ndarray, cost: np.ndarray, size: int) -> np.ndarray:
    """The place of each run of words in the common order, which depends on its words alone.

    In a large corpus all counters of shingles are full, and only those of boilerplate
    stand out.  Among the others, runs of rare words come first.
    """
    sums = np.append(0, np.cumsum(cost[_counters(words.hashes)], dtype=np.int64))
    rare = np.minimum(sums[size:] - sums[:-size], (1 << 18) - 1).astype(np.uint64)
    return (often[_counters(runs)].astype(np.uint64) << np.uint64(58)) | (rare << np.uint64(40)) | (runs >> np.uint64(24))


def _leading_shingles(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """The first shingles, in the common order, of each document: key, print_a.

    A set of n must share ceil(n * percent / 100) shingles with any set it links
    to, so one of its first n - that + 1 is among them.
    """
    logs = np.log2(counts + 1.0)
    order = docs.sparkSession.sparkContext.broadcast(((2 * logs[0]).astype(np.uint8), np.round(64 * logs[1]).astype(np.uint16)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            seen = set()  # copies have the same shingles
            for batch in slices(whole, "text"):
                keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
                words = find_words(batch.column("text"), WHITE_SPACE)
                runs = windows(words.hashes, size)
                ranks = _ranks(words, runs, *order.value, size) if len(runs) else runs
                for x, a, b in zip(_sets_of(words, size), words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                    own = _fingerprint(x)[0]
                    if len(x) and own not in seen:
                        seen.add(own)
                        n = len(x) + (-len(x) * percent // 100) + 1
                        first = np.unique(ranks[a:b - size + 1])[:n] if b - a >= size else x
                        keys.append(first)
                        owners.append(np.full(len(first), own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(owners))], names=["key", "print_a"])

    return docs.select("text").mapInArrow(scan, "key long, print_a long")


def _may_link(n: np.ndarray, signatures: np.ndarray, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sets at places x and y, of n shingles each, may share enough."""
    fits = np.zeros(len(x), bool)
    bits = np.array([len(s) for s in signatures])
    sizes = bits[x] << 32 | bits[y]
    for pair in np.unique(sizes):
        at = np.flatnonzero(sizes == pair)
        both = [np.frombuffer(b"".join(signatures[i[at]]), np.uint64).reshape(len(at), -1) for i in (x, y)]
        size = min(s.shape[1] for s in both)
        one, two = (np.bitwise_xor.reduce(s.reshape(len(s), -1, size), axis=1) for s in both)
        # Where they differ, one of them has a shingle that the other lacks.
        sizes_at = n[x[at]] + n[y[at]]
        shared_twice = sizes_at - np.bitwise_count(one ^ two).sum(axis=1, dtype=np.int64)
        fits[at] = shared_twice * (100 + percent) >= 2 * percent * sizes_at
    return fits


def _meetings(rows: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between rows of the same key, which lie together in order of size."""
    key, prints, n = (rows.column(c).to_numpy() for c in ("key", "print_a", "n_shingles"))
    signatures = np.array([*rows.column("signature").to_pylist(), None], object)[:-1]
    end = np.searchsorted(np.flatnonzero(np.diff(key)), np.arange(len(key)))
    end = np.append(np.flatnonzero(np.diff(key)) + 1, len(key))[end]
    x, step = np.arange(len(key)), 1
    while True:
        # Each is compared with those after it that aren't too large.
        x = x[x + step < end[x]]
        x = x[n[x + step] * percent <= n[x] * 100]
        if not len(x):
            return
        for at in range(0, len(x), PAIRS):
            a = x[at:at + PAIRS]
            a = a[_may_link(n, signatures, a, a + step, percent)]
            yield pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[a + step])], names=["x", "y"])
        step += 1


def _near(keys: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links x, y between the fingerprints of classes that belong to one family."""
    # Rows are dealt by key once, and only those of shared keys are kept.
    whole = Window.partitionBy("key")
    owners = staged(keys.repartition("key").distinct().withColumns({
        "n": F.count("*").over(whole), "hub": F.min("print_a").over(whole), "owners": F.bit_xor(F.xxhash64("print_a")).over(whole)})
        .where("n > 1").drop("key"), "shared-shingles")
    many = owners.where(F.col("n") > MOST_COMPARED).select(F.col("hub").alias("x"), F.col("print_a").alias("y")).distinct()
    # Near copies share many shingles; those with the same owners are compared, and their signatures sent, once.
    few = (owners.where(F.col("n") <= MOST_COMPARED).select(F.col("owners").alias("key"), "print_a").distinct().join(classes.select("print_a", "n_shingles", "signature"), "print_a")
           .repartition("key").sortWithinPartitions("key", "n_shingles"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest else rows
            key = rows.column("key").to_numpy()
            # The last key may go on in the next batch.
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
            yield from _meetings(rows.slice(0, cut), percent)
            rest = rows.slice(cut)
        if rest:
            yield from _meetings(rest, percent)

    return many.union(few.mapInArrow(lambda batches: connected(links(batches)), "node long, to long"))


@dataclass
class _Node:
    """A subtree: places of its sets in size order, size range, OR of signatures, bits lost to collisions."""

    first: int
    last: int
    least: int
    most: int
    bits: np.ndarray
    lost: int
    below: tuple


class SignatureTree:
    """A tree over sets sorted by size; link() finds what links connect in two subtrees."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.group = list(range(len(sets)))

    def tree(self, first: int, last: int) -> _Node:
        """The subtree over the sets first <= i < last."""
        if last - first <= LEAF:
            bits, lost = np.zeros(SIGNATURE_BITS, bool), 0
            for x in self.sets[first:last]:
                own = np.unique(x % np.uint64(SIGNATURE_BITS)).astype(np.int64)
                bits[own] = True
                lost = max(lost, len(x) - len(own))
            return _Node(first, last, len(self.sets[first]), len(self.sets[last - 1]), bits, lost, ())
        middle = (first + last) // 2
        a, b = self.tree(first, middle), self.tree(middle, last)
        return _Node(first, last, a.least, b.most, a.bits | b.bits, max(a.lost, b.lost), (a, b))

    def find(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = self.group[self.group[i]]
            i = self.group[i]
        return i

    def link(self, a: _Node, b: _Node) -> None:
        """Connect what links across or within a and b, a not being larger than b in size."""
        if 100 * a.most < self.percent * b.least:
            return
        if a is not b:
            # Sharing s of the sets' sizes needs s * (100 + percent) >= percent * (both sizes).
            room = int(np.count_nonzero(a.bits & b.bits)) + min(a.lost, b.lost)
            if room * (100 + self.percent) < self.percent * (a.least + b.least):
                return
        if len({self.find(i) for x in (a, b) for i in range(x.first, x.last)}) == 1:
            return
        if a.below and (a is b or not b.below or a.last - a.first >= b.last - b.first):
            if a is b:
                self.link(a.below[0], a.below[0])
                self.link(a.below[1], a.below[1])
                self.link(*a.below)
            else:
                self.link(a.below[0], b)
                self.link(a.below[1], b)
        elif b.below:
            self.link(a, b.below[0])
            self.link(a, b.below[1])
        else:
            self.compare(a, b)

    def compare(self, a: _Node, b: _Node) -> None:
        """Exact overlaps of all sets of two leaves, looking only at those not yet connected."""
        rows, columns = range(a.first, a.last), range(b.first, b.last)
        place = np.concatenate([np.full(len(self.sets[i]), i - a.first) for i in rows])
        mine = np.concatenate([self.sets[i] for i in rows])
        order = np.argsort(mine, kind="stable")
        mine, place = mine[order], place[order]
        for j in columns:
            x = self.sets[j]
            low, high = np.searchsorted(mine, x), np.searchsorted(mine, x, side="right")
            n = high - low
            hit = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            shared = np.bincount(place[hit], minlength=len(rows))
            for i, s in zip(rows, shared.tolist(), strict=True):
                if i != j and s and 100 * s >= self.percent * (len(self.sets[i]) + len(x) - s):
                    one, two = self.find(i), self.find(j)
                    if one != two:
                        self.group[one] = two


def _walk(rows: pa.Table, size: int, percent: int) -> pa.Table:
    """What is connected in one family, or in two subtrees of a large one: each document and the smallest of its group."""
    texts = rows.column("text").combine_chunks()
    sets = [x for batch in slices(pa.record_batch({"text": texts}), "text") for x in shingle_sets(batch.column("text"), size)]
    subtree, ids = rows.column("subtree").to_numpy(), rows.column("rep").to_numpy()
    order = np.lexsort((ids, [len(x) for x in sets], subtree))
    sets, ids = [sets[i] for i in order], ids[order]
    walk = SignatureTree(sets, percent)
    cut = int(np.count_nonzero(subtree == subtree.min()))
    a = walk.tree(0, cut)
    if cut == len(sets):
        walk.link(a, a)
    else:
        walk.link(a, walk.tree(cut, len(sets)))
    group = np.array([walk.find(i) for i in range(len(sets))])
    least = ids.copy()
    np.minimum.at(least, group, ids)
    linked = least[group] != ids
    return pa.table({"a": ids[linked], "b": least[group][linked]})


def _subtrees(members: DataFrame, percent: int, most: int) -> DataFrame:
    """Members with the walk each takes part in; large families in several walks.

    A family's members are dealt to subtrees by size: sizes fall into steps so fine
    that only near steps can link, and a step with too many shingles is dealt on by
    id.  A subtree thus never outgrows a task, however large the family.  A family
    that fits one task is one subtree, whatever the sizes in it.
    """
    step = F.floor(F.log("n_shingles") / F.log(F.lit(100 / percent))).cast("int")
    members = members.withColumn("step", step)
    sizes = members.groupBy("family", "step").agg(F.sum("n_shingles").alias("own"))
    whole = Window.partitionBy("family")
    sizes = sizes.withColumn("all", F.sum("own").over(whole)).withColumn(
        "tiles", F.when(F.col("all") <= most, 0).otherwise(F.ceil(F.col("own") / most)).cast("int"))
    small = sizes.where("tiles = 0").select("family", "step", F.lit(0).alias("tiles"), F.lit(None).cast("array<struct<step:int,tiles:int>>").alias("near"))
    big = sizes.where("tiles > 0").select("family", "step", "tiles")
    # Sizes a factor 100/percent apart lie in the same step or the next, or two on at a step's edge.
    near = (big.select("family", F.explode(F.array(*[F.col("step") + i for i in range(-2, 3)])).alias("step"),
                       F.struct("step", "tiles").alias("other"))
            .groupBy("family", "step").agg(F.collect_list("other").alias("near")))
    plan = small.unionByName(big.join(near, ["family", "step"]))
    rows = members.join(plan, ["family", "step"]).withColumn(
        "tile", F.when(F.col("tiles") == 0, 0).otherwise(F.pmod(F.xxhash64("rep"), F.greatest("tiles", F.lit(1)))).cast("int"))
    mine = F.struct(F.when(F.col("tiles") == 0, 0).otherwise(F.col("step")).alias("step"), F.col("tile"))
    other = F.flatten(F.transform("near", lambda x: F.transform(
        F.sequence(F.lit(0), x["tiles"] - 1), lambda i: F.struct(x["step"].alias("step"), i.cast("int").alias("tile")))))
    walks = F.when(F.col("tiles") == 0, F.array(F.struct(mine.alias("low"), mine.alias("high")))).otherwise(
        F.transform(other, lambda o: F.struct(F.least(mine, o).alias("low"), F.greatest(mine, o).alias("high"))))
    return (rows.select("rep", "family", mine.alias("mine"), F.explode(walks).alias("walk"))
            .select("rep", F.xxhash64("family", "walk").alias("walk"), (F.col("mine") != F.col("walk.low")).cast("int").alias("subtree")))


def join_similar(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                 percent: int = 80, subtree: int = SUBTREE_SHINGLES) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id.

    n_shingles counts its different runs of `size` white-space-separated words with
    A-Z folded; a text of fewer words is one run.  Two documents link when they
    share at least `percent` per cent of the runs that either has.  component_id is
    the smallest id that links lead to, the document's own if there are none.

    Texts without words, null ones too, link to nothing.  Repeated rows come out
    once each; rows without an id keep a null component and link nothing.
    """
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    scanned = staged(_sets(docs, size), "shingle-sets")
    sets = scanned.where("counts is null").drop("counts")
    some = sets.where("n_shingles > 0 and doc_id is not null")
    classes = staged(some.groupBy("print_a", "print_b", "n_shingles").agg(
        F.min("doc_id").alias("rep"), F.first("signature").alias("signature")), "classes")

    keys = _leading_shingles(docs, _counts(scanned), size, percent)
    families = staged(connected_components(_near(keys, classes, percent)), "families")

    members = classes.join(families, classes["print_a"] == families["node"]).select(
        "rep", "n_shingles", F.col("component").alias("family"))
    walks = staged(_subtrees(members, percent, subtree), "walks")
    walks = F.broadcast(walks) if walks.count() <= MOST_SENT else walks
    links = (docs.join(walks, docs["doc_id"] == walks["rep"]).select("walk", "subtree", "rep", "text")
             .groupBy("walk").applyInArrow(lambda rows: _walk(rows, size, percent), "a long, b long"))
    components = connected_components(links)

    found = (classes.join(components, classes["rep"] == components["node"], "left")
             .select("print_a", "print_b", F.coalesce("component", "rep").alias("component_id")))
    return join_hot(sets, found, ["print_a", "print_b"], "doc_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, *, doc_id: str = "doc_id", **options: object) -> DataFrame:
    """The documents without those that link, directly or not, to one with a smaller id."""
    found = join_similar(docs, doc_id=doc_id, **options)
    return without_listed(docs, doc_id, found.where("component_id < doc_id").select("doc_id"))


def similarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return join_similar(documents(spark, folder), size=3, percent=90)
