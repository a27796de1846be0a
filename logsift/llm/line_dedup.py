"""Drop lines that many documents share, keeping them in one place.

Lines are compared by a key: white space stripped from both ends, A-Z folded.  Only
128-bit hashes of keys are dealt between tasks to count the documents of each, never
the lines.  The places of lines to drop then go back to their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.shared import documents, join_hot

SHORTEST = 10
DOCUMENTS = 2
_BLANKS = " \t\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The lines of a text; null is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What makes two lines equal."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _LOWER)


def _without(lines: Column, places: Column) -> Column:
    """The lines but for those at the sorted places, cut out in one pass."""
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(places)), lambda i: F.slice(
        lines, F.when(i == 0, 1).otherwise(F.get(places, i - 1) + 2),
        F.when(i < F.size(places), F.get(places, i)).otherwise(F.size(lines))
        - F.when(i == 0, 0).otherwise(F.get(places, i - 1) + 1))))


def drop_shared_lines(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shortest: int = SHORTEST,
                      at_least: int = DOCUMENTS) -> DataFrame:
    """The documents with `text` replaced, and the columns n_lines and n_dropped.

    A key of at least `shortest` characters that occurs in at least `at_least`
    documents keeps its lines in the document with the smallest id among them and
    loses all others; repeats inside that document stay.  n_lines counts lines
    before.  A null or empty text is one empty line and comes out empty.

    Rows with equal ids count as one document; rows without an id keep all lines.
    Columns of the input named n_lines or n_dropped are replaced.
    """
    own = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")).where("doc_id is not null")
    lines = (own.select("doc_id", F.posexplode(F.transform(lines_of(F.col("text")), line_key)).alias("place", "key"))
             .where(F.length("key") >= shortest)
             .select("doc_id", "place", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")))
    if at_least == 2:
        counted = lines.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    else:
        counted = (lines.select("a", "b", "doc_id").distinct().groupBy("a", "b")
                   .agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where(F.col("n") >= at_least))
    shared = counted.select("a", "b", "first")
    drops = (join_hot(lines, shared, ["a", "b"], "doc_id").where("doc_id != first").groupBy("doc_id")
             .agg(F.array_sort(F.collect_set("place")).alias("_places")).withColumnRenamed("doc_id", "_doc"))

    places = F.coalesce("_places", F.array().cast("array<int>"))
    # An array of one binds the lines to a name, so that they are split once.
    kept = F.when(F.col("_places").isNull(), F.coalesce(F.col(f"`{text}`"), F.lit(""))).otherwise(
        F.transform(F.array(lines_of(F.col(f"`{text}`"))), lambda x: F.array_join(_without(x, places), "\n"))[0])
    return (docs.join(drops, docs[f"`{doc_id}`"] == drops["_doc"], "left")
            .withColumns({"n_lines": F.size(lines_of(F.col(f"`{text}`"))).cast("long"),
                          "n_dropped": F.size(places).cast("long"), text: kept}).drop("_doc", "_places"))


def shared_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document go, and what is left of its text."""
    found = drop_shared_lines(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
