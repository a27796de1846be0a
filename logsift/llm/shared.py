"""What several corpus steps need: reading their tables and staging a result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.plans.workspace import new_folder
from logsift.sources.tables import read_table

#: Ids that are sent to all tasks which read texts; with more, the texts are shuffled.
MOST_SENT = 1_000_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return read_table(spark, folder, "documents")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and what was
    computed once isn't computed again.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without_listed(docs: DataFrame, doc_id: str, listed: DataFrame) -> DataFrame:
    """The documents whose id isn't in the one column of `listed`; a null there stands for null ids.

    The ids go to the texts, as shuffling these takes as much disk as the corpus.
    """
    listed = staged(listed.toDF("_listed").distinct(), "listed")
    listed = F.broadcast(listed) if listed.count() <= MOST_SENT else listed
    return docs.join(listed, docs[f"`{doc_id}`"].eqNullSafe(listed["_listed"]), "left_anti")


def join_hot(many: DataFrame, few: DataFrame, on: list[str], spread_by: str, how: str = "inner", parts: int = 4) -> DataFrame:
    """Join where one key may hold a large share of the rows of `many`, and one row of `few`.

    Rows of a key are dealt to `parts` partitions by their `spread_by`, and `few` is
    repeated for each.  As both sides are dealt anew, adaptive execution can also
    split what is still too large.
    """
    few = few.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    many = many.withColumn("_part", F.pmod(F.xxhash64(F.lit(parts), spread_by), F.lit(parts)).cast("int"))
    return many.join(few, [*on, "_part"], how).drop("_part")
