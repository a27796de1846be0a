"""Learned scores and segments over per-client keyword profiles (Spark ML).

Training runs as distributed Spark ML jobs over one row per client (split
statistics for the forest, cluster statistics for k-means), never over the
logs themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import any_hit, distinct_in_order, hit


def include_profile(records: DataFrame, include: Sequence[str], exclude: Sequence[str]) -> DataFrame:
    """Per client with an include or exclude hit: a count column per include keyword and the veto label."""
    kws = distinct_in_order(include)
    inc = any_hit("record_lc", kws)
    exc = any_hit("record_lc", exclude)
    aggs = [F.count_if(hit("record_lc", k)).cast("double").alias(f"f{i}") for i, k in enumerate(kws)]
    return (records.where(inc | exc).groupBy("client_id")
            .agg(*aggs, F.count_if(inc).cast("double").alias("f_any"), F.bool_or(exc).alias("is_vetoed")))


def veto_propensity(profile: DataFrame, is_training: Column, trees: int = 100, depth: int = 5,
                    seed: int = 1) -> DataFrame:
    """Fit a random forest of the veto on include activity; score every client.

    Features are the log of each include keyword's record count and of all
    include hits, plus each keyword's share of the client's include hits.
    ``is_training`` selects the clients to learn from; every client is scored.
    Exclude-keyword hits are never a feature.  Spark grows all trees level by
    level in the same passes over the data.
    """
    counts = [c for c in profile.columns if c.startswith("f")]
    shares = [(F.col(c) / F.greatest(F.col("f_any"), F.lit(1.0))).alias(f"share_{c}")
              for c in counts if c != "f_any"]
    data = profile.select("client_id", "is_vetoed", is_training.alias("_train"),
                          *[F.log1p(c).alias(c) for c in counts], *shares,
                          F.col("is_vetoed").cast("double").alias("label"))
    features = [c for c in data.columns if c.startswith(("f", "share_"))]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed),
    ]).fit(data.where("_train"))
    scored = model.transform(data)
    return scored.select("client_id", "is_vetoed",
                         vector_to_array("probability")[1].cast("double").alias("p_veto"))


def client_segments(profile: DataFrame, keywords: Sequence[str], k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster clients by keyword mix and volume with k-means; one row per client.

    Features are each keyword's share of the client's hits plus the log of its
    volume, standardised, so segments separate what clients look for from how
    much they browse.
    """
    kws = distinct_in_order(keywords)
    total = sum((F.col(k) for k in kws), F.lit(0))
    shares = [(F.col(k) / F.greatest(total, F.lit(1))).alias(f"share_{i}") for i, k in enumerate(kws)]
    feats = profile.select("client_id", *[F.col(k) for k in kws], "n_any", *shares,
                           F.log1p("n_any").alias("log_volume"))
    cols = [f"share_{i}" for i in range(len(kws))] + ["log_volume"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ]).fit(feats)
    top = F.coalesce(*[F.when(F.col(k) == F.greatest(*[F.col(x) for x in kws]), F.lit(k)) for k in kws]) \
        if len(kws) > 1 else F.lit(kws[0])
    return model.transform(feats).select(
        "client_id", F.col("segment").cast("int").alias("segment"), top.alias("top_keyword"),
        F.col("n_any").alias("n_records"), *[F.col(k) for k in kws])
