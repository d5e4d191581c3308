"""Groups of stores that sell the same mix of categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofsheet.functions import normalize_key

# Groupings tried from different starts; the closest one is taken.
STARTS = 4
ITERATIONS = 200


def category_mixes(current: DataFrame) -> DataFrame:
    """``store_number``, ``category_name`` and ``share``: each category's part of
    a store's liters. Only categories with liters above 0 count."""
    liters = (current.select("store_number", normalize_key(F.col("category_name")).alias("category_name"), "volume_sold_liters")
              .filter(F.col("category_name").isNotNull()).groupBy("store_number", "category_name")
              .agg(F.sum("volume_sold_liters").alias("liters")).filter(F.col("liters") > 0))
    totals = liters.groupBy("store_number").agg(F.sum("liters").alias("_total"))
    return liters.join(totals, "store_number").select("store_number", "category_name", (F.col("liters") / F.col("_total")).alias("share"))


def _as_vectors(mixes: DataFrame) -> DataFrame:
    """One row per store, with the shares of all categories in order of their names."""
    names = mixes.agg(F.array_sort(F.collect_set("category_name"))).scalar()
    shares = mixes.groupBy("store_number").agg(F.map_from_entries(F.collect_list(F.struct("category_name", "share"))).alias("_shares"))
    mix = F.transform("_names", lambda name: F.coalesce(F.try_element_at("_shares", name), F.lit(0.0)))
    return shares.withColumn("_names", names).select("store_number", mix.alias("mix"))


def group_stores(mixes: DataFrame, k: int = 6) -> DataFrame:
    """``store_number`` and ``segment``, from 1, by k-means over the stores' mixes.

    With no more than ``k`` different mixes, each is a segment."""
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = _as_vectors(mixes).withColumn("features", array_to_vector("mix")).persist()
    try:
        different = sorted(tuple(row.mix) for row in vectors.select("mix").distinct().limit(k + 1).collect())
        if len(different) <= k:
            centers = different
        else:
            fits = [KMeans(k=k, seed=seed, maxIter=ITERATIONS, tol=1e-9).fit(vectors) for seed in range(STARTS)]
            # A start may leave a segment without stores; the others come first.
            best = min(fits, key=lambda fit: (-sum(n > 0 for n in fit.summary.clusterSizes), fit.summary.trainingCost))
            centers = [tuple(map(float, center)) for center, n in zip(best.clusterCenters(), best.summary.clusterSizes, strict=True) if n > 0]
    finally:
        vectors.unpersist()
    apart = F.array(*[F.struct(_distance(F.col("mix"), F.lit(list(center))).alias("apart"), F.lit(i + 1).alias("segment"))
                      for i, center in enumerate(centers)])
    return vectors.select("store_number", F.array_min(apart)["segment"].alias("segment"))


def _distance(a, b):
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x))


def segment_profiles(mixes: DataFrame, segments: DataFrame) -> DataFrame:
    """``segment``, ``category_name`` and ``share``: the plain mean over the segment's stores."""
    stores = segments.groupBy("segment").agg(F.count("*").alias("_stores"))
    return (mixes.join(segments, "store_number").groupBy("segment", "category_name").agg(F.sum("share").alias("_sum"))
            .join(stores, "segment").select("segment", "category_name", (F.col("_sum") / F.col("_stores")).alias("share")))


def store_segments(mixes: DataFrame, segments: DataFrame) -> DataFrame:
    """Each store's segment and how far its mix is from the segment's profile.

    Only categories that a store sells are joined; what the profile holds beside
    them is the rest of its squared length."""
    profiles = segment_profiles(mixes, segments).withColumnRenamed("share", "usual")
    lengths = profiles.groupBy("segment").agg(F.sum(F.col("usual") * F.col("usual")).alias("_length"))
    sold = (mixes.join(segments, "store_number").join(profiles, ["segment", "category_name"]).groupBy("store_number", "segment")
            .agg(F.sum((F.col("share") - F.col("usual")) ** 2).alias("_sold"), F.sum(F.col("usual") ** 2).alias("_shared")))
    rest = F.greatest(F.col("_length") - F.col("_shared"), F.lit(0.0))
    return sold.join(lengths, "segment").select("store_number", "segment", F.sqrt(F.col("_sold") + rest).alias("distance"))
