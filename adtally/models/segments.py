"""Targeting segments: devices clustered by app category usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from adtally.operators.joins import lookup_join
from adtally.operators.ranking import with_global_row_number
from adtally.operators.records import filter_without_pushdown
from adtally.session import cached, materialize
from adtally.stores.plain import write_table

KMEANS_RUNS = 3


def segment_users(
    records: DataFrame, centroids_path: str, num_segments: int = 6
) -> DataFrame:
    """Return each device's `segment` and the `distance` of its category shares from the centroid.

    Segment sizes and centroids (mean shares) are written to `centroids_path`. Centroids and
    distances are computed exactly over all categories.
    """
    share, mean = col("share"), col("mean_share")
    shares = materialize(
        filter_without_pushdown(records, "uuid != '' AND apptype != ''")
        .groupBy("uuid", "apptype")
        .count()
        .withColumn("records", F.sum("count").over(Window.partitionBy("uuid")))
        .withColumn("share", col("count") / col("records"))
    )
    labels = _fit_best_kmeans(shares, num_segments)
    labelled = shares.join(labels, "uuid")
    centroids = (
        labelled.groupBy("segment", "apptype")
        .agg(F.sum(share).alias("total"))
        .join(labels.groupBy("segment").agg(count("*").alias("size")), "segment")
        .select(
            "segment",
            "size",
            "apptype",
            (col("total") / col("size")).alias("mean_share"),
        )
    )
    # Decimal sums are order-independent, so the squares cancel exactly in the subtraction below.
    squared_mean = (mean * mean).cast("decimal(27, 26)")
    squared_norm = F.sum(squared_mean).over(Window.partitionBy("segment"))
    means = write_table(centroids, centroids_path).withColumn("norm", squared_norm)
    # Categories that a device never used contribute the remainder of the centroid's squared norm.
    unused_category_term = (F.max("norm") - F.sum(squared_mean)).cast("double")
    return (
        lookup_join(labelled, means, ["segment", "apptype"])
        .groupBy("uuid", "records", "segment")
        .agg(sqrt(F.sum((share - mean) ** 2) + unused_category_term).alias("distance"))
    )


def _fit_best_kmeans(shares: DataFrame, num_segments: int) -> DataFrame:
    """Return the `segment` of each `uuid` from the k-means run with the lowest training cost."""
    categories = with_global_row_number(
        shares.select("apptype").distinct(), ["apptype"]
    )
    num_categories = categories.count()
    if not num_categories:
        return shares.select("uuid", lit(0).alias("segment"))
    entry = struct((col("place") - 1).alias("index"), col("share").alias("value"))
    vectors = (
        lookup_join(shares, categories, ["apptype"])
        .groupBy("uuid")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            "uuid", _sparse_vector(col("entries"), num_categories).alias("features")
        )
    )
    # The block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(k=num_segments, tol=1e-2, solver="row")
    with cached(vectors):
        models = [
            kmeans.fit(vectors, {kmeans.seed: seed}) for seed in range(KMEANS_RUNS)
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        segment = col("prediction").alias("segment")
        return materialize(best_model.transform(vectors).select("uuid", segment))


def _sparse_vector(entries: Column, size: int) -> Column:
    """Build a sparse vector through a JSON round trip, as Spark has no function to create one."""
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    as_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(as_json, StructType().add("vector", VectorUDT()))["vector"]
