"""Exact pairwise set intersection sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    sort_array,
)

from adtally.session import materialize

TILE_SIZE = 64


def count_shared_members(
    df: DataFrame, set_col: str, member_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return `size_a`, `size_b` and the `shared` member count for overlapping sets `a` < `b`.

    This is a blocked sparse matrix product. Members are never paired with each other, and disjoint
    sets are never compared. Each member's sets are packed into sorted tiles, and members with
    identical tiles are aggregated. The work for a member of very many sets is bounded by the rows
    it adds to the result, and is distributed across the cluster by block.
    """
    memberships = materialize(
        df.select(set_col, member_col).toDF("name", "member").distinct()
    )
    rank = row_number().over(Window.partitionBy("member").orderBy("name")) - 1
    tiles = (
        memberships.withColumn("tile", floor(rank / tile_size))
        .groupBy("member", "tile")
        .agg(sort_array(collect_list("name")).alias("names"))
    )
    later_tiles = tiles.select(
        "member",
        explode(sequence(lit(0), "tile")).alias("tile"),
        col("names").alias("later_names"),
    )
    # Use a fixed partition count: the blocks are small when shuffled but large once exploded.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (
        tiles.join(later_tiles, ["member", "tile"])
        .groupBy("names", "later_names")
        .agg(count("*").alias("members"))
        .repartition(num_partitions, "later_names", "names")
    )
    overlaps = (
        blocks.withColumn("a", explode("names"))
        .withColumn("b", explode("later_names"))
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.sum("members").alias("shared"))
    )
    sizes = memberships.groupBy("name").count()
    return overlaps.join(sizes.toDF("a", "size_a"), "a").join(
        sizes.toDF("b", "size_b"), "b"
    )
