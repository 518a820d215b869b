"""Write-once Parquet tables."""

from pyspark.sql import DataFrame

from adtally.stores.files import Folder, literal_path


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist yet, and read it back."""
    spark = df.sparkSession
    parent_path, _, target_name = path.rstrip("/").rpartition("/")
    folder = Folder(spark, parent_path or ".")
    with folder.staged(target_name) as staging_name:
        df.write.parquet(folder / staging_name, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(literal_path(path))
