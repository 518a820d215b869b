"""A table partitioned by report date that supports overwriting individual partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from adtally.functions.times import report_day
from adtally.stores.files import Folder, literal_path

UNDATED = "undated"
PARTITION_COLUMN = "report_date"


def repartition_by_date(df: DataFrame) -> DataFrame:
    """Add `report_date` and rebalance on it: one task for a small date, several for a skewed one.

    The table does this on write, unless the caller already did so while the rows were narrower.
    """
    reqdate = col("reqdate")
    partition = when(report_day(reqdate).isNull(), UNDATED).otherwise(reqdate)
    rebalanced_df = df.withColumn(PARTITION_COLUMN, partition).hint(
        "rebalance", PARTITION_COLUMN
    )
    return rebalanced_df.sortWithinPartitions(PARTITION_COLUMN)


class DatePartitionedTable:
    """A versioned Parquet table laid out as `edition-N/report_date=yyyyMMdd/`.

    Null and malformed `reqdate` values share the `undated` partition, so bad data cannot create
    extra folders or control their names. The first version contains all dates; each later version
    supersedes only the partitions it overwrites and leaves all other files untouched.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def create(self, df: DataFrame) -> None:
        """Write the initial version of the table."""
        with self.folder.staged(_format_version_folder(0)) as staging_dir:
            self._write(df, staging_dir)

    def restate(self, dates: Sequence[str], df: DataFrame) -> None:
        """Atomically overwrite the partitions for `dates`. Dates missing from `df` become empty."""
        if invalid_dates := [date_str for date_str in dates if not _is_date(date_str)]:
            raise ValueError(
                f"only real yyyyMMdd dates can be restated, not {invalid_dates}"
            )
        with self.folder.staged(
            _format_version_folder(len(self._editions()))
        ) as staging_dir:
            self._write(df.filter(col("reqdate").isin(list(dates))), staging_dir)
            for date_str in dates:
                self.folder.create(f"{staging_dir}/{PARTITION_COLUMN}={date_str}")

    def read(self) -> DataFrame:
        """Read the latest version of every partition."""
        return self._scan(list(self._partitions().values()))

    def read_date(self, reqdate: str | None) -> DataFrame:
        """Read the rows for `reqdate`, even if null or malformed, scanning only its partition."""
        path = self._partitions().get(reqdate if _is_date(reqdate) else UNDATED)
        return self._scan([path] if path else []).filter(
            col("reqdate").eqNullSafe(reqdate)
        )

    def _write(self, df: DataFrame, name: str) -> None:
        if PARTITION_COLUMN not in df.columns:
            df = repartition_by_date(df)
        df.write.partitionBy(PARTITION_COLUMN).parquet(self.folder / name)

    def _editions(self) -> list[str]:
        return self.folder.names(prefix="edition-")

    def _partitions(self) -> dict[str, str]:
        """Map each date to its partition path in the latest version that contains it."""
        return {
            name.partition("=")[2]: self.folder / f"{version}/{name}"
            for version in self._editions()
            for name in self.folder.names(version, f"{PARTITION_COLUMN}=")
        }

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*map(literal_path, paths), recursiveFileLookup=True)


def _format_version_folder(version: int) -> str:
    return f"edition-{version:08d}"


def _is_date(date_str: str | None) -> bool:
    try:
        return (
            date.fromisoformat(date_str or "").isoformat().replace("-", "") == date_str
        )
    except ValueError:
        return False
