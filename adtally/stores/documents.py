"""Export report documents to a document store, through a connector or as JSON Lines."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    regexp_extract,
    sha2,
    to_json,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from adtally.schema import DOCUMENT_KEYS, DOCUMENT_SCHEMA, GROUP_KEYS, SUM_COLUMNS
from adtally.stores.files import Folder

EXPORT_SCHEMA = StructType(
    [StructField("_id", LongType())]
    + [StructField(key, DOCUMENT_SCHEMA[key.lower()].dataType) for key in DOCUMENT_KEYS]
)

_FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet", "xml")


@dataclass(frozen=True)
class DocumentSink:
    """A document sink defined by a Spark data source format, such as `mongodb`, and its options.

    A document's `_id` is `JOB/SOURCE/DIGEST`, where the digest hashes its batch id and group keys.
    This makes retries after a crash idempotent for stores that upsert by id. File formats cannot
    upsert, so each batch is instead committed once, to the folder `batch_id=ID` under `path`.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format.lower() in _FILE_FORMATS and "path" not in self.options:
            raise ValueError(
                f"a sink of the format {self.format} needs the option path"
            )

    def send(self, batch_id: str, df: DataFrame) -> None:
        """Write documents to the sink. `df` must include the `job` and `source` columns."""
        digest = sha2(to_json(array(lit(batch_id), *GROUP_KEYS)), 256)
        export_df = _to_export_format(df, concat_ws("/", "job", "source", digest))
        writer = export_df.write.format(self.format).options(**self.options)
        if self.format.lower() not in _FILE_FORMATS:
            writer.mode("append").save()
            return
        folder = Folder(df.sparkSession, self.options["path"])
        batch_dir = f"batch_id={batch_id}"
        if not folder.exists(batch_dir):
            with folder.staged(batch_dir) as staging_dir:
                writer.option("path", folder / staging_dir).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents in the sink with the store's column names, plus `job` and `source`."""
        schema = StructType(
            [StructField("_id", StringType()), *EXPORT_SCHEMA.fields[1:]]
        )
        sink_df = (
            spark.read.format(self.format).options(**self.options).schema(schema).load()
        )
        job, source = (
            regexp_extract("_id", r"(?s)(.*?)/(.*)/", group) for group in (1, 2)
        )
        return sink_df.select(job, source, *DOCUMENT_KEYS).toDF(
            "job", "source", *GROUP_KEYS, *SUM_COLUMNS
        )


def export_documents(df: DataFrame, path: str, now: datetime | None = None) -> str:
    """Export documents to a `yyyyMMddHHmm` subfolder of `path` and return that subfolder's path.

    The export is committed only after it is read back and its row count matches the input.
    """
    spark = df.sparkSession
    folder = Folder(spark, path)
    timestamp = (now or datetime.now(UTC)).strftime("%Y%m%d%H%M")
    with folder.staged(timestamp) as staging_dir:
        _to_export_format(df, col("doc_id")).write.json(
            folder / staging_dir, ignoreNullFields=False
        )
        expected = df.count()
        actual = read_export(spark, folder / staging_dir).count()
        if expected != actual:
            raise RuntimeError(
                f"the store has {expected} documents but the export has {actual}"
            )
    return folder / timestamp


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with the store's column names, failing on any malformed line."""
    export_df = spark.read.json(path, schema=EXPORT_SCHEMA, mode="FAILFAST")
    return export_df.toDF("doc_id", *DOCUMENT_SCHEMA.names)


def _to_export_format(df: DataFrame, document_id: Column) -> DataFrame:
    columns = [col(key.lower()).alias(key) for key in DOCUMENT_KEYS]
    return df.select(document_id.alias("_id"), *columns)
