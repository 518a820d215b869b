"""Column names and schemas for log records, the parsed log table and report documents."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 46 comma-separated fields of a log line, in wire order.
LOG_FIELDS = tuple("""
    sessionid advertisersid adorderid adcreativeid adplatformproviderid sdkversionnumber
    adplatformkey putinmodeltype requestmode adprice adppprice requestdate ip appid appname uuid
    device client osversion density pw ph lng lat provincename cityname ispid ispname
    networkmannerid networkmannername iseffective isbilling adspacetype adspacetypename devicetype
    processnode apptype district paymode isbid bidprice winprice iswin cur rate cnywinprice
    """.split())

# The 12 derived columns of the log table, in table order.
DERIVED_COLUMNS = {
    "isshow": IntegerType(),
    "isclick": IntegerType(),
    "istakebid": IntegerType(),
    "issuccessbid": IntegerType(),
    "reqdate": StringType(),
    "reqhour": StringType(),
    "independentaudience": IntegerType(),
    "independentaudienceclickaudience": IntegerType(),
    "payment": DoubleType(),
    "cost": DoubleType(),
    "newaudience": IntegerType(),
    "newclickaudience": IntegerType(),
}

# The 13 keys of a report document, spelled as consumers of the document store expect them.
DOCUMENT_KEYS = (
    "AdvertisersID",
    "ADOrderID",
    "ADCreativeID",
    "ReqDate",
    "ReqHour",
    "IsShowSum",
    "IsClickSum",
    "IsTakeBidSum",
    "IsSuccessBidSum",
    "PaymentSum",
    "costSum",
    "IndependentAudienceSum",
    "IndependentAudienceclickAudienceSum",
)

ORDER_KEYS = ("advertisersid", "adorderid")
AD_KEYS = (*ORDER_KEYS, "adcreativeid")
GROUP_KEYS = (*AD_KEYS, "reqdate", "reqhour")
SUM_COLUMNS = tuple(key.lower() for key in DOCUMENT_KEYS[len(GROUP_KEYS) :])
MONEY_SUM_COLUMNS = ("paymentsum", "costsum")
MEASURES = tuple(name.removesuffix("sum") for name in SUM_COLUMNS)
NEW_AUDIENCE_FLAGS = {"show": "newaudience", "click": "newclickaudience"}

LINE_ID = ("file_name", "line_no")
MESSAGE_ID = ("topic", "partition_no", "msg_offset")
MESSAGE_ID_SCHEMA = "topic string, partition_no bigint, msg_offset bigint"
INVALID_LINE_SCHEMA = "line string, field_count int, reason string"

LOG_TABLE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in LOG_FIELDS]
    + [StructField(name, data_type) for name, data_type in DERIVED_COLUMNS.items()]
)
DOCUMENT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in GROUP_KEYS]
    + [
        StructField(name, DoubleType() if name in MONEY_SUM_COLUMNS else LongType())
        for name in SUM_COLUMNS
    ]
)


def to_ddl(schema: StructType) -> str:
    """Convert a schema to a DDL string for composing table schemas."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


def build_string_ddl(column_names: Iterable[str]) -> str:
    """Build a DDL schema in which every column has string type."""
    return ", ".join(f"{name} string" for name in column_names)


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{ddl}>>)) LIMIT 0")


def require_schema(df: DataFrame, schema: StructType) -> None:
    """Raise ValueError unless `df` has exactly the column names, order and types of `schema`."""
    if to_ddl(df.schema) != to_ddl(schema):
        raise ValueError(
            f"expected columns ({to_ddl(schema)}) but found ({to_ddl(df.schema)})"
        )
