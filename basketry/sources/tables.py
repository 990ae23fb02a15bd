"""The retail source tables: declared types, required columns and readers.

Every source is one table below a data folder, ``<folder>/<name>.parquet``
(a file or a folder of part files).  Raw CSV deliveries are read by
:mod:`basketry.sources.deliveries`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

# The eight retail sources, in the order jobs check and load them.
SOURCE_TABLES = (
    "transaction_data",
    "product",
    "hh_demographic",
    "campaign_table",
    "campaign_desc",
    "coupon",
    "coupon_redempt",
    "causal_data",
)

# Columns each source must carry (exact, case-sensitive), in report order.
REQUIRED_COLUMNS = {
    "transaction_data": ["household_key", "BASKET_ID", "DAY", "PRODUCT_ID", "SALES_VALUE",
                         "WEEK_NO", "STORE_ID", "RETAIL_DISC", "COUPON_DISC"],
    "product": ["PRODUCT_ID", "DEPARTMENT", "BRAND", "COMMODITY_DESC"],
    "hh_demographic": ["household_key", "AGE_DESC", "MARITAL_STATUS_CODE", "INCOME_DESC",
                       "HOMEOWNER_DESC", "HH_COMP_DESC", "HOUSEHOLD_SIZE_DESC",
                       "KID_CATEGORY_DESC"],
    "campaign_table": ["household_key", "CAMPAIGN"],
    "campaign_desc": ["CAMPAIGN", "DESCRIPTION", "START_DAY", "END_DAY"],
    "coupon": ["COUPON_UPC", "DESCRIPTION"],
    "coupon_redempt": ["household_key", "COUPON_UPC", "DAY"],
    "causal_data": ["PRODUCT_ID", "STORE_ID", "WEEK_NO", "DISPLAY", "MAILER"],
}

# Declared column types of every source: ids and keys 64-bit, days and weeks
# 32-bit, money double, codes and descriptions text.
SOURCE_SCHEMAS = {
    "transaction_data": (
        "household_key BIGINT, BASKET_ID BIGINT, DAY INT, PRODUCT_ID BIGINT, QUANTITY INT, "
        "SALES_VALUE DOUBLE, STORE_ID BIGINT, RETAIL_DISC DOUBLE, TRANS_TIME INT, WEEK_NO INT, "
        "COUPON_DISC DOUBLE, COUPON_MATCH_DISC DOUBLE, ingested_at TIMESTAMP"),
    "product": (
        "PRODUCT_ID BIGINT, MANUFACTURER INT, DEPARTMENT STRING, BRAND STRING, "
        "COMMODITY_DESC STRING, SUB_COMMODITY_DESC STRING, CURR_SIZE_OF_PRODUCT STRING"),
    "hh_demographic": (
        "household_key BIGINT, AGE_DESC STRING, MARITAL_STATUS_CODE STRING, INCOME_DESC STRING, "
        "HOMEOWNER_DESC STRING, HH_COMP_DESC STRING, HOUSEHOLD_SIZE_DESC STRING, "
        "KID_CATEGORY_DESC STRING"),
    "campaign_table": "household_key BIGINT, CAMPAIGN INT, DESCRIPTION STRING",
    "campaign_desc": "CAMPAIGN INT, DESCRIPTION STRING, START_DAY INT, END_DAY INT",
    "coupon": "COUPON_UPC BIGINT, DESCRIPTION STRING, PRODUCT_ID BIGINT, CAMPAIGN INT",
    "coupon_redempt": "household_key BIGINT, DAY INT, COUPON_UPC BIGINT, CAMPAIGN INT",
    "causal_data": "PRODUCT_ID BIGINT, STORE_ID BIGINT, WEEK_NO INT, DISPLAY STRING, MAILER STRING",
}

# The seven demographic answers, in the order used for encoding and ordering.
DEMOGRAPHIC_COLUMNS = [
    "AGE_DESC", "MARITAL_STATUS_CODE", "INCOME_DESC", "HOMEOWNER_DESC",
    "HH_COMP_DESC", "HOUSEHOLD_SIZE_DESC", "KID_CATEGORY_DESC",
]


class SourceSchemaError(ValueError):
    """A source table is absent or lacks required columns."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; raise :class:`SourceSchemaError` if absent."""
    path = table_path(data_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise SourceSchemaError(f"source table {name} not found at {path}") from exc
        raise


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(SOURCE_SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast the declared columns of a source to their declared types.

    Columns already of the declared type pass unchanged; other columns are
    kept as they are.  Casts are strict, so a value that does not fit fails
    the job instead of silently turning into NULL.
    """
    schema = declared_schema(name)
    types = {f.name: f.dataType for f in schema.fields}
    cols = []
    for field in df.schema.fields:
        target = types.get(field.name)
        if target is not None and field.dataType != target:
            cols.append(F.col(field.name).cast(target).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
