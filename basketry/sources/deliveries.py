"""Raw CSV deliveries of the sources: typed rows, and whole rows that don't fit.

A delivery is ``<folder>/<table>.csv``, one file or a folder of files with a header
each.  Quotes inside quoted fields are doubled, an empty field is NULL and ``""`` is
empty text.  Quoted fields may hold line breaks, so Spark reads every file in one
task: deliver large tables as many files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from basketry.sources.checks import missing_columns
from basketry.sources.tables import SourceSchemaError, declared_schema

ORIGINAL = "original_text"
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_delivery(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows of one delivered table with their declared types, and ``original_text``.

    That column holds the record as it was delivered where a value doesn't fit its
    type, else NULL.  Columns that aren't declared stay text.  Raises
    :class:`SourceSchemaError` if the file or a required column is missing.
    """
    path = f"{folder.rstrip('/')}/{name}.csv"
    # Spark reads quoted empty fields as this text, which no delivery can hold by chance.
    empty = uuid.uuid4().hex
    reader = spark.read.options(**CSV_FORMAT, multiLine=True, emptyValue=empty)
    try:
        header = reader.csv(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise SourceSchemaError(f"source table {name} not found at {path}") from exc
        raise
    if missing := missing_columns(header, name):
        raise SourceSchemaError(f"missing required columns: {name}: {', '.join(missing)}")
    declared = {field.name: field for field in declared_schema(name)}
    fields = [declared.get(column, StructField(column, StringType())) for column in header.columns]
    rows = (reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=ORIGINAL, enforceSchema=False)
            .schema(StructType([*fields, StructField(ORIGINAL, StringType())])).csv(path))
    return rows.select(*[F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name)).alias(f.name)
                         if f.dataType == StringType() else f.name for f in fields], ORIGINAL)
