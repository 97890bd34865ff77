"""Load CSV extracts of legacy orders, quarantining rows that downstream jobs could not date or classify."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orderloom.functions.dates import combine_date_and_time, parse_period
from orderloom.legacy.orders import SHIP_TO_FIELDS, is_refund
from orderloom.operators.frames import cached
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.scratch import write_tables

# The extract's dialect: a header, RFC 4180 quoting, an unquoted empty field for null and "" for an empty string.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Spark reads both quoted and unquoted empty fields as null unless nullValue is a non-empty string.
_READ_OPTIONS = {
    "multiLine": True,
    "nullValue": "\0",
    "emptyValue": "",
    "enforceSchema": False,
}

_RAW_RECORD = "raw_record"


class LoadedExtract(NamedTuple):
    """The output tables. ``quarantine`` adds ``reject_reason`` and, for malformed rows, the ``raw_record``."""

    legacy_orders: DataFrame
    quarantine: DataFrame


def extract_schema() -> StructType:
    """Return the extract schema: the raw table's columns, with ``ship_to`` flattened into ``ship_to_*``."""
    fields = []
    for field in StructType.fromDDL(SCHEMAS["legacy_orders"]):
        if isinstance(field.dataType, StructType):
            fields += [
                StructField(f"{field.name}_{subfield.name}", subfield.dataType)
                for subfield in field.dataType
            ]
        else:
            fields.append(field)
    return StructType(fields)


def _reject_reason() -> Column:
    return (
        F.when(F.col(_RAW_RECORD).isNotNull(), "malformed")
        .when(F.col("order_number").isNull(), "no_number")
        .when(F.col("order_source").isNull(), "no_source")
        .when(parse_period("bonus_period").isNull(), "bad_period")
        .when(
            combine_date_and_time("entry_date", "entry_time").isNull(), "bad_entry_time"
        )
        .when(F.col("total_invoice").isNull(), "no_total")
        .when(is_refund() & F.col("original_order").isNull(), "no_original")
    )


def load_extract(
    spark: SparkSession, extract_dir: str, target_dir: str
) -> LoadedExtract:
    """Write valid rows, in the raw table's schema, and rejected rows as two tables under ``target_dir``.

    A header mismatch fails the load. Fields may contain line breaks, so files are not splittable and each
    is read by a single task: deliver large extracts as many files.
    """
    reader = spark.read.schema(extract_schema().add(_RAW_RECORD, "string"))
    parsed = reader.options(
        **CSV_DIALECT, **_READ_OPTIONS, columnNameOfCorruptRecord=_RAW_RECORD
    ).csv(extract_dir)
    address_columns = [
        F.col(f"ship_to_{field}").alias(field) for field in SHIP_TO_FIELDS
    ]
    columns = StructType.fromDDL(SCHEMAS["legacy_orders"]).names
    validated = parsed.withColumn(
        "ship_to",
        F.when(F.coalesce(*address_columns).isNotNull(), F.struct(*address_columns)),
    ).select(*columns, _reject_reason().alias("reject_reason"), _RAW_RECORD)
    is_valid = F.col("reject_reason").isNull()
    with cached(validated):
        outputs = LoadedExtract(
            validated.filter(is_valid).select(*columns), validated.filter(~is_valid)
        )
        return LoadedExtract(**write_tables(spark, outputs._asdict(), target_dir))
