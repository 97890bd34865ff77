"""Store a mart partitioned by bonus period and refresh it by overwriting only the changed partitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.sources import files, scratch

PERIOD = "bonus_period"

# Spark's partition directory name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FULL_PRECISION_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def in_periods(periods: set[date | None]) -> Column:
    """Return a predicate matching the given bonus periods. ``None`` matches a null period."""
    is_listed = F.col(PERIOD).isin(
        sorted(period for period in periods if period is not None)
    )
    return is_listed | F.col(PERIOD).isNull() if None in periods else is_listed


def read_periods(template: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` with the schema of ``template``, or return an empty DataFrame if it is missing."""
    spark = template.sparkSession
    if not files.exists(spark, path):
        return template.limit(0)
    return spark.read.schema(template.schema).parquet(path).select(*template.columns)


def write_periods(
    rows: DataFrame, path: str, keep_other_periods: bool = False
) -> DataFrame:
    """Write rows partitioned by bonus period in overwrite mode, and return the stored table.

    Rebalancing writes one file per small partition and splits large partitions across tasks.
    """
    writer = rows.hint("rebalance", PERIOD).write.mode("overwrite").partitionBy(PERIOD)
    writer.option(
        "partitionOverwriteMode", "dynamic" if keep_other_periods else "static"
    ).parquet(path)
    return read_periods(rows, path)


def _changed_periods(stored: DataFrame, updated: DataFrame) -> dict[date | None, bool]:
    """Map each period whose multiset of rows has changed to whether it still has rows.

    Periods are compared by checksum, summing two 60-bit parts of each row's digest. Only partial aggregates are
    shuffled, and at most one row per calendar month is collected.
    """
    signed = stored.withColumn("_sign", F.lit(-1)).unionByName(
        updated.withColumn("_sign", F.lit(1))
    )
    digest = F.md5(F.to_json(F.struct(*updated.columns), _FULL_PRECISION_OPTIONS))
    digest_parts = (
        F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(19,0)")
        for start in (1, 16)
    )
    first_delta, second_delta = (F.sum(part * F.col("_sign")) for part in digest_parts)
    return dict(
        signed.groupBy(PERIOD)
        .agg(
            ((first_delta != 0) | (second_delta != 0)).alias("_differs"),
            (F.max("_sign") > 0).alias("_has_rows"),
        )
        .filter("_differs")
        .select(PERIOD, "_has_rows")
        .collect()
    )


def refresh_periods(updated: DataFrame, path: str) -> set[date | None]:
    """Sync the table at ``path`` to match ``updated`` and return the periods that were overwritten.

    Files in other partitions are left untouched. Changes are detected by comparing with the stored table, so a
    rerun completes an interrupted refresh. ``updated`` is materialized once, so the same rows are compared
    and written.
    """
    with scratch.working_table(updated, "fresh") as rows:
        changed = _changed_periods(read_periods(rows, path), rows)
        if any(changed.values()):
            write_periods(
                rows.filter(in_periods(set(changed))), path, keep_other_periods=True
            )
    for period in (period for period, has_rows in changed.items() if not has_rows):
        empty_partition = updated.drop(PERIOD).limit(0)
        empty_partition.write.mode("overwrite").parquet(
            f"{path}/{PERIOD}={period or _NULL_PARTITION}"
        )
    return set(changed)
