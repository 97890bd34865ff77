"""Column and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.session import session_settings
from orderloom.sources.scratch import materialize

MATERIALIZATION_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to a scratch table, with skew join optimization and immediate shuffle file cleanup."""
    with session_settings(df.sparkSession, MATERIALIZATION_CONF):
        return materialize(df, purpose)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id and text columns, cast to the types that downstream tasks expect."""
    return docs.select(
        F.col(id_column).cast("bigint").alias(id_column),
        F.col("text").cast("string").alias("text"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` or its lambdas reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name, appending underscores to ``candidate`` until it is unused in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row and expand its fields into columns, replacing columns with the same names."""
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, F.explode(F.array(struct_expr)))
    return (
        df.drop(*df.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )
