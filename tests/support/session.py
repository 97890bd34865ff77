"""The local Spark session shared by the tests."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from orderloom.session import build_session


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a small local session with its checkpoint and warehouse directories under ``base_dir``.

    The session uses a non-UTC time zone with daylight saving time, so jobs that depend on the session time zone fail.
    """
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.session.timeZone": "America/Denver",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)
