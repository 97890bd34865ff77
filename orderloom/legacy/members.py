"""Legacy member records."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stage_members(legacy_members: DataFrame) -> DataFrame:
    """Deduplicate members by ``member_id``. Duplicates are redelivered records, so any one can be kept."""
    return legacy_members.drop("synced_at").dropDuplicates(["member_id"])
