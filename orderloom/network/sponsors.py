"""Traversals of the legacy member sponsor tree, which may be very deep and may contain cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import alias_columns
from orderloom.operators.hierarchy import climb, find_cycle_nodes, subtree_sums
from orderloom.operators.joins import skew_join

_DISTRIBUTOR = "D"


def _build_hierarchy(members: DataFrame) -> DataFrame:
    """Convert staged members to ``node``/``parent`` rows. Self-sponsored members get a null parent."""
    return members.select(
        "member_status",
        *alias_columns(node="member_id", parent=F.nullif("sponsor_id", "member_id")),
    )


def tree_levels(members: DataFrame) -> DataFrame:
    """Return each member's root, depth and leg (ancestor directly below the root), or flag them as in or below a cycle."""
    nodes = _build_hierarchy(members)
    known_parents = nodes.select(*alias_columns(parent="node", has_sponsor=F.lit(True)))
    paths = climb(
        skew_join(nodes, known_parents, "parent").withColumn(
            "is_stop", F.isnull("has_sponsor")
        )
    )
    is_rooted = F.col("finished")
    is_root = F.col("target").isNull()
    return paths.join(
        find_cycle_nodes(paths).withColumn("in_loop", F.lit(True)), "node", "left"
    ).select(
        *alias_columns(
            member_id="node",
            placement=F.when(is_rooted, "rooted")
            .when(F.col("in_loop"), "in_loop")
            .otherwise("below_loop"),
            root_id=F.when(is_rooted, F.coalesce("target", "node")),
            leg_id=F.when(is_rooted & ~is_root, F.col("via")),
            depth=F.when(is_root, 0).when(is_rooted, F.col("steps")).cast("int"),
        )
    )


def distributor_uplines(members: DataFrame) -> DataFrame:
    """Find each member's nearest upline distributor. A member in a cycle is never their own upline."""
    paths = climb(
        _build_hierarchy(members).withColumn(
            "is_stop", F.col("member_status") == _DISTRIBUTOR
        )
    )
    has_upline = F.col("finished") & (F.col("target") != F.col("node"))
    return paths.select(
        *alias_columns(
            member_id="node",
            upline_id=F.when(has_upline, F.col("target")),
            distance=F.when(has_upline, F.col("steps")).cast("int"),
        )
    )


def downline_volumes(members: DataFrame, volumes: DataFrame) -> DataFrame:
    """Roll volumes up the tree per member and bonus period. Members in or below a cycle accrue no volume."""
    amounts = volumes.select(
        "bonus_period", *alias_columns(node="member_id", amount="pv_cents")
    )
    return subtree_sums(_build_hierarchy(members), amounts, by="bonus_period").select(
        F.col("node").alias("member_id"),
        "bonus_period",
        *alias_columns(
            own_pv_cents="own",
            first_level_pv_cents="children",
            downline_pv_cents="descendants",
            active_downline="descendant_rows",
        ),
    )
