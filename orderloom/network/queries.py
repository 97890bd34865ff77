"""Entry points for member network jobs that read from a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.network import identity, matching, sponsors
from orderloom.plans.views import Views
from orderloom.reports.queries import member_period_volume


def sponsor_tree_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each member's position in the sponsor tree, flagging members in or below a cycle."""
    return sponsors.tree_levels(Views.read(spark, source_dir).legacy_members)


def nearest_distributor_upline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each member's nearest upline distributor, skipping consumers, affiliates and terminated members."""
    return sponsors.distributor_uplines(Views.read(spark, source_dir).legacy_members)


def downline_volume(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Roll qualifying volume up the sponsor tree per bonus period, using stored marts if ``warehouse`` is given."""
    members = Views.read(spark, source_dir).legacy_members
    return sponsors.downline_volumes(
        members, member_period_volume(spark, source_dir, warehouse)
    )


def member_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster the storefront and legacy accounts that belong to the same person or household."""
    views = Views.read(spark, source_dir)
    return identity.cluster_accounts(views.members, views.legacy_members)


def member_fuzzy_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propose a legacy member match for each storefront customer without a valid member ID."""
    views = Views.read(spark, source_dir)
    return matching.propose_member_matches(
        views.members, views.legacy_members, views.legacy_orders
    )
