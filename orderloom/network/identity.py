"""Cluster accounts from both systems that share a member ID, email address or phone number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, alias_columns
from orderloom.functions.money import coalesce_zero
from orderloom.functions.text import (
    ascii_lower,
    extract_digits,
    null_if_empty,
    tag_values,
)
from orderloom.operators.components import find_connected_components
from orderloom.operators.joins import skew_join
from orderloom.sources.scratch import materialize
from orderloom.systems import union_systems

_MIN_PHONE_DIGITS = 7


def normalize_email(email: ColumnOrName) -> Column:
    """Trim and lowercase an email address, returning null if the result is empty."""
    return null_if_empty(ascii_lower(F.trim(email)))


def normalize_phone(phone: ColumnOrName) -> Column:
    """Extract the digits of a phone number, returning null if there are too few to identify a person."""
    digits = extract_digits(phone)
    return F.when(F.length(digits) >= _MIN_PHONE_DIGITS, digits)


def cluster_accounts(members: DataFrame, legacy_members: DataFrame) -> DataFrame:
    """Label each account with its cluster's minimum account and size. Legacy accounts sort first."""
    accounts = union_systems(
        members.select(
            F.col("customer_id").alias("account_id"), "member_id", "email", "phone"
        ),
        legacy_members.select(
            "member_id", *alias_columns(account_id="member_id", email="email_address")
        ),
    )
    tokens = tag_values(
        member=F.col("member_id"),
        email=normalize_email("email"),
        phone=normalize_phone("phone"),
    )
    accounts = materialize(
        accounts.select(
            *alias_columns(node=F.struct("source", "account_id"), tokens=tokens)
        ),
        "accounts",
    )
    components = find_connected_components(
        accounts.select("node", F.explode("tokens").alias("token"))
    )
    non_root_counts = components.groupBy("component").agg(
        F.count("*").alias("followers")
    )
    clustered = accounts.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    return skew_join(clustered, non_root_counts, "component").select(
        "node.source",
        "node.account_id",
        *alias_columns(
            cluster_source="component.source",
            cluster_id="component.account_id",
            cluster_size=coalesce_zero("followers") + 1,
        ),
    )
