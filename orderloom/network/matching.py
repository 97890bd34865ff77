"""Fuzzy-match storefront customers without a valid member ID to legacy members.

A *blocking key* (the ``clue`` column) combines any subset of a person's mailbox, phone and street address with,
optionally, their name, from which one character may be deleted. A key that is unique to one member makes that
member a candidate. Ambiguous keys, such as a common name or a household phone, are resolved by more specific
keys; a member is only skipped if every key they share with the customer is ambiguous.
Candidate generation is therefore an equi-join and avoids comparing all customer-member pairs. Candidates are
then scored on all match features, and the best is proposed if it meets the minimum score and is not tied.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, is_true, alias_columns
from orderloom.functions.money import coalesce_zero
from orderloom.functions.text import (
    fold_case_and_accents,
    null_if_empty,
    similarity,
    tag_values,
)
from orderloom.network.identity import normalize_email, normalize_phone
from orderloom.operators.frames import union_all
from orderloom.operators.joins import shuffle_join
from orderloom.sources.scratch import materialize

# Score weight of each match feature. A name adds its full weight if equal, zero if missing or 50% similar, and
# subtracts it if entirely different, so another person with the same address and phone stays below the threshold.
_MATCH_WEIGHTS = {
    "same_mailbox": 4.0,
    "similar_mailbox": 2.0,
    "same_phone": 2.5,
    "same_address": 2.0,
}
_NAME_WEIGHT = 3.0
MIN_SCORE = 4.0

# The value that ``tag_values`` produces for the empty subset of contact fields.
_EMPTY_CONTACT_KEY = ":"


def _normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name and sort its words, so that ``Last, First`` equals ``First Last``."""
    words = F.regexp_extract_all(
        F.translate(fold_case_and_accents(name), "'’", ""), F.lit(r"\p{L}+"), 0
    )
    return null_if_empty(F.array_join(F.sort_array(words), " "))


def _normalize_address(street: ColumnOrName, zip_code: ColumnOrName) -> Column:
    normalized_street = null_if_empty(
        F.regexp_replace(fold_case_and_accents(street), r"[^\p{L}0-9]", "")
    )
    return F.concat(normalized_street, F.lit("/"), F.trim(zip_code))


def _extract_mailbox(email: ColumnOrName) -> Column:
    """Extract the email local part without separators or a ``+`` suffix. It is often stable across providers."""
    return null_if_empty(F.regexp_replace(email, r"[+@].*|[._-]", ""))


def _contact_blocking_keys() -> Column:
    """Return hashed keys for the full email and each subset of non-null contact fields, including the empty subset."""
    contacts = {
        "mailbox": _extract_mailbox("email"),
        "phone": F.col("phone"),
        "address": F.col("address"),
    }
    subsets = (
        subset
        for size in range(len(contacts) + 1)
        for subset in combinations(contacts, size)
    )
    composite_keys = {
        "+".join(subset): F.concat(
            F.lit(""), *(F.concat(contacts[field], F.lit("|")) for field in subset)
        )
        for subset in subsets
    }
    return F.transform(
        tag_values(email=F.col("email"), **composite_keys), lambda key: F.xxhash64(key)
    )


def _has_contact() -> Column:
    return F.col("contact") != F.xxhash64(F.lit(_EMPTY_CONTACT_KEY))


def _explode_contact_keys(people: DataFrame, id_column: str) -> DataFrame:
    return people.select(
        id_column, "name", F.explode(_contact_blocking_keys()).alias("contact")
    )


def _filter_shared_contacts(
    contacts: DataFrame, other_contacts: DataFrame
) -> DataFrame:
    """Keep contacts whose key is also in ``other_contacts``. Every person has the empty key, so it bypasses the join."""
    other_keys = other_contacts.select("contact").distinct()
    shared = shuffle_join(
        contacts.filter(_has_contact()), other_keys, "contact", "left_semi"
    )
    return union_all([contacts.filter(~_has_contact()), shared])


def _build_blocking_keys(contacts: DataFrame, id_column: str) -> DataFrame:
    """Build each person's hashed blocking keys. Names one typo apart share a deletion variant."""
    name = F.col("name")
    deletion_pos = F.col("left_out")
    # Position 0 omits the name from the key; the position after the last character keeps the full name.
    positions = F.sequence(F.lit(0), coalesce_zero(F.length(name) + 1))
    name_variant = F.when(deletion_pos > 0, F.overlay(name, F.lit(""), deletion_pos, 1))
    return (
        contacts.distinct()
        .withColumn("left_out", F.explode(positions))
        .filter((deletion_pos > 0) | _has_contact())
        .select(id_column, F.xxhash64("contact", name_variant).alias("clue"))
    )


def _member_records(legacy_members: DataFrame, legacy_orders: DataFrame) -> DataFrame:
    """Return each member's name with every distinct set of contact details from their profile and orders."""
    profiles = legacy_members.select(
        "member_id",
        *alias_columns(
            name=_normalize_name("member_name"), email=normalize_email("email_address")
        ),
    )
    order_contacts = legacy_orders.select(
        "member_id",
        *alias_columns(
            email=normalize_email("email_address"),
            phone=normalize_phone("ship_to_phone"),
            address=_normalize_address("ship_to_address_1", "ship_to_zip"),
        ),
    )
    order_records = shuffle_join(
        order_contacts.distinct(), profiles.drop("email"), "member_id", "inner"
    )
    return union_all([profiles.withColumn("is_own", F.lit(True)), order_records])


def _find_unmatched_customers(
    members: DataFrame, legacy_members: DataFrame
) -> DataFrame:
    return shuffle_join(members, legacy_members, "member_id", "left_anti").select(
        "customer_id",
        *alias_columns(
            name=_normalize_name(F.concat_ws(" ", "first_name", "last_name")),
            email=normalize_email("email"),
            phone=normalize_phone("phone"),
            address=_normalize_address("address_1", "zip"),
        ),
    )


def _generate_candidates(customers: DataFrame, member_records: DataFrame) -> DataFrame:
    customer_contacts = _explode_contact_keys(customers, "customer_id")
    # Contact keys that no customer has cannot produce a candidate, so drop them before exploding name variants.
    unique_keys = (
        _build_blocking_keys(
            _filter_shared_contacts(
                _explode_contact_keys(member_records, "member_id"), customer_contacts
            ),
            "member_id",
        )
        .groupBy("clue")
        .agg(
            *alias_columns(
                member_id=F.min("member_id"),
                is_telling=F.min("member_id") == F.max("member_id"),
            )
        )
        .filter("is_telling")
    )
    candidates = shuffle_join(
        _build_blocking_keys(customer_contacts, "customer_id"),
        unique_keys,
        "clue",
        "inner",
    )
    return shuffle_join(
        candidates.select("customer_id", "member_id").distinct(),
        customers,
        "customer_id",
        "inner",
    )


def _score_candidates(candidates: DataFrame, member_records: DataFrame) -> DataFrame:
    profiles = member_records.filter("is_own").select(
        "member_id", *alias_columns(member_name="name", member_email="email")
    )
    pairs = shuffle_join(candidates, profiles, "member_id")
    for field in ("email", "address", "phone"):
        known_values = member_records.groupBy("member_id", field).agg(
            F.lit(True).alias(f"same_{field}")
        )
        pairs = shuffle_join(pairs, known_values, ["member_id", field]).fillna(
            False, subset=[f"same_{field}"]
        )
    customer_mailbox = _extract_mailbox("email")
    member_mailbox = _extract_mailbox("member_email")
    same_mailbox = F.col("same_email") | is_true(customer_mailbox == member_mailbox)
    is_variant = (
        customer_mailbox.endswith(member_mailbox)
        | member_mailbox.endswith(customer_mailbox)
        | (F.levenshtein(customer_mailbox, member_mailbox, 1) == 1)
    )
    features = {
        "name_similarity": similarity("name", "member_name"),
        "same_mailbox": same_mailbox,
        "similar_mailbox": is_true(is_variant) & ~same_mailbox,
    }
    # Do not penalize an account that has only the first or last part of the full name.
    is_partial_name = F.col("member_name").contains(F.col("name")) | F.col(
        "name"
    ).contains(F.col("member_name"))
    name_agreement = coalesce_zero(
        F.greatest(2 * F.col("name_similarity") - 1, F.when(is_partial_name, 0.0))
    )
    score = sum(
        (
            F.col(feature).cast("int") * weight
            for feature, weight in _MATCH_WEIGHTS.items()
        ),
        name_agreement * _NAME_WEIGHT,
    )
    return pairs.withColumns(features).select(
        "customer_id",
        "member_id",
        F.round(score, 6).alias("score"),
        "name_similarity",
        *_MATCH_WEIGHTS,
    )


def propose_member_matches(
    members: DataFrame,
    legacy_members: DataFrame,
    legacy_orders: DataFrame,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return one row per customer with a missing or unknown member ID, with the proposed match and its features.

    All columns except ``customer_id`` are null when no match is proposed.
    """
    member_records = materialize(
        _member_records(legacy_members, legacy_orders), "member-records"
    )
    customers = materialize(
        _find_unmatched_customers(members, legacy_members), "unidentified"
    )
    # A customer has at most one candidate per blocking key, so the window partitions stay small.
    score_window = Window.partitionBy("customer_id").orderBy(F.desc("score"))
    is_unique_best = (F.row_number().over(score_window) == 1) & (
        F.lead("score", 1, -1.0).over(score_window) < F.col("score")
    )
    matches = (
        _score_candidates(
            _generate_candidates(customers, member_records), member_records
        )
        .withColumn("stands_alone", is_unique_best)
        .filter(F.col("stands_alone") & (F.col("score") >= min_score))
        .drop("stands_alone")
    )
    return shuffle_join(customers.select("customer_id"), matches, "customer_id")
