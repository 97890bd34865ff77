"""Tests for the sponsor tree and account identity clusters. All personal data is synthetic."""

from datetime import date

import pytest

from orderloom.network import queries
from tests.support.comparison import collect_sorted_rows, values
from tests.support.rows import write_sources

# Member ID -> (sponsor ID, status): a chain rooted at 1, two more roots, and a 7-8 cycle with descendant 9.
MEMBERS = {
    1: (None, "D"),
    2: (1, None),
    3: (2, "d"),
    4: (3, "C"),
    5: (5, "D"),
    6: (99, "C"),
    7: (8, "D"),
    8: (7, "C"),
    9: (8, "C"),
}


@pytest.fixture(scope="module")
def tree_dir(spark, tmp_path_factory):
    volumes = [(1, 1), (2, 2), (4, 4), (4, None), (9, 50), (99, 50)]
    return write_sources(
        tmp_path_factory.mktemp("tree"),
        legacy_members=[
            {"member_id": n, "sponsor_id": sponsor, "member_status": status}
            for n, (sponsor, status) in [*MEMBERS.items()] * 2
        ],
        legacy_orders=[
            {"order_number": n, "member_id": member, "price_2": pv}
            for n, (member, pv) in enumerate(volumes)
        ],
    )


def test_tree_levels_resolve_roots_and_flag_cycles(spark, tree_dir):
    assert collect_sorted_rows(queries.sponsor_tree_levels(spark, tree_dir)) == [
        (1, "rooted", 1, None, 0),
        (2, "rooted", 1, 2, 1),
        (3, "rooted", 1, 2, 2),
        (4, "rooted", 1, 2, 3),
        (5, "rooted", 5, None, 0),
        (6, "rooted", 6, None, 0),
        (7, "in_loop", None, None, None),
        (8, "in_loop", None, None, None),
        (9, "below_loop", None, None, None),
    ]


def test_nearest_upline_excludes_self(spark, tree_dir):
    uplines = {2: (1, 1), 3: (1, 2), 4: (1, 3), 8: (7, 1), 9: (7, 2)}
    expected = [(member, *uplines.get(member, (None, None))) for member in MEMBERS]
    assert (
        collect_sorted_rows(queries.nearest_distributor_upline(spark, tree_dir))
        == expected
    )


def test_volume_rolls_up_through_members_without_orders(spark, tree_dir):
    volumes = queries.downline_volume(spark, tree_dir)
    assert set(values(volumes, "bonus_period")) == {date(2021, 3, 1)}
    assert collect_sorted_rows(volumes.drop("bonus_period")) == [
        (1, 100, 200, 600, 2),
        (2, 200, 0, 400, 1),
        (3, 0, 400, 400, 1),
        (4, 400, 0, 0, 0),
    ]


def test_accounts_are_linked_transitively_by_id_email_and_valid_phone(spark, sources):
    contacts = {
        1: (" A@x.test", None),
        2: ("a@X.test", "555-0100"),
        3: ("", "(555) 0100"),
        4: (" ", "550100"),
        5: (None, "550100"),
    }
    source_dir = sources(
        store_customers=[
            {"id": n, "email": email, "phone": phone}
            for n, (email, phone) in contacts.items()
        ],
        store_metafields=[
            {"id": 1, "owner_id": 3, "meta_key": "LegacyID", "meta_value": "70"}
        ],
        legacy_members=[
            {"member_id": 70},
            {"member_id": 70},
            {"member_id": 4, "email_address": ""},
        ],
    )
    assert collect_sorted_rows(queries.member_identity_clusters(spark, source_dir)) == [
        ("legacy", 4, "legacy", 4, 1),
        ("legacy", 70, "legacy", 70, 4),
        ("storefront", 1, "legacy", 70, 4),
        ("storefront", 2, "legacy", 70, 4),
        ("storefront", 3, "legacy", 70, 4),
        ("storefront", 4, "storefront", 4, 1),
        ("storefront", 5, "storefront", 5, 1),
    ]
