"""Tests for fuzzy matching of unlinked customers to legacy members. All personal data is synthetic."""

from pyspark.sql import functions as F

from orderloom.network.matching import propose_member_matches
from orderloom.network.queries import member_fuzzy_matching
from orderloom.plans.views import Views
from tests.support.comparison import physical_plan, values


def customer(customer_id, name, email=None, street=None, phone=None):
    first_name, _, last_name = name.partition(" ")
    address = {"address_1": street, "zip": "00001", "is_default": True}
    contact = {"email": email, "phone": phone, "addresses": [address]}
    return {
        "id": customer_id,
        "first_name": first_name,
        "last_name": last_name,
        **contact,
    }


def test_match_requires_similar_name_and_shared_contact_details(spark, sources):
    members = [
        (1, "Ørquill, Zélda", "Z.Orquill@old.test "),
        (2, "Tam Varnholt", None),
        (3, "Pat Common", "none@shop.test"),
        (4, "Pat Common", "none@shop.test"),
        (5, "Sam Usual", None),
        (6, "Sam Usual", None),
        (7, "Robin Housemate", None),
    ]
    shipments = [
        (2, "12 Elm St.", "(555) 010-0002"),
        (3, "3 Oak Way", None),
        (4, "4 Oak Way", None),
    ]
    shipments += [(5, "5 Ash Row", "555-010-0005"), (7, "5 Ash Row", "555-010-0005")]
    expected = [
        (customer(11, "zelda Orquill", "zorquill+shop@new.test"), 1),
        (customer(12, "Zelda Orqiull", "z.orquill@old.test"), 1),
        (customer(13, "Tam Varnhol", street="12 elm st", phone="555-010-0002"), 2),
        (customer(14, "Pat Common", "none@shop.test", street="4 Oak Way"), 4),
        (customer(15, "Pat Common", "none@shop.test"), None),
        (customer(16, "Tam Varnholt", "someone.else@new.test"), None),
        (customer(17, "Quincy Lodger", street="12 Elm St", phone="5550100002"), None),
        ({"id": 18}, None),
        (customer(20, "Sam Usal", street="5 Ash Row", phone="555-010-0005"), 5),
    ]
    source_dir = sources(
        legacy_members=[
            {"member_id": n, "member_name": name, "email_address": email}
            for n, name, email in members
        ],
        legacy_orders=[
            {
                "order_number": n,
                "member_id": n,
                "ship_to": {"address_1": street, "zip": "00001", "phone": phone},
            }
            for n, street, phone in shipments
        ],
        store_customers=[row for row, _ in expected] + [customer(19, "Tam Varnholt")],
        store_metafields=[
            {"id": 1, "owner_id": 19, "meta_key": "LegacyID", "meta_value": "2"},
            {"id": 2, "owner_id": 11, "meta_key": "LegacyID", "meta_value": "999"},
        ],
    )
    matches = member_fuzzy_matching(spark, source_dir)
    assert values(matches, "customer_id", "member_id") == [
        (row["id"], member_id) for row, member_id in expected
    ]


def test_blocking_keys_are_not_broadcast_even_for_small_inputs(spark, sources):
    source_dir = sources(
        legacy_members=[
            {
                "member_id": 1,
                "member_name": "Tam Varnholt",
                "email_address": "tam@old.test",
            }
        ],
        store_customers=[customer(11, "Tam Varnholt", "tam@new.test")],
    )
    matches = member_fuzzy_matching(spark, source_dir)
    assert "Broadcast" not in physical_plan(matches)
    assert [(row.customer_id, row.member_id) for row in matches.collect()] == [(11, 1)]
    assert "Broadcast" not in physical_plan(matches)


def test_recovers_masked_member_ids_with_high_precision_and_recall(
    spark, large_sample_dir
):
    views = Views.read(spark, large_sample_dir)
    linked_customers = views.members.join(
        views.legacy_members, "member_id", "left_semi"
    )
    true_ids = dict(values(linked_customers, "customer_id", "member_id"))
    # Customers linked to held-out members have no true match, so any match for them is a false positive.
    remaining_members = views.legacy_members.filter(F.col("member_id") % 4 != 0)
    matchable_count = sum(member_id % 4 != 0 for member_id in true_ids.values())

    masked = linked_customers.withColumn("member_id", F.lit(None).cast("bigint"))
    matches = propose_member_matches(
        masked, remaining_members, views.legacy_orders
    ).dropna(subset=["member_id"])

    hits = [
        true_ids[customer_id] == member_id
        for customer_id, member_id in values(matches, "customer_id", "member_id")
    ]
    assert sum(hits) / len(hits) > 0.98
    assert sum(hits) / matchable_count > 0.95
