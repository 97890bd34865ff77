"""Compare distributed operators with brute-force implementations on random data skewed by one hot key."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from orderloom.operators.components import find_connected_components
from orderloom.operators.cooccurrence import find_frequent_pairs
from orderloom.operators.hierarchy import climb, find_cycle_nodes, subtree_sums
from orderloom.operators.sequences import (
    find_successors_within,
    exclusive_prefix_totals,
    collapse_runs,
    with_descending_rank,
    with_row_number,
)
from orderloom.session import session_settings
from orderloom.sources.scratch import materialize
from tests.support.comparison import values


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def table(spark):
    return lambda rows, schema: materialize(
        spark.createDataFrame(rows, schema).coalesce(2), "test"
    )


@pytest.fixture
def events(rng):
    """Return sorted (key, timestamp, id, value) rows with many ties and many timestamps on hour boundaries."""
    start = datetime(2023, 3, 12)
    return sorted(
        (
            rng.choice([0, rng.randint(1, 30)]),
            start + timedelta(minutes=5 * rng.randint(0, 300)),
            n,
            rng.choice("aaab"),
        )
        for n in range(600)
    )


@pytest.fixture
def many_segments(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    with session_settings(spark, settings):
        yield


EVENT_SCHEMA = "key int, at timestamp_ntz, id int, value string"


def test_exclusive_prefix_totals_across_segments(table, rng):
    rows = [
        (rng.choice([0, 0, 1, 2]), rng.randint(-40, 40), rng.choice([None, 1, 5]))
        for _ in range(200)
    ]
    expected = set()
    for key, position, _ in rows:
        preceding = [
            value for k, p, value in rows if k == key and p < position and value
        ]
        expected.add((key, position, sum(preceding) if preceding else None))
    totals = exclusive_prefix_totals(
        table(rows, "k int, p int, v int"),
        ["k"],
        "p",
        F.sum,
        F.col("v"),
        "before",
        segment_bits=2,
    )
    assert values(totals, "k", "p", "before") == sorted(expected)


def test_tied_values_get_same_rank(table, rng):
    amounts = [rng.choice([0, 0, rng.randint(-50_000, 50_000)]) for _ in range(200)] + [
        2**63 - 1,
        -(2**63),
    ]
    ranked = with_descending_rank(
        table([(amount,) for amount in amounts], "amount bigint"), "amount", "rank"
    )
    assert values(ranked, "amount", "rank") == sorted(
        (a, 1 + sum(b > a for b in amounts)) for a in amounts
    )


@pytest.mark.usefixtures("many_segments")
def test_row_numbers_continue_across_partitions(table, events):
    expected = [
        (row[2], n)
        for _, rows in groupby(events, lambda row: row[0])
        for n, row in enumerate(rows, start=1)
    ]
    assert values(
        with_row_number(table(events, EVENT_SCHEMA), "key", ["at", "id"], "n"),
        "id",
        "n",
    ) == sorted(expected)


@pytest.mark.usefixtures("many_segments")
def test_rows_with_same_key_and_timestamp_are_spread_across_partitions(table):
    skewed = table(
        [(0, datetime(2023, 3, 12), n, "a") for n in range(1200)], EVENT_SCHEMA
    )
    actual = find_successors_within(
        skewed, ["key"], "at", "id", timedelta(0)
    ).withColumn("task", F.spark_partition_id())
    assert values(actual, "id", "previous_id") == [(n + 1, n) for n in range(1199)]
    assert max(Counter(values(actual, "task")).values()) < 600


@pytest.mark.usefixtures("many_segments")
@pytest.mark.parametrize("within", [timedelta(minutes=10), timedelta(hours=3)])
def test_finds_successors_within_interval(table, events, within):
    expected = [
        (row[2], previous[2], row[1] - previous[1])
        for previous, row in pairwise(events)
        if previous[0] == row[0] and row[1] - previous[1] <= within
    ]
    actual = find_successors_within(
        table(events, EVENT_SCHEMA), ["key"], "at", "id", within
    )
    assert values(actual, "id", "previous_id", "gap") == sorted(expected)


@pytest.mark.usefixtures("many_segments")
def test_collapses_runs_of_equal_values(table, events):
    expected = []
    for key, history in groupby(events, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(history, lambda row: row[3])]
        for run_number, (run, next_run) in enumerate(pairwise([*runs, None]), start=1):
            expected.append(
                (
                    key,
                    run_number,
                    run[0][3],
                    run[0][1],
                    next_run and next_run[0][1],
                    len(run),
                )
            )
    actual = collapse_runs(table(events, EVENT_SCHEMA), "key", "at", ["id"], "value")
    assert values(actual, *actual.columns) == expected


@pytest.fixture
def parents(rng):
    """Return a parent map with a deep chain, a wide star, an orphaned chain and two cycles, one with a long tail."""
    chain = {0: None} | {node: node - 1 for node in range(1, 20)}
    star = {node: rng.choice([0, 0, rng.randrange(node)]) for node in range(20, 80)}
    orphans = {80: 999, 81: 80}
    cycles = {90: 91, 91: 90, 100: 102} | {node: node - 1 for node in range(101, 260)}
    return chain | star | orphans | cycles


def get_ancestors(parents, node):
    """Return a node's ancestors, nearest first, traversing any cycle only once."""
    path = []
    while (node := parents[node]) in parents and node not in path:
        path.append(node)
    return path


def test_climb_finds_nearest_stop_ancestor(table, parents):
    stop_nodes = {3, 40, 90, 250}
    nodes = table(list(parents.items()), "node int, parent int").withColumn(
        "is_stop", F.col("node").isin(stop_nodes)
    )
    expected = []
    for node in sorted(parents):
        path = get_ancestors(parents, node)
        if distances := [
            steps
            for steps, ancestor in enumerate(path, start=1)
            if ancestor in stop_nodes
        ]:
            expected.append(
                (
                    node,
                    path[distances[0] - 1],
                    distances[0],
                    [node, *path][distances[0] - 1],
                )
            )
    traversals = climb(nodes).filter("finished AND target IS NOT NULL")
    assert values(traversals, "node", "target", "steps", "via") == expected


def test_cycle_detection_excludes_tail_nodes(table, parents):
    traversals = climb(
        table(list(parents.items()), "node int, parent int").withColumn(
            "is_stop", F.lit(False)
        )
    )
    assert values(traversals.filter("NOT finished"), "node") == [
        node for node in sorted(parents) if node >= 90
    ]
    assert values(find_cycle_nodes(traversals), "node") == [90, 91, 100, 101, 102]


def test_subtree_sums(table, parents, rng):
    amounts = [
        (node, part, rng.randint(-9, 99))
        for node in [*parents, 999]
        for part in "xy"
        if rng.random() < 0.4
    ]
    expected = defaultdict(Counter)
    for node, part, amount in amounts:
        if node < 90:
            expected[node, part].update(own=amount)
            for ancestor in get_ancestors(parents, node):
                child_amount = amount if ancestor == parents[node] else 0
                expected[ancestor, part].update(
                    children=child_amount, descendants=amount, descendant_rows=1
                )
    nodes = table(list(parents.items()), "node int, parent int")
    sums = subtree_sums(
        nodes, table(amounts, "node int, part string, amount bigint"), by="part"
    )
    metrics = ("own", "children", "descendants", "descendant_rows")
    expected_rows = [
        (*key, *(totals[name] for name in metrics)) for key, totals in expected.items()
    ]
    assert values(sums, "node", "part", *metrics) == sorted(expected_rows)


def test_connected_components_handle_long_chains_and_large_cliques(table, rng):
    nodes = rng.sample(range(1000), 400)
    chain = nodes[:120]
    clique = nodes[120:250]
    rest = nodes[250:]
    tokens = [
        (node, f"link {n}") for n, pair in enumerate(pairwise(chain)) for node in pair
    ]
    tokens += [(node, "shared") for node in clique] + [
        (rng.choice(rest), str(rng.randrange(120))) for _ in range(180)
    ]
    labels = {node: node for node in nodes}
    for (node_a, token_a), (node_b, token_b) in combinations(tokens, 2):
        if token_a == token_b and labels[node_a] != labels[node_b]:
            low, high = sorted((labels[node_a], labels[node_b]))
            labels = {
                node: low if component == high else component
                for node, component in labels.items()
            }
    components = find_connected_components(table(tokens, "node int, token string"))
    assert values(components, "node", "component") == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("tile_size", [3, 20, 1000])
def test_frequent_pairs_are_independent_of_tile_size(table, rng, tile_size):
    baskets = [
        rng.sample(range(60), size)
        for size in [55, 40, 40, 30, *rng.choices(range(1, 7), k=150)]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items = table(
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket int, item int",
    )
    actual = values(
        find_frequent_pairs(basket_items, 3, tile_size),
        "item_a",
        "item_b",
        "baskets",
        "baskets_a",
        "baskets_b",
    )
    assert actual == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 3
    )


def test_large_basket_does_not_cause_pair_explosion(spark):
    large_basket = spark.range(200_000).select(
        F.lit(0).alias("basket"), F.col("id").alias("item")
    )
    small_baskets = spark.createDataFrame(
        [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)], "basket int, item bigint"
    )
    pairs = find_frequent_pairs(
        materialize(large_basket.union(small_baskets), "test"), at_least=3
    )
    assert values(pairs, "item_a", "item_b", "baskets") == [(5, 6, 3)]
