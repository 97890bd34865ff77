"""Traverse a parent-pointer hierarchy of any depth using pointer jumping.

Each iteration advances every unfinished node to its target's target, so depth ``d`` takes about ``log2(d)``
iterations. An iteration materializes one row per node; the transitive closure is never built.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import is_true, alias_columns, named_struct
from orderloom.operators.joins import skew_join
from orderloom.sources.scratch import IterationStore, materialize


def _jump_pointers(pointers: DataFrame, all_pointers: DataFrame) -> DataFrame:
    next_hops = all_pointers.select(
        *alias_columns(
            target="node", onward=F.struct("target", "via", "steps", "finished")
        )
    )
    steps = F.col("steps") + F.col("onward.steps")
    return skew_join(pointers, next_hops, "target", "inner").select(
        "node", "onward.target", "onward.via", steps.alias("steps"), "onward.finished"
    )


def _run_pointer_jumping(
    nodes: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Return the materialized iterations. In iteration ``k``, an unfinished node's target is ``2 ** k`` levels up."""
    parents = nodes.select(
        *alias_columns(parent="node", target="node", at_stop=is_true("is_stop"))
    )
    first_step = alias_columns(
        via="node",
        steps=F.lit(1).cast("bigint"),
        finished=F.coalesce("at_stop", F.lit(True)),
    )
    pointers = skew_join(nodes, parents, "parent").select("node", "target", *first_step)
    iterations, previous_finished_count = [], 0
    while True:
        pointers = checkpoint(pointers)
        iterations.append(pointers)
        node_count, finished_count = pointers.agg(
            F.count("*"), F.count_if("finished")
        ).first()
        # Path lengths are contiguous, so if an iteration finishes no new nodes, the rest are in or below a cycle.
        if finished_count in (previous_finished_count, node_count):
            return iterations
        previous_finished_count = finished_count
        pointers = pointers.filter("finished").unionByName(
            _jump_pointers(pointers.filter(~F.col("finished")), pointers)
        )


def climb(nodes: DataFrame) -> DataFrame:
    """Find each node's nearest proper ancestor marked ``is_stop``.

    ``nodes`` has columns ``node`` (unique), ``parent`` and ``is_stop``. The result has one row per node. If
    ``finished`` is true, ``target`` is that ancestor, ``steps`` its distance and ``via`` the last node before
    it; ``target`` is null if a null or unknown parent was reached first. If ``finished`` is false, the path
    enters a cycle that has no stop node.
    """
    return _run_pointer_jumping(nodes, IterationStore("climb").store)[-1]


def find_cycle_nodes(pointers: DataFrame) -> DataFrame:
    """Return the unfinished nodes from ``climb`` that are in a cycle, excluding those that only lead into one.

    Repeatedly prunes nodes with no incoming pointer, doubling the jump distance until no more are removed.
    """
    remaining = pointers.filter(~F.col("finished"))
    previous_count = 0
    iteration_store = IterationStore("loops")
    while True:
        targets = remaining.select(F.col("target").alias("node")).distinct()
        advanced = _jump_pointers(
            remaining.join(targets, "node", "left_semi"), remaining
        )
        remaining = iteration_store.store(advanced)
        if (count := remaining.count()) == previous_count:
            return remaining.select("node")
        previous_count = count


def subtree_sums(nodes: DataFrame, amounts: DataFrame, by: str) -> DataFrame:
    """Roll up amounts through a hierarchy, grouped by column ``by``.

    ``nodes`` has columns ``node`` (unique) and ``parent``; ``amounts`` has one ``amount`` per ``node`` and
    ``by``. Amounts of unknown nodes, and of nodes in or below a cycle, are ignored. The result has a row
    wherever a node or one of its descendants has an amount row, with the sums ``own``, ``children`` and
    ``descendants`` and the count ``descendant_rows``.

    After iteration ``k``, each node holds the sum of the top ``2 ** k`` levels of its subtree. Propagating
    that sum to the ancestor ``2 ** k`` levels up doubles the number of levels covered.
    """
    iterations = _run_pointer_jumping(
        nodes.withColumn("is_stop", F.lit(False)), partial(materialize, purpose="climb")
    )
    zero = F.lit(0)
    own = F.col("own")
    own_rows = F.col("own_rows")
    initial = {
        "own": "amount",
        "own_rows": F.lit(1),
        "children": zero,
        "descendants": zero,
        "descendant_rows": zero,
    }
    rooted_nodes = iterations[-1].filter("finished")
    sums = skew_join(amounts, rooted_nodes, "node", "left_semi").select(
        by, "node", *alias_columns(**initial)
    )
    for iteration, pointers in enumerate(iterations[:-1]):
        ancestor_contribution = named_struct(
            node="target",
            own=zero,
            own_rows=zero,
            children=own if iteration == 0 else zero,
            descendants=own + F.col("descendants"),
            descendant_rows=own_rows + F.col("descendant_rows"),
        )
        sums = (
            skew_join(
                sums,
                pointers.filter(~F.col("finished")).select("node", "target"),
                "node",
            )
            .select(
                by, F.inline(F.array(F.struct("node", *initial), ancestor_contribution))
            )
            .filter(F.col("node").isNotNull())
            .groupBy(by, "node")
            .agg(*(F.sum(name).alias(name) for name in initial))
        )
    return sums.drop("own_rows")
