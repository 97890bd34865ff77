"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. Represent each document by the posting lists of its shingles, and deduplicate identical sets.
2. Apply prefix filtering. Similar sets differ in few shingles, so their shortest shared posting list is among
   the first few of both. Each set is assigned to a *candidate group* for the leader of each list in that prefix,
   and each pair is verified once, in the group of its shortest shared list.
3. Within a group, each set probes an index of the smaller sets using DivideSkip. Large groups are split into
   chunks, and a task holds one *tile* of at most two chunks.
4. Tasks emit only a label and a link count per set, never pairs. The labels are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import alias_columns, named_struct
from orderloom.llm.arrays import sizes_to_offsets
from orderloom.llm.divide_skip import InvertedIndex
from orderloom.llm.frames import (
    select_id_and_text,
    get_shuffle_partitions,
    stored,
    unique_column_name,
)
from orderloom.llm.shingle_lists import shingle_lists
from orderloom.operators.components import find_connected_components
from orderloom.operators.joins import broadcast_if_small, skew_join

# Number of members in a large group to compare with all others first. Affects performance, not results.
_NUM_PIVOTS = 16


def _find_similar_sets(
    tile: pa.Table, min_percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probed row with the earlier rows it matches in this tile, which must be sorted by set size."""
    sizes = tile["n_shingles"].to_numpy()
    chunks = tile["chunk"].to_numpy()
    list_ids, weights, leaders = (
        tile[name].combine_chunks() for name in ("lists", "weights", "leaders")
    )
    offsets = sizes_to_offsets(list_ids.value_lengths().to_numpy())
    rows = np.repeat(np.arange(len(sizes)), np.diff(offsets))
    list_ids = list_ids.flatten().to_numpy()
    weights = weights.flatten().to_numpy()
    in_group = leaders.flatten().to_numpy() == tile["leader"][0].as_py()

    # Upper bound on each set's overlap with any set whose first shared list belongs to this candidate group.
    prefix_sums = sizes_to_offsets(weights)
    max_overlap = np.maximum.reduceat(
        in_group * (prefix_sums[offsets[1:]][rows] - prefix_sums[:-1]), offsets[:-1]
    )
    is_indexable = (100 + min_percent) * max_overlap >= 2 * min_percent * sizes

    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    for probe_chunk, index_chunk in {(low, high), (high, low)}:
        is_indexed = is_indexable & (chunks == index_chunk)
        if not (indexed_rows := np.flatnonzero(is_indexed)).size:
            continue
        index = InvertedIndex(list_ids[is_indexed[rows]], rows[is_indexed[rows]])
        start_rows = indexed_rows.take(
            np.searchsorted(100 * sizes[indexed_rows], min_percent * sizes), mode="clip"
        )
        min_overlap = -(
            -min_percent * (sizes + sizes[start_rows]) // (100 + min_percent)
        )
        for row in np.flatnonzero(
            (chunks == probe_chunk)
            & (max_overlap >= min_overlap)
            & (start_rows < np.arange(len(sizes)))
        ):
            span = slice(offsets[row], offsets[row + 1])
            candidates = range(start_rows[row], row)
            hits, overlaps = index.search(
                list_ids[span],
                weights[span],
                in_group[span],
                int(min_overlap[row]),
                candidates,
            )
            yield row, hits[
                100 * overlaps >= min_percent * (sizes[row] + sizes[hits] - overlaps)
            ]


def _link_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return the link count and minimum connected id for each set that has links in the tile."""
    tile = tile.sort_by([("n_shingles", "ascending"), ("row_id", "ascending")])
    labels = tile["class_id"].to_numpy().copy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(labels), np.int64)
    for row, matches in _find_similar_sets(tile, min_percent):
        n_links[row] += copies[matches].sum()
        n_links[matches] += copies[row]
        labels_to_merge = np.unique(np.append(labels[matches], labels[row]))
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge[0]
    links = pa.table(
        {
            "row_id": tile["row_id"],
            "node": tile["class_id"],
            "token": labels,
            "n_links": n_links,
        }
    )
    return links.filter(n_links > 0)


def _unshared_shingle_count() -> Column:
    """Count the shingles in a set that appear in no other document."""
    return F.aggregate("weights", F.col("n_shingles"), lambda acc, weight: acc - weight)


def _build_candidate_groups(sets: DataFrame, min_percent: int) -> DataFrame:
    """Emit one row per set and distinct leader in its prefix: the lists with enough remaining weight for a match."""
    initial = named_struct(
        spare=(100 - min_percent) * F.col("n_shingles")
        - 100 * _unshared_shingle_count(),
        length=F.lit(0),
    )

    def extend_prefix(acc: Column, weight: Column) -> Column:
        return named_struct(
            spare=acc.spare - 100 * weight,
            length=acc.length + (acc.spare >= 0).cast("int"),
        )

    prefix = F.slice(
        "leaders", 1, F.aggregate("weights", initial, extend_prefix).length
    )
    return sets.withColumn("leader", F.explode(F.array_distinct(prefix)))


def _find_links(members: DataFrame, min_percent: int, chunk_lists: int) -> DataFrame:
    """Find links within each candidate group, skipping pairs where both members are flagged ``settled``."""

    def count_chunks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.size("lists")).otherwise(0)) / chunk_lists
        )

    is_settled = F.col("settled")
    row_hash = F.xxhash64("row_id")
    chunk_counts = members.groupBy("leader").agg(
        *alias_columns(
            n_open=count_chunks(~is_settled),
            n_settled=count_chunks(is_settled),
            n_members=F.count("*"),
        )
    )
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    chunk = F.when(is_settled, n_open + F.pmod(row_hash, n_settled)).otherwise(
        F.pmod(row_hash, n_open)
    )
    n_paired_chunks = F.when(is_settled, n_open).otherwise(n_open + n_settled)
    # Materialize so the size is known up front. A join converted to a broadcast after its shuffle would not be split.
    chunk_counts = stored(
        chunk_counts.filter((F.col("n_members") > 1) & (n_open > 0)), "neighbourhoods"
    )
    # Tiles are small but compute-heavy, so Spark must not coalesce their partitions by size.
    tiles = (
        skew_join(members, broadcast_if_small(chunk_counts), "leader", "inner")
        .select(
            "*",
            chunk.alias("chunk"),
            F.explode(F.sequence(F.lit(0), n_paired_chunks - 1)).alias("opposite"),
        )
        .withColumns(
            {
                "low": F.least("chunk", "opposite"),
                "high": F.greatest("chunk", "opposite"),
            }
        )
        .repartition(get_shuffle_partitions(members), "leader", "low", "high")
        .groupBy("leader", "low", "high")
    )
    schema = "row_id long, node long, token long, n_links long"
    return stored(
        tiles.applyInArrow(lambda tile: _link_tile(tile, min_percent), schema), "links"
    )


def _find_spanning_links(
    members: DataFrame, min_percent: int, chunk_lists: int
) -> DataFrame:
    """Find enough links to preserve the connected components, in linear time for a cluster of near-duplicates.

    The most representative members of each large group are used as pivots and compared with the rest first.
    Pairs within the largest resulting component can then be skipped; all other pairs are still compared.
    """
    group_sizes = members.groupBy("leader").agg(F.sum(F.size("lists")).alias("n_lists"))
    large_groups = stored(group_sizes.filter(F.col("n_lists") > chunk_lists), "crowds")
    large_group_members = skew_join(
        members, broadcast_if_small(large_groups), "leader", "left_semi"
    )
    # Spark pushes the rank limit down to each task before the shuffle.
    pivot_window = Window.partitionBy("leader").orderBy(
        F.desc("copies"), _unshared_shingle_count(), "row_id"
    )
    pivots = large_group_members.select(
        "leader", "row_id", F.row_number().over(pivot_window).alias("rank")
    )
    pivots = stored(pivots.filter(F.col("rank") <= _NUM_PIVOTS), "scouts")
    with_pivots = large_group_members.join(pivots, ["leader", "row_id"], "left")
    pivot_links = _find_links(
        with_pivots.withColumn("settled", F.col("rank").isNull()),
        min_percent,
        chunk_lists,
    )

    labelled = members.join(
        find_connected_components(pivot_links).withColumnRenamed("node", "class_id"),
        "class_id",
        "left",
    )
    component_sizes = (
        labelled.filter(F.col("component").isNotNull())
        .groupBy("leader", "component")
        .count()
    )
    largest = component_sizes.groupBy("leader").agg(
        F.max(F.struct("count", "component")).component.alias("component")
    )
    largest = stored(largest.withColumn("settled", F.lit(True)), "settled-groups")
    flagged = skew_join(labelled, broadcast_if_small(largest), ["leader", "component"])
    return pivot_links.unionByName(
        _find_links(
            stored(flagged.fillna({"settled": False}), "members"),
            min_percent,
            chunk_lists,
        )
    )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = True,
    chunk_lists: int = 50_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each row of ``docs``.

    Each document is a set of distinct shingles of ``shingle_words`` words, split on ASCII whitespace with A-Z
    lowercased; a shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``min_percent`` percent (inclusive). ``component_id`` is the minimum id in the connected component, and
    ``n_links`` counts the other rows that are directly linked. Shingles are compared by 64-bit hash.

    Exact duplicates take linear time. Counting links among n distinct near-duplicates is O(n^2), distributed
    over tasks with ``chunk_lists`` postings per side. Disable ``count_links`` to avoid this cost.

    A null or blank text has no shingles and forms a singleton component. Long texts are not truncated. A row
    with a null id has no links and a null component. Rows with duplicate ids are each compared using their own
    text. Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("shingle_words must be positive and min_percent from 1 to 100")
    doc_sets = shingle_lists(select_id_and_text(docs), shingle_words, min_percent)
    lists_json = F.when(
        (_unshared_shingle_count() == 0) & (F.size("lists") > 0), F.to_json("lists")
    )
    set_key = F.coalesce(
        F.unhex(F.md5(lists_json)), F.col("row_id").cast("string").cast("binary")
    )
    doc_sets = stored(doc_sets.withColumn("set_key", set_key), "shingle-lists")

    candidates = doc_sets.filter(F.size("lists") > 0)
    distinct_sets = candidates.groupBy("set_key").agg(
        *alias_columns(
            row_id=F.min("row_id"), class_id=F.min("doc_id"), copies=F.count("*")
        )
    )
    distinct_sets = stored(
        distinct_sets.join(candidates.drop("set_key", "doc_id"), "row_id"),
        "distinct-sets",
    )
    members = _build_candidate_groups(distinct_sets.drop("set_key"), min_percent)
    if count_links:
        links = _find_links(
            members.withColumn("settled", F.lit(False)), min_percent, chunk_lists
        )
    else:
        links = _find_spanning_links(members, min_percent, chunk_lists)

    set_components = (
        distinct_sets.join(
            links.groupBy("row_id").agg(F.sum("n_links").alias("n_links")),
            "row_id",
            "left",
        )
        .join(
            find_connected_components(links).withColumnRenamed("node", "class_id"),
            "class_id",
            "left",
        )
        .select("set_key", "class_id", "component", "copies", "n_links")
    )
    output_cols = {"component_id": F.coalesce("component", "class_id", "doc_id")}
    if count_links:
        output_cols["n_links"] = F.zeroifnull(F.col("copies") - 1) + F.zeroifnull(
            "n_links"
        )
    return skew_join(doc_sets, set_components, "set_key").select(
        "doc_id", "n_shingles", *alias_columns(**output_cols)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_components`` component, preserving all columns.

    Ties on id are broken by ascending text. Rows with no words or a null id have no links, so they are all
    retained.
    """
    components = jaccard_components(docs, shingle_words, min_percent, count_links=False)
    canonical_ids = components.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    rank_col = unique_column_name(docs, "rank")
    ranked = docs.join(
        stored(canonical_ids, "kept-ids"), "doc_id", "left_semi"
    ).withColumn(
        rank_col, F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(
        ranked.filter(F.col(rank_col) == 1).drop(rank_col)
    )
