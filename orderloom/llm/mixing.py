"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's *rate* is the expected number of copies per document needed to reach its target share. Each document's
copy count is sampled from a Poisson distribution with that mean. Sampling uses a hash of the document, so it
needs no ranking within a source, however large, and is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import named_struct
from orderloom.llm.frames import let, get_shuffle_partitions, stored, unique_column_name
from orderloom.operators.joins import broadcast_if_small, skew_join

# Maximum number of copies exploded from one row. Documents that need more are first split across several rows.
COPIES_PER_ROW = 1024

# Counts beyond this many standard deviations from the mean are too unlikely to be sampled with 53 random bits.
_POISSON_TAIL_STDDEVS = 12
_DRAW_BITS = 53


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute ``n_chars``, the ``target_share`` of output characters and the sampling ``rate`` per ``source``.

    Shares are proportional to ``weights``, and 0 for unlisted sources. Without weights they are proportional to
    ``n_chars ** exponent``, which upsamples small sources. The target size is ``epochs`` times the input character
    count. Null is treated as a separate source, and a source with no characters has rate 0.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("epochs and weights must not be negative")
    n_chars = F.col("n_chars")
    if weights is None:
        weight = F.pow(n_chars, exponent)
    else:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(weights.values()))
        ).cast("map<string, double>")
        weight = F.try_element_at(weight_map, F.col("source").cast("string"))
    source_sizes = docs.groupBy("source").agg(
        F.zeroifnull(F.sum(F.length("text"))).alias("n_chars")
    )
    source_sizes = stored(
        source_sizes.withColumn("weight", F.zeroifnull(F.when(n_chars > 0, weight))),
        "source-sizes",
    )
    total_chars, total_weight = source_sizes.agg(
        F.zeroifnull(F.sum(n_chars)), F.zeroifnull(F.sum("weight"))
    ).first()
    share = F.zeroifnull(F.try_divide("weight", F.lit(total_weight)))
    rate = F.zeroifnull(F.try_divide(share * epochs * total_chars, n_chars))
    return source_sizes.select(
        "source", "n_chars", share.alias("target_share"), rate.alias("rate")
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF per source: the minimum count ``least`` and the ``cumulative`` probabilities from it.

    Consecutive probabilities differ by a factor of rate / count. The factors are accumulated in log space to
    avoid underflow at large rates.
    """
    rate, count = F.col("rate"), F.col("count")
    half_width = _POISSON_TAIL_STDDEVS * (F.sqrt(rate) + 1)
    support = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy(count)
    return (
        rates.groupBy("source")
        .agg(F.max(rate.cast("double")).alias("rate"))
        .filter(rate > 0)
        .withColumn("count", F.explode(support))
        .withColumn(
            "log_mass",
            F.sum(F.log(rate / F.greatest(count, F.lit(1)))).over(cumulative_window),
        )
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn(
            "cumulative",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source")
        .agg(
            F.min(count).alias("least"),
            F.sort_array(F.collect_list("cumulative")).alias("cumulative"),
        )
    )


def _inverse_cdf(cdf: Column, hash_value: Column) -> Column:
    uniform = F.shiftrightunsigned(hash_value, 64 - _DRAW_BITS) / float(1 << _DRAW_BITS)
    return cdf.least + let(
        uniform,
        lambda sample: F.size(F.filter(cdf.cumulative, lambda prob: prob <= sample)),
    )


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row by a Poisson count with its source's ``rate`` as the mean, and shuffle all copies.

    Adds ``copy`` (zero-based) and ``shuffle_key``, overwriting any input columns with those names, and sorts by
    ``shuffle_key``. Sampling and order depend only on ``seed``, ``doc_id`` and ``text``.

    Sources with no rate are dropped, and those with several use the highest. The join on ``source`` is null-safe.
    Duplicate rows get the same copy count. Empty input returns no rows.
    """
    cdfs = stored(_build_poisson_cdfs(rates), "poisson-tables")
    join_key, cdf_col, count_col, start_col = (
        unique_column_name(docs, name)
        for name in ("source_key", "poisson", "n_copies", "first")
    )
    cdf_lookup = cdfs.select(
        F.struct("source").alias(join_key),
        named_struct(least="least", cumulative="cumulative").alias(cdf_col),
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    sampled_docs = (
        skew_join(
            docs.withColumn(join_key, F.struct("source")),
            broadcast_if_small(cdf_lookup),
            join_key,
            "inner",
        )
        .withColumn(count_col, _inverse_cdf(F.col(cdf_col), doc_hash))
        .drop(join_key, cdf_col)
        .filter(F.col(count_col) > 0)
        .withColumn(
            start_col,
            F.explode(
                F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(COPIES_PER_ROW))
            ),
        )
    )
    if not cdfs.filter(F.col("least") > COPIES_PER_ROW).isEmpty():
        sampled_docs = sampled_docs.repartition(
            get_shuffle_partitions(docs), "doc_id", start_col
        )
    copy_indices = F.sequence(
        start_col, F.least(F.col(count_col), F.col(start_col) + COPIES_PER_ROW) - 1
    )
    replicated_docs = sampled_docs.withColumn("copy", F.explode(copy_indices)).drop(
        count_col, start_col
    )
    return replicated_docs.withColumn(
        "shuffle_key", F.xxhash64(doc_hash, "copy")
    ).orderBy("shuffle_key")
