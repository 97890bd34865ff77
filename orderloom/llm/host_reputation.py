"""Filter URLs by an empirical Bayes estimate of each host's bad page rate.

Rates follow a hierarchical beta model: a site's rate is centered on its registered domain's, a domain's on its
suffix's, and a suffix's on the global rate. The dispersion at each level is estimated from the labelled pages.
Sites with many labels are scored mostly on their own data, while those with few or none shrink toward their parent.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import alias_columns, named_struct
from orderloom.llm.frames import stored, unique_column_name, with_fields
from orderloom.llm.urls import (
    ALLOW,
    BLOCK,
    TWO_LABEL_SUFFIXES,
    parse_host_and_path,
    parse_host,
    find_matching_rule,
)
from orderloom.operators.joins import broadcast_if_small, skew_join

# Maps each hierarchy level to its parent, in bottom-up order.
_PARENT_LEVELS = {"site": "domain", "domain": "suffix", "suffix": "web"}
# Bounds on the intraclass correlation, and the default used when the labels are insufficient to estimate it.
_LEAST_CORRELATION = 0.001
_GREATEST_CORRELATION = 0.5
_ASSUMED_CORRELATION = 0.05


def _observation_weight(correlation: float) -> Column:
    """Return an observation's weight in the parent's estimate, which caps a large site's effective sample size."""
    return 1 / (1 + F.greatest(F.col("n") - 1, F.lit(0)) * correlation)


def _estimate_overdispersion(group_counts: DataFrame, parent: str) -> float:
    """Estimate the beta-binomial overdispersion among sibling groups by the method of moments.

    Compares the weighted squared deviations of the group rates from their mean with the value expected under
    a plain binomial model (Kleinman, 1973), summed over all parents.
    """
    weight = F.col("n") * _observation_weight(_ASSUMED_CORRELATION)
    rate = F.col("bad") / F.col("n")
    mean = F.sum(weight * rate) / F.sum(weight)

    def expected_sum_of_squares(relative_variance: Column | int) -> Column:
        variance_factor = F.sum(weight * relative_variance) - F.sum(
            weight**2 * relative_variance
        ) / F.sum(weight)
        return mean * (1 - mean) * variance_factor

    observed = F.sum(weight * rate**2) - F.sum(weight) * mean**2
    binomial = expected_sum_of_squares(1 / F.col("n"))
    parent_stats = group_counts.groupBy(parent).agg(
        *alias_columns(
            excess=observed - binomial, scale=expected_sum_of_squares(1) - binomial
        )
    )
    excess, scale = parent_stats.agg(F.sum("excess"), F.sum("scale")).first()
    if not scale or scale < 1:
        return _ASSUMED_CORRELATION
    return min(max(round(excess / scale, 9), _LEAST_CORRELATION), _GREATEST_CORRELATION)


def _posterior(correlation: float) -> dict[str, Column]:
    """Compute a group's posterior ``alpha`` and ``beta`` from its parent's posterior and its own ``n`` and ``bad``.

    The prior is the parent's posterior excluding the group's own observations, widened by the level's dispersion.
    """
    n = F.col("n")
    bad = F.col("bad")
    weight = _observation_weight(correlation)
    leave_one_out_strength = F.col("alpha") + F.col("beta") - n * weight
    prior_mean = (F.col("alpha") - bad * weight) / leave_one_out_strength
    prior_strength = (
        1 / (correlation + (1 - correlation) / (leave_one_out_strength + 1)) - 1
    )
    return {
        "alpha": prior_strength * prior_mean + bad,
        "beta": prior_strength * (1 - prior_mean) + n - bad,
    }


def _lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a beta distribution's one-sided lower bound at ``confidence`` with the Wilson score interval."""
    z = NormalDist().inv_cdf(confidence)
    n = alpha + beta
    return (alpha + z**2 / 2 - z * F.sqrt(alpha * beta / n + z**2 / 4)) / (n + z**2)


def host_reputation(
    hosts: DataFrame,
    labels: DataFrame,
    confidence: float = 0.95,
    suffixes: Iterable[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Return ``n_labelled``, the posterior ``bad_rate`` and its lower bound ``bad_rate_bound`` per distinct ``host``.

    ``labels`` has a ``url`` and a boolean ``is_bad`` per labelled page. Rows are not deduplicated, and rows with
    a null ``is_bad`` are ignored. With no labels at all, every host gets a rate of 0.5 and a bound near 0.
    """
    hierarchy = {
        **parse_host(F.coalesce("host", F.lit("")), suffixes),
        "web": F.lit(""),
    }
    host_labels = labels.select(
        parse_host_and_path(F.col("url"))[0].alias("host"), "is_bad"
    ).dropna()
    group_counts = host_labels.groupBy(*alias_columns(**hierarchy)).agg(
        F.count("*").alias("n"), F.count_if("is_bad").alias("bad")
    )

    levels = []
    for level, parent in _PARENT_LEVELS.items():
        group_counts = stored(group_counts, f"{level}-outcomes")
        levels.append(
            (
                level,
                group_counts,
                correlation := _estimate_overdispersion(group_counts, parent),
            )
        )
        weighted_sums = (
            F.sum(F.col(name) * _observation_weight(correlation)).alias(name)
            for name in ("n", "bad")
        )
        group_counts = group_counts.groupBy(
            *group_counts.drop(level, "n", "bad").columns
        ).agg(*weighted_sums)

    n, bad = group_counts.agg(
        F.zeroifnull(F.sum("n")), F.zeroifnull(F.sum("bad"))
    ).first()
    global_posterior = {"alpha": F.lit(1 + bad), "beta": F.lit(1 + n - bad)}
    posteriors = (
        hosts.select("host").distinct().withColumns({**hierarchy, **global_posterior})
    )
    for level, group_counts, correlation in reversed(levels):
        posteriors = skew_join(
            posteriors.drop("n", "bad"),
            broadcast_if_small(group_counts.select(level, "n", "bad")),
            level,
        )
        posteriors = posteriors.fillna(0, ["n", "bad"]).withColumns(
            _posterior(correlation)
        )
    alpha, beta = F.col("alpha"), F.col("beta")
    bound = _lower_bound(alpha, beta, confidence)
    metrics = alias_columns(
        n_labelled="n",
        bad_rate=F.round(alpha / (alpha + beta), 6),
        bad_rate_bound=F.round(bound, 6),
    )
    return stored(posteriors.select("host", *metrics), "host-reputation")


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the ``host_reputation`` metrics to rows with a ``url``.

    A matching rule takes precedence (see ``urls.find_matching_rule``). Otherwise a page is blocked if its host's
    bad page rate exceeds ``max_bad_rate`` at the given ``confidence``. A bound equal to the threshold is allowed.

    Null or malformed URLs map to the empty host, which is scored like any other. All rows are preserved, including
    duplicates, and existing columns with the output names are overwritten. Empty input returns no rows.
    """
    host, path = parse_host_and_path(F.col("url"))
    join_key = unique_column_name(pages, "host_key")
    reputation_column = unique_column_name(pages, "reputation")
    reputation = host_reputation(pages.select(host.alias("host")), labels, confidence)
    metrics = reputation.drop("host").columns
    lookup = reputation.select(
        F.col("host").alias(join_key), F.struct(*metrics).alias(reputation_column)
    )

    matched_rule = find_matching_rule(F.col(join_key), path, rules or {})
    reputation_verdict = F.when(
        F.col(reputation_column).bad_rate_bound > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    classification = named_struct(
        host=join_key,
        path=path,
        rule=matched_rule.rule,
        verdict=F.coalesce(matched_rule.verdict, reputation_verdict),
        **{metric: F.col(reputation_column)[metric] for metric in metrics},
    )
    return with_fields(
        skew_join(
            pages.withColumn(join_key, host), broadcast_if_small(lookup), join_key
        ),
        classification,
    ).drop(join_key, reputation_column)
