"""Concentration metrics per group: top-k shares and Nakamoto coefficients.

The input has one row per group and holder. Holders with a null amount are included in counts but
not in sums. Shares and coefficients are null for groups whose total is not positive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc_nulls_last,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from quorumscope.functions.numbers import percent, meets_threshold, threshold_shortfall
from quorumscope.operators.ladder import RankedHistogram
from quorumscope.operators.projection import alias_columns, filter_not_null
from quorumscope.operators.ranking import top_k_per_group

# Values within a band differ by at most a factor of 2 ** (1 / 36), which is under 2 percent.
_BANDS_PER_OCTAVE_WITHIN_2_PERCENT = 36


def top_k_sums(
    holdings: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    ks: Sequence[int],
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return ``holders``, ``total`` and the top-k sum ``held<k>`` for each k, per group.

    ``candidates`` is the optional output of ``filter_top_k_candidates``. If given, only those rows
    are ranked. They already include the group count and sum, so ``holdings`` is not scanned again.
    """
    order_by = [desc_nulls_last(amount_col)]
    max_k = max(1, *ks)
    top_k_aggs = {f"held{k}": F.sum(when(col("rnk") <= k, col(amount_col))) for k in ks}
    if candidates is not None:
        group_aggs = {"holders": F.max("group_n"), "total": F.max("group_total")}
        top_holders = top_k_per_group(
            filter_not_null(candidates, keys), keys, order_by, max_k
        )
        return top_holders.groupBy(*keys).agg(*alias_columns(group_aggs | top_k_aggs))
    holdings = filter_not_null(holdings, keys).select(*keys, amount_col)
    totals = holdings.groupBy(*keys).agg(
        count("*").alias("holders"), F.sum(amount_col).alias("total")
    )
    top_holders = top_k_per_group(holdings, keys, order_by, max_k)
    return totals.join(
        top_holders.groupBy(*keys).agg(*alias_columns(top_k_aggs)), list(keys)
    )


def top_k_shares(
    holdings: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    ks: Sequence[int],
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return ``holders``, ``total`` and the top-k percentage ``top<k>`` for each k, per group."""
    shares = {f"top{k}": percent(col(f"held{k}"), col("total")) for k in ks}
    sums = top_k_sums(holdings, keys, amount_col, ks, candidates)
    return sums.select(*keys, "holders", "total", *alias_columns(shares))


def concentration(
    histogram: RankedHistogram, thresholds: Sequence[int], ks: Sequence[int] = ()
) -> DataFrame:
    """Return ``holders``, ``positive_holders``, ``total``, ``top<k>`` and ``nk<threshold>``.

    The result has one row per group. ``nk<threshold>`` is the exact Nakamoto coefficient: the
    minimum number of holders that together hold at least that percentage of the total. Holders are
    taken in descending order, and ties are counted individually.
    """
    predicate = col("n_above") < max(ks, default=1)
    for threshold in thresholds:
        predicate |= _crosses_threshold(threshold)

    total = F.max("group_total")
    metrics = {
        "holders": F.max("group_n"),
        "positive_holders": F.max("group_positive"),
        "total": total,
    }
    for k in ks:
        n_in_top_k = least("n_through", lit(k)) - col("n_above")
        top_k_sum = F.sum(when(n_in_top_k > 0, col("value") * n_in_top_k))
        metrics[f"top{k}"] = percent(top_k_sum, total)
    for threshold in thresholds:
        n_needed = _holders_needed(threshold, col("value"))
        metrics[f"nk{threshold}"] = F.min(when(_crosses_threshold(threshold), n_needed))
    return (
        histogram.rungs(predicate).groupBy(*histogram.keys).agg(*alias_columns(metrics))
    )


def approximate_nakamoto(
    histogram: RankedHistogram, thresholds: Sequence[int]
) -> DataFrame:
    """Return exact ``holders`` and ``nk<threshold>`` to within 2 percent (rounded up), per group.

    The holdings are scanned once. Holders above the band that crosses the threshold are counted
    exactly, and those within it are assumed to hold the band's mean amount, so the error bound
    holds for any distribution.
    """
    mean = (col("total_through") - col("total_above")) / (
        col("n_through") - col("n_above")
    )
    estimates = {
        f"nk{threshold}": F.min(
            when(_crosses_threshold(threshold), _holders_needed(threshold, mean))
        )
        for threshold in thresholds
    }
    bands = histogram.bands(_BANDS_PER_OCTAVE_WITHIN_2_PERCENT)
    return bands.groupBy(*histogram.keys).agg(
        F.max("group_n").alias("holders"), *alias_columns(estimates)
    )


def _crosses_threshold(threshold: int) -> Column:
    """Return whether the running total first reaches the threshold in this histogram row."""
    if not 0 < threshold <= 100:
        raise ValueError(
            f"a threshold is a percent above 0 and up to 100, not {threshold}"
        )
    before = col("total_above")
    after = col("total_through")
    total = col("group_total")
    return meets_threshold(after, total, threshold) & ~meets_threshold(
        before, total, threshold
    )


def _holders_needed(threshold: int, holder_amount: Column) -> Column:
    """Count holders above this row, plus those of ``holder_amount`` that cover the shortfall."""
    shortfall = threshold_shortfall(col("total_above"), col("group_total"), threshold)
    n_additional = greatest(ceil(try_divide(shortfall, holder_amount * 100.0)), lit(1))
    return col("n_above") + least(n_additional, col("n_through") - col("n_above"))
