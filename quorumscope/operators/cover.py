"""Greedy partial set cover: select a small set of holders covering a share of each period's items.

The greedy algorithm always selects the holder with the largest marginal gain (uncovered weight).
A naive implementation needs a full scan per pick. Since marginal gains never increase, each pass
instead shortlists the holders with the largest gains and aggregates the items covered by the same
set of shortlisted holders. One task then picks from that small summary for as long as its picks
outrank the best holder outside the shortlist. The result is identical to the naive algorithm's,
and most periods need a single pass.
"""

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, collect_list, desc, sort_array, struct

from quorumscope.operators.joins import join_calendar, lookup_join
from quorumscope.operators.ranking import top_k_per_group
from quorumscope.scratch import materialize

# The shortlist plus the best excluded holder is the largest top-k that Spark can compute without
# sorting entire periods.
SHORTLIST_SIZE = 999
# Maximum number of ranks in a period's summary. The shortlist is reduced if this is exceeded.
MAX_SUMMARY_RANKS = 5_000_000


def greedy_cover(
    coverage: DataFrame,
    target_weights: Mapping[object, int],
    shortlist_size: int = SHORTLIST_SIZE,
    max_summary_ranks: int = MAX_SUMMARY_RANKS,
) -> DataFrame:
    """Return the picks (``period``, ``holder``, ``gain``) that cover each period's target weight.

    ``coverage`` must be materialized, with distinct rows of ``period``, ``holder``, ``item`` and
    the item's positive integer ``weight``. Ties go to the holder that sorts first, so the selection
    order is gain descending, then holder ascending. If a period's target is unreachable, its picks
    cover all available items.
    """
    remaining, pass_results = dict(target_weights), []
    while True:
        picks = materialize(
            _select_guaranteed_picks(
                coverage, remaining, shortlist_size, max_summary_ranks
            )
        )
        pass_results.append(picks)
        gains = picks.groupBy("period").sum("gain").collect()
        remaining = {
            period: shortfall
            for period, gain in gains
            if (shortfall := remaining[period] - gain) > 0
        }
        if not remaining:
            return reduce(DataFrame.unionByName, pass_results)
        coverage = materialize(
            _filter_uncovered(coverage.filter(col("period").isin(*remaining)), picks)
        )


def _select_guaranteed_picks(
    coverage: DataFrame,
    remaining: Mapping[object, int],
    shortlist_size: int,
    max_summary_ranks: int,
) -> DataFrame:
    gains = coverage.groupBy("period", "holder").agg(F.sum("weight").alias("gain"))
    order_by = [desc("gain"), asc("holder")]
    candidates = materialize(
        top_k_per_group(gains, ["period"], order_by, shortlist_size + 1)
    )
    while True:
        summary = materialize(
            _summarize_coverage(
                coverage, candidates.filter(col("rnk") <= shortlist_size)
            )
        )
        sizes = summary.groupBy("period").agg(F.sum(F.size("ranks"))).collect()
        if shortlist_size == 1 or all(size <= max_summary_ranks for _, size in sizes):
            break
        shortlist_size = max(1, shortlist_size // 4)

    def pick_for_period(
        key: tuple, period_candidates: pa.Table, period_summary: pa.Table
    ) -> pa.Table:
        return _pick_greedily(
            period_candidates.sort_by("rnk"),
            period_summary,
            shortlist_size,
            remaining[key[0].as_py()],
        )

    by_period = candidates.groupBy("period").cogroup(summary.groupBy("period"))
    return by_period.applyInArrow(pick_for_period, gains.schema)


def _summarize_coverage(coverage: DataFrame, shortlist: DataFrame) -> DataFrame:
    """Sum item ``weight`` per period and set of covering holders, identified by their ``ranks``."""
    return (
        join_calendar(coverage, shortlist.drop("gain"), ["period", "holder"])
        .groupBy("period", "item", "weight")
        .agg(sort_array(collect_list(col("rnk") - 1)).alias("ranks"))
        .groupBy("period", "ranks")
        .agg(F.sum("weight").alias("weight"))
    )


def _pick_greedily(
    candidates: pa.Table, summary: pa.Table, shortlist_size: int, remaining: int
) -> pa.Table:
    """Pick holders greedily, stopping early if one outside the shortlist could be next.

    The gain of the best excluded holder is never updated, so it serves as an upper bound.
    """
    gains = candidates["gain"].to_numpy().copy()
    holder_order = np.argsort(candidates["holder"].to_numpy())
    ranks = summary["ranks"].combine_chunks()
    weights = summary["weight"].to_numpy().copy()
    flat_ranks = ranks.flatten().to_numpy()
    sorted_row_indices = ranks.value_parent_indices().to_numpy()[np.argsort(flat_ranks)]
    rows_by_rank = np.split(sorted_row_indices, np.cumsum(np.bincount(flat_ranks)))

    picks = {}
    while (
        remaining > 0
        and gains.any()
        and (best := holder_order[gains[holder_order].argmax()]) < shortlist_size
    ):
        picks[best] = int(gains[best])
        remaining -= picks[best]
        newly_covered = rows_by_rank[best][weights[rows_by_rank[best]] > 0]
        affected_ranks = ranks.take(newly_covered)
        gain_decrements = np.repeat(
            weights[newly_covered], affected_ranks.value_lengths()
        )
        np.subtract.at(gains, affected_ranks.flatten().to_numpy(), gain_decrements)
        weights[newly_covered] = 0
    selected = candidates.select(["period", "holder"]).take(pa.array(picks, pa.int64()))
    return selected.append_column("gain", pa.array(picks.values(), pa.int64()))


def _filter_uncovered(coverage: DataFrame, picks: DataFrame) -> DataFrame:
    join_key = struct("period", "item").alias("key")
    covered_items = (
        join_calendar(coverage, picks, ["period", "holder"]).groupBy(join_key).count()
    )
    joined = lookup_join(coverage.select("*", join_key), covered_items, "key")
    return joined.filter(col("count").isNull()).select(coverage.columns)
