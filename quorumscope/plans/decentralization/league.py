"""Owner rankings underlying the concentration metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    lag,
    min_by,
    struct,
    when,
    zeroifnull,
)

from quorumscope.functions.dates import format_month
from quorumscope.functions.numbers import percent, meets_threshold
from quorumscope.operators.joins import join_calendar
from quorumscope.operators.projection import alias_columns, filter_not_null
from quorumscope.operators.ranking import rank_all, top_k_per_group
from quorumscope.operators.series import assign_run_ids, previous_month_value
from quorumscope.parameters import ATTACK_THRESHOLD, TOP_KS
from quorumscope.plans.attribution import ranking_order
from quorumscope.sources.schemas import OWNER


def top_owners(owner_days: DataFrame, k: int = max(TOP_KS)) -> DataFrame:
    """Return the top ``k`` owners per date with their percentage of that date's total rewards."""
    owner_days = filter_not_null(owner_days, ["date"])
    daily_totals = owner_days.groupBy("date").agg(F.sum("rewards").alias("total"))
    daily_top_k = top_k_per_group(owner_days, ["date"], ranking_order(), k)
    share = percent(col("rewards"), col("total"))
    return daily_top_k.join(daily_totals, "date").select(
        "date", "rnk", OWNER, "rewards", share.alias("pct")
    )


def monthly_shares(owner_months: DataFrame) -> DataFrame:
    """Compute each owner's monthly rank, share and cumulative share.

    This is the distribution underlying the Nakamoto coefficient.
    """
    total = col("group_total")
    return rank_all(owner_months, ["month"], ranking_order(), "rewards").select(
        format_month().alias("ym"),
        OWNER,
        "rewards",
        "rnk",
        percent(col("rewards"), total).alias("pct"),
        percent(col("running_total"), total).alias("cum_pct"),
        col("group_n").alias("owners"),
    )


def coalition_turnover(
    owner_months: DataFrame, threshold: int = ATTACK_THRESHOLD
) -> DataFrame:
    """Compute monthly turnover in the smallest coalition earning ``threshold`` percent of rewards.

    ``incumbent_pct`` is the share of this month's rewards earned by the previous month's coalition.
    Months without a positive total have no coalition and are omitted.
    """
    ranked = rank_all(owner_months, ["month"], ranking_order(), "rewards")
    coalition_sizes = (
        ranked.filter(
            meets_threshold(col("running_total"), col("group_total"), threshold)
        )
        .groupBy("month")
        .agg(F.min("rnk").alias("members"))
    )
    coalition_sizes = coalition_sizes.withColumn(
        "members_before", previous_month_value("members")
    )
    membership = (
        join_calendar(ranked, coalition_sizes, "month")
        .withColumn("is_member", col("rnk") <= col("members"))
        .withColumn("was_member", previous_month_value("is_member", keys=[OWNER]))
    )
    monthly_stats = membership.groupBy("month", "members", "members_before").agg(
        count_if(col("is_member") & col("was_member")).alias("stayed"),
        zeroifnull(F.sum(when(col("was_member"), col("rewards")))).alias("incumbent"),
        F.max("group_total").alias("total"),
    )
    incumbent_pct = percent(col("incumbent"), col("total"))
    return monthly_stats.select(
        format_month().alias("ym"),
        "members",
        "stayed",
        (col("members") - col("stayed")).alias("joined"),
        (zeroifnull("members_before") - col("stayed")).alias("departed"),
        when(col("members_before").isNotNull(), incumbent_pct).alias("incumbent_pct"),
    )


def top_tenure(owner_days: DataFrame, ks: Sequence[int] = TOP_KS) -> DataFrame:
    """Count each owner's days in the daily top k and find its longest consecutive streak.

    Dates with no positive rewards are not ranked, so they neither extend nor break a streak.
    """
    daily_top_k = top_k_per_group(
        owner_days.filter(col("rewards") > 0), ["date"], ranking_order(), max(ks)
    )
    daily_top_k = daily_top_k.withColumn(
        "day_no", dense_rank().over(Window.orderBy("date"))
    )
    window = Window.partitionBy(OWNER).orderBy("day_no")
    count_exprs = {f"days_top{k}": count_if(col("rnk") <= k) for k in ks}
    streaks = (
        assign_run_ids(
            daily_top_k, window, col("day_no") == lag("day_no").over(window) + 1
        )
        .groupBy(OWNER, "run")
        .agg(
            *alias_columns(count_exprs),
            F.min("date").alias("start"),
            F.max("date").alias("end"),
            count("*").alias("length"),
        )
    )
    return streaks.groupBy(OWNER).agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        F.min("start").alias("first_date"),
        F.max("end").alias("last_date"),
        F.max("length").alias("longest_streak"),
        min_by("start", struct(-col("length"), "start")).alias("streak_start"),
    )
