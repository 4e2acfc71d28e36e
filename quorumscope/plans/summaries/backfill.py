"""Backfill the headline metrics for each historical run of the daily report.

A run is identified by the last date it covers and executes at 06:00 UTC on the next day. Instead of
recomputing the report per run, each provider-day version gets a validity interval of runs, and a
calendar maps each run to the few dates it depends on: its latest month and the trailing window for
its latest Monday. Versions are replicated only to the runs that require their date.

Most owner-days are unchanged: no update affects them, so they are identical in every run from their
date on. They need no versioning and feed a month's runs as one row of cumulative totals per owner.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    asc_nulls_first,
    avg,
    bit_or,
    bitwise_not,
    bool_and,
    coalesce,
    col,
    collect_list,
    date_diff,
    dayofmonth,
    desc,
    desc_nulls_last,
    explode,
    expr,
    get,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from quorumscope.functions.dates import format_month, truncate_to_month
from quorumscope.functions.numbers import percent, round_exact
from quorumscope.operators.concentration import concentration, top_k_sums
from quorumscope.operators.joins import join_calendar
from quorumscope.operators.ladder import RankedHistogram
from quorumscope.operators.projection import with_columns_no_pushdown, filter_not_null
from quorumscope.operators.ranking import filter_top_k_candidates, top_k_per_group
from quorumscope.parameters import TRAILING_DAYS
from quorumscope.plans import attribution
from quorumscope.plans.corrections import PROVIDER_DAY_KEY, has_key
from quorumscope.plans.security.attack_cost import estimate_from_pledge, series_order
from quorumscope.plans.summaries.report import ReportSettings
from quorumscope.scratch import materialize
from quorumscope.sources.schemas import OWNER, PROVIDER, REWARD

RUN_HOUR = 6
_KS = (5, 10)
_OPEN_END_DATE = date.max
_RUN_DATE_KEY = ["run", "date"]


def backfill_headlines(
    provider_days: DataFrame,
    providers: DataFrame,
    network_days: DataFrame,
    updates: DataFrame,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Return the headline metrics for each reported ``date``, as of the next morning's run.

    ``ym`` is the month used for ``nk``, and ``monday`` is the sample date for the shares and
    ``owners``. Metrics are null if their series was still empty at that point.
    """
    weeks = _provider_weeks(provider_days, updates)
    unchanged, revised = _split_owner_days(weeks, providers, updates)
    intervals = _with_validity_interval(unchanged).unionByName(revised)
    reported = weeks.groupBy("week").agg(bit_or("reported").alias("reported"))
    run_dates = attribution.unpivot_weeks(reported, [], {}).select(
        col("date").alias("run")
    )
    runs = materialize(_with_required_dates(run_dates, intervals, settings))
    return (
        _with_security(runs.select("run", "month", "monday"), network_days, settings)
        .join(
            _nakamoto_per_run(unchanged, revised, runs, settings.threshold),
            "run",
            "left",
        )
        .join(_top_shares_per_run(unchanged, revised, runs), "run", "left")
        .select(
            col("run").alias("date"),
            format_month().alias("ym"),
            *("nk", "monday", "top5", "top10", "owners"),
            col("security.attack_cost_m").alias("atk_cost"),
            col("security.tvl_m").alias("tvl"),
            "security.roi",
        )
    )


def _provider_weeks(provider_days: DataFrame, updates: DataFrame) -> DataFrame:
    """Materialize provider-weeks with reported and updated day bitmasks in one fact table scan.

    Rows with a null provider are kept: they match no owner, but their dates still need a run.
    """
    reported = attribution.pivot_weeks(
        filter_not_null(provider_days, ["date"]), PROVIDER
    )
    updated = attribution.aggregate_provider_weeks(updates, {}).withColumnRenamed(
        "reported", "updated"
    )
    weeks = reported.join(updated, ["week", PROVIDER], "full")
    return materialize(weeks.fillna(0, ["reported", "updated"]))


def _split_owner_days(
    weeks: DataFrame, providers: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the unchanged owner-days and the ``_owner_reward_intervals`` of the revised ones."""
    unchanged_mask = bitwise_not("updated")
    owner_weeks = materialize(
        attribution.attribute_weeks_to_owners(
            attribution.filter_days_by_mask(weeks, unchanged_mask),
            providers,
            masks=["reported", "updated"],
        )
    )

    def unpivot_updated_days(weekly_df: DataFrame, key: str) -> DataFrame:
        updated = attribution.filter_days_by_mask(
            weekly_df.filter("updated > 0"), col("updated")
        )
        return attribution.unpivot_weeks(updated, [key])

    reported = unpivot_updated_days(weeks, PROVIDER).withColumnRenamed(
        "rewards", REWARD
    )
    unchanged_parts = _with_validity_interval(unpivot_updated_days(owner_weeks, OWNER))
    revised = materialize(
        _owner_reward_intervals(reported, providers, updates).unionByName(
            unchanged_parts
        )
    )
    return (
        attribution.unpivot_weeks(
            attribution.filter_days_by_mask(owner_weeks, unchanged_mask), [OWNER]
        ),
        revised,
    )


def _with_validity_interval(days: DataFrame) -> DataFrame:
    return days.withColumns({"since": col("date"), "until": lit(_OPEN_END_DATE)})


def _owner_reward_intervals(
    reported: DataFrame, providers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return partial ``rewards`` sums per owner-day, each valid for runs in ``[since, until)``."""
    shifted_issued_at = col("issued_at") - expr(
        f"INTERVAL {RUN_HOUR} HOURS 1 MICROSECOND"
    )
    latest_update = F.max(struct("issued_at", "update_id", REWARD, "is_deleted"))
    corrections = (
        updates.filter(has_key())
        .groupBy(
            *PROVIDER_DAY_KEY,
            greatest("date", shifted_issued_at.cast("date")).alias("since"),
        )
        .agg(latest_update.alias("newest"))
        .select(*PROVIDER_DAY_KEY, "since", "newest.*")
    )
    versions = corrections.unionByName(
        reported.withColumn("since", col("date")), allowMissingColumns=True
    )
    version_window = Window.partitionBy(*PROVIDER_DAY_KEY).orderBy(
        asc_nulls_first("issued_at")
    )
    return (
        versions.withColumn(
            "until", coalesce(lead("since").over(version_window), lit(_OPEN_END_DATE))
        )
        .filter((col("since") < col("until")) & ~col("is_deleted").eqNullSafe(True))
        .join(attribution.count_provider_listings(providers), PROVIDER)
        .groupBy("date", OWNER, "since", "until")
        .agg(F.sum(col(REWARD) * col("copies")).alias("rewards"))
    )


def _with_required_dates(
    runs: DataFrame, intervals: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Add each run's latest ``month`` and ``monday``, and the dates ``averaged`` for that day."""
    # Drop intervals contained in an earlier one for the same date, since they add no coverage.
    date_window = Window.partitionBy("date").orderBy("since", desc("until"))
    prev_max_until = F.max("until").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    entry = struct(
        "date", "since", "until", settings.concentration.includes().alias("sampled")
    )
    calendar = (
        intervals.select("date", "since", "until")
        .distinct()
        .withColumn("reached", prev_max_until)
        .filter(~(col("until") <= col("reached")).eqNullSafe(True))
        .agg(sort_array(collect_list(entry), asc=False))
    )
    run, known = col("run"), col("known")
    runs = with_columns_no_pushdown(runs, {"calendar": calendar.scalar()})
    valid_entries = F.filter(
        "calendar", lambda day: (day["since"] <= run) & (run < day["until"])
    )
    runs = with_columns_no_pushdown(runs, {"known": valid_entries})
    monday = get(F.filter(known, lambda day: day["sampled"]), 0)["date"]
    up_to_monday = array_distinct(
        F.filter(known["date"], lambda day: day <= col("monday"))
    )
    return with_columns_no_pushdown(runs, {"monday": monday}).select(
        "run",
        truncate_to_month(get(known, 0)["date"]).alias("month"),
        "monday",
        F.slice(up_to_monday, 1, TRAILING_DAYS).alias("averaged"),
    )


def _nakamoto_per_run(
    unchanged: DataFrame, revised: DataFrame, runs: DataFrame, threshold: int
) -> DataFrame:
    """Compute each run's Nakamoto coefficient, skipping zero and null rewards (no effect on it)."""
    unchanged, revised = (df.filter(col("rewards") != 0) for df in (unchanged, revised))
    days, day = range(1, 32), col("day")
    cumulative = array(
        *(F.sum(when(day <= last_day, col("rewards"))) for last_day in days)
    )
    running_totals = (
        unchanged.withColumns({"month": truncate_to_month(), "day": dayofmonth("date")})
        .groupBy("month", OWNER)
        .agg(
            F.min("date").alias("since"),
            lit(_OPEN_END_DATE).alias("until"),
            cumulative.alias("so_far"),
        )
    )
    intervals = running_totals.unionByName(
        revised.withColumn("month", truncate_to_month()), allowMissingColumns=True
    )
    day_index = least(date_diff("run", "month"), lit(len(days) - 1))
    rewards_as_of_run = coalesce(get("so_far", day_index), "rewards")
    runs_by_month = runs.groupBy("month").agg(collect_list("run").alias("runs"))
    owner_months = _owner_rewards_per_run(
        intervals, runs_by_month, "month", rewards_as_of_run
    )
    coefficients = concentration(
        RankedHistogram(owner_months, ["run"], "rewards"), [threshold]
    )
    return coefficients.select("run", col(f"nk{threshold}").alias("nk"))


def _top_shares_per_run(
    unchanged: DataFrame, revised: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute top-k shares per run, replicating only totals and top rows of stable owner-days."""
    run_dates = runs.select("run", explode("averaged").alias("date"))
    runs_by_date = run_dates.groupBy("date").agg(collect_list("run").alias("runs"))
    first_run = array_min("runs")
    last_run = array_max("runs")
    is_valid_for_all_runs = (col("since") <= first_run) & (last_run < col("until"))
    owner_day_window = Window.partitionBy("date", OWNER)
    window_columns = {
        "steady": bool_and("steady").over(owner_day_window),
        "at_most": F.sum(greatest("rewards", lit(0.0))).over(owner_day_window),
    }
    flagged = materialize(
        join_calendar(revised, runs_by_date, "date")
        .select(*revised.columns, is_valid_for_all_runs.alias("steady"))
        .withColumns(window_columns)
    )
    stable = filter_not_null(flagged.filter("steady"), ["date"])
    stable = stable.groupBy("date", OWNER).agg(F.sum("rewards").alias("rewards"))
    candidates = filter_top_k_candidates(
        unchanged.unionByName(stable), "date", OWNER, "rewards", max(_KS)
    )
    stable_top_k = materialize(
        top_k_per_group(candidates, ["date"], [desc_nulls_last("rewards")], max(_KS))
    )

    def expand_to_runs(per_date: DataFrame, changing: DataFrame) -> DataFrame:
        replicated = join_calendar(per_date, run_dates, "date")
        as_of_run = _owner_rewards_per_run(
            changing, runs_by_date, "date", col("rewards")
        ).withColumn("n", lit(1))
        return replicated.unionByName(as_of_run, allowMissingColumns=True)

    changing = flagged.filter("NOT steady")
    stable_totals = stable_top_k.filter("rnk = 1").selectExpr(
        "date", "group_n AS n", "group_total AS rewards"
    )
    totals = expand_to_runs(stable_totals, changing).groupBy(*_RUN_DATE_KEY)
    totals = totals.agg(
        F.sum("n").alias("group_n"), F.sum("rewards").alias("group_total")
    )

    # Prune owner-days below the k-th stable reward in every version: they never reach the top k.
    cutoffs = stable_top_k.filter(col("rnk") == max(_KS)).select(
        "date", col("rewards").alias("bar")
    )
    changing_candidates = join_calendar(changing, cutoffs, "date", "left").filter(
        "bar IS NULL OR at_most >= bar"
    )
    candidates = join_calendar(
        expand_to_runs(stable_top_k.select("date", "rewards"), changing_candidates),
        totals,
        _RUN_DATE_KEY,
    )
    mean_shares = {f"top{k}": avg(percent(col(f"held{k}"), col("total"))) for k in _KS}
    return (
        top_k_sums(candidates, _RUN_DATE_KEY, "rewards", _KS, candidates)
        .groupBy("run")
        .agg(
            *(round_exact(mean).alias(name) for name, mean in mean_shares.items()),
            # The last date in a run's trailing window is its Monday.
            max_by("holders", "date").alias("owners"),
        )
    )


def _owner_rewards_per_run(
    intervals: DataFrame, runs_by_period: DataFrame, period: str, rewards: Column
) -> DataFrame:
    """Sum rewards per owner and period as of each run, exploding ``runs`` after the shuffle."""
    return (
        join_calendar(intervals.repartition(period, OWNER), runs_by_period, period)
        .withColumn("run", explode("runs"))
        .filter((col("since") <= col("run")) & (col("run") < col("until")))
        .groupBy(period, OWNER, "run")
        .agg(F.sum(rewards).alias("rewards"))
    )


def _with_security(
    runs: DataFrame, network_days: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Add a ``security`` column with the latest estimate as of each run."""
    series = estimate_from_pledge(network_days, settings.threshold, settings.security)
    samples = series.select("date", series_order(series).alias("security"))
    return (
        runs.withColumn("date", col("run"))
        .unionByName(samples, allowMissingColumns=True)
        .withColumn("security", F.max("security").over(Window.orderBy("date")))
        .filter(col("run").isNotNull())
        .drop("date")
    )
