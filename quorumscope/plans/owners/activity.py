"""Per-owner and per-provider time series and summaries for the report.

Window functions run over a single holder's days or months. The facts are pre-aggregated to that
grain, so the date range bounds the partition size even for a holder with a third of all rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    avg,
    bit_count,
    bit_or,
    btrim,
    col,
    count,
    expr,
    getbit,
    greatest,
    instr,
    lag,
    least,
    length,
    lit,
    sequence,
    shiftright,
    split,
    transform,
    unix_date,
    zeroifnull,
)

from quorumscope.functions.dates import format_month, truncate_to_month
from quorumscope.functions.numbers import decline_percent, percent, ratio_if_positive
from quorumscope.operators.joins import join_calendar
from quorumscope.operators.projection import filter_not_null
from quorumscope.operators.series import latest_and_peak, trailing_window
from quorumscope.parameters import TRAILING_DAYS
from quorumscope.plans import attribution
from quorumscope.scratch import materialize
from quorumscope.sources.schemas import OWNER, PROVIDER, REWARD


def rolling_rewards(owner_days: DataFrame, rows: int = TRAILING_DAYS) -> DataFrame:
    """Compute each owner's average rewards and share over its last ``rows`` reported dates."""
    window = trailing_window(rows, keys=[OWNER])
    row_number = F.row_number().over(Window.partitionBy(OWNER).orderBy("date"))
    share = percent(col("rewards"), col("total_rewards"))
    return _with_daily_totals(owner_days, "rewards").select(
        OWNER,
        "date",
        least(row_number, lit(rows)).alias("frame_rows"),
        avg("rewards").over(window).alias(f"rewards_{rows}d"),
        avg(share).over(window).alias(f"pct_{rows}d"),
    )


def latest_vs_peak(owner_months: DataFrame) -> DataFrame:
    """Return each owner's latest and peak month, and the decline from peak in whole percent."""
    rewards = latest_and_peak("rewards", "month")
    return owner_months.groupBy(OWNER).agg(
        count("*").alias("months"),
        format_month(F.min("month")).alias("first_ym"),
        format_month(F.max("month")).alias("latest_ym"),
        rewards.latest.alias("latest"),
        rewards.peak.alias("peak"),
        format_month(rewards.peak_period).alias("peak_ym"),
        decline_percent(rewards.latest, rewards.peak).alias("decline_pct"),
    )


def rewards_vs_power(provider_days: DataFrame, providers: DataFrame) -> DataFrame:
    """Compare each owner's monthly rewards with those expected from its daily share of power."""
    power = zeroifnull("qa_power_gib").cast("double")
    measures = {"rewards": zeroifnull(REWARD), "power": power}
    owner_days = attribution.aggregate_owner_days(provider_days, providers, measures)
    expected = ratio_if_positive(
        col("total_rewards") * col("power"), col("total_power")
    )
    owner_months = (
        _with_daily_totals(owner_days, *measures)
        .groupBy(truncate_to_month().alias("month"), OWNER)
        .agg(
            F.sum("rewards").alias("rewards"),
            F.sum(zeroifnull(expected)).alias("expected"),
        )
    )
    return owner_months.select(
        format_month().alias("ym"),
        OWNER,
        "rewards",
        col("expected").alias("expected_rewards"),
        ratio_if_positive(col("rewards"), col("expected")).alias("ratio"),
    )


def provider_coverage(provider_days: DataFrame) -> DataFrame:
    """Compute each provider's date range and gaps, ignoring dates on which no provider reported.

    The fact table is scanned once, and presence is packed into 64-bit bitmap words, one bit per
    date, before any shuffle. A gap is a run of reporting dates whose bits are unset, either within
    a word or between two of a provider's words.
    """
    bitmaps = materialize(
        attribution.filter_attributable(provider_days)
        .groupBy(PROVIDER, shiftright(unix_date("date"), 6).alias("word"))
        .agg(
            count("*").alias("row_count"),
            bit_or(expr("shiftleft(1L, unix_date(date) & 63)")).alias("present"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    # One digit per reporting date in the word, in date order: 1 if the provider reported.
    presence_digits = transform(
        "places", lambda position: getbit("present", position).cast("string")
    )
    presence_bits = col("attendance")
    dates_before = col("dates_before")
    trimmed_bits = btrim(presence_bits, lit("0"))
    indexed = (
        join_calendar(bitmaps, _reporting_dates(bitmaps), "word")
        .withColumn("attendance", array_join(presence_digits, ""))
        .withColumn("first_no", dates_before + instr(presence_bits, "1"))
        .withColumn("last_no", col("first_no") + length(trimmed_bits) - 1)
        .withColumn("gap_inside", length(array_max(split(trimmed_bits, "1+"))))
    )
    window = Window.partitionBy(PROVIDER).orderBy("word")
    gap_before = col("first_no") - lag("last_no").over(window) - 1
    days_present = F.sum(bit_count("present"))
    return (
        indexed.withColumn("gap", greatest("gap_inside", gap_before))
        .groupBy(PROVIDER)
        .agg(
            F.sum("row_count").alias("row_count"),
            days_present.alias("days_present"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            (F.max("last_no") - F.min("first_no") + 1 - days_present).alias(
                "days_missing"
            ),
            F.max("gap").cast("long").alias("longest_gap"),
        )
    )


def _reporting_dates(bitmaps: DataFrame) -> DataFrame:
    """Index the dates on which any provider reported, per bitmap ``word``.

    ``places`` holds their bit positions, and ``dates_before`` counts those in earlier words.
    """
    reported_mask = col("anyone")
    bit_positions = F.filter(
        sequence(lit(0), lit(63)), lambda position: getbit(reported_mask, position) == 1
    )
    cumulative_count = F.sum(bit_count(reported_mask)).over(Window.orderBy("word"))
    return (
        bitmaps.groupBy("word")
        .agg(bit_or("present").alias("anyone"))
        .withColumns(
            {
                "places": bit_positions,
                "dates_before": cumulative_count - bit_count(reported_mask),
            }
        )
    )


def _with_daily_totals(owner_days: DataFrame, *measures: str) -> DataFrame:
    owner_days = filter_not_null(owner_days, ["date"])
    daily_totals = owner_days.groupBy("date").agg(
        *(F.sum(m).alias(f"total_{m}") for m in measures)
    )
    return join_calendar(owner_days, daily_totals, "date")
