"""Break down each owner's monthly power change into provider transfers, growth and decline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    get,
    lit,
    when,
    zeroifnull,
)

from quorumscope.functions.dates import format_month, truncate_to_month
from quorumscope.operators.projection import (
    alias_columns,
    filter_not_null,
    explode_variants,
)
from quorumscope.plans.owners.transfers import overlaps_ownership_interval
from quorumscope.sources.schemas import OWNER, PROVIDER


def power_waterfall(provider_days: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the waterfall from opening to closing power, in GiB, per month and owner.

    A month closes on its last reported date and opens on the previous closing date; the first month
    opens at zero. On those dates, a reporting provider's full power is attributed to each of its
    owners in ``history``. A provider added to an owner is ``bought`` if it reported at opening,
    otherwise ``started``. A removed provider is ``sold`` if it reports at closing, otherwise
    ``stopped``. ``resized`` is the power change of retained providers. Duplicate rows are summed,
    and null power is treated as zero.
    """
    month_end_power = _power_at_month_ends(provider_days)
    opening, closing, owned_at_open, owned_at_close = map(
        col, ("opening", "closing", "had", "has")
    )

    def is_owned_and_reporting(power: Column, date_col: str) -> Column:
        return bool_or(
            power.isNotNull()
            & overlaps_ownership_interval(col(date_col), col(date_col))
        )

    def sum_if(power: Column, condition: Column) -> Column:
        return F.sum(when(condition, power).otherwise(0))

    components = {
        "opening_gib": sum_if(opening, owned_at_open),
        "bought_gib": sum_if(
            closing, owned_at_close & ~owned_at_open & opening.isNotNull()
        ),
        "sold_gib": sum_if(
            opening, owned_at_open & ~owned_at_close & closing.isNotNull()
        ),
        "started_gib": sum_if(closing, owned_at_close & opening.isNull()),
        "stopped_gib": sum_if(opening, owned_at_open & closing.isNull()),
        "resized_gib": sum_if(closing - opening, owned_at_open & owned_at_close),
        "closing_gib": sum_if(closing, owned_at_close),
    }
    return (
        month_end_power.join(history, PROVIDER)
        .groupBy(*month_end_power.columns, OWNER)
        .agg(
            is_owned_and_reporting(opening, "opened_on").alias("had"),
            is_owned_and_reporting(closing, "closed_on").alias("has"),
        )
        .filter(owned_at_open | owned_at_close)
        .groupBy(format_month("closed_on").alias("ym"), OWNER)
        .agg(*alias_columns(components))
    )


def _power_at_month_ends(provider_days: DataFrame) -> DataFrame:
    """Return ``opening`` and ``closing`` power per provider and month, null where no row exists.

    The collected list is bounded at one closing date per month. Using the dates as literals enables
    predicate pushdown, so a date-partitioned table is scanned for only one day per month.
    """
    month_ends = (
        filter_not_null(provider_days, ["date"])
        .groupBy(truncate_to_month())
        .agg(F.max("date"))
    )
    dates = sorted(last_date for _, last_date in month_ends.collect())
    closing_dates = lit(dates).cast("array<date>")
    month_idx = array_position(closing_dates, col("date")) - 1
    power = zeroifnull("qa_power_gib")
    closing_row = {"month": month_idx, "opening": lit(None), "closing": power}
    next_opening_row = {"month": month_idx + 1, "opening": power, "closing": lit(None)}
    return (
        provider_days.filter(col("date").isin(dates) & col(PROVIDER).isNotNull())
        .select(PROVIDER, explode_variants([closing_row, next_opening_row]))
        .filter(col("month") < len(dates))
        .groupBy(PROVIDER, col("month").cast("int").alias("month"))
        .agg(F.sum("opening").alias("opening"), F.sum("closing").alias("closing"))
        .withColumn("opened_on", get(closing_dates, col("month") - 1))
        .withColumn("closed_on", get(closing_dates, col("month")))
    )
