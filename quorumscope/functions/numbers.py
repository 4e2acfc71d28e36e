"""Rounding, ratio and threshold helpers. Division never raises, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, try_divide, typeof, when

# Floating-point sums vary slightly with summation order, so a sum within this relative tolerance
# of a threshold is treated as meeting it.
SUMMATION_TOLERANCE = 1e-11


def round_exact(value: Column, places: int = 2) -> Column:
    """Round half-even on the exact binary value, so that 2.675 gives 2.67.

    Spark's ``round`` and ``bround`` use the shortest decimal representation and give 2.68. Scaling
    and rounding to the nearest integer is correct unless the product itself was rounded to a tie.
    The multiplication's rounding error is recovered exactly by redoing it one power of two at a
    time, and the sign of that error breaks the false tie.
    """
    scale = 10**places
    scaled = value * float(scale)
    rounding_error = -scaled
    for bit in reversed(range(scale.bit_length())):
        if scale >> bit & 1:
            rounding_error = rounding_error + value * float(1 << bit)
    nearest = rint(scaled)
    is_tie = F.abs(scaled - nearest) == 0.5
    rounded_scaled = when(
        is_tie, rint(scaled + signum(rounding_error) * 0.5)
    ).otherwise(nearest)
    return when(F.abs(scaled) < 2.0**53, rounded_scaled / scale).otherwise(value)


def to_millions(amount: Column) -> Column:
    """Convert an amount to millions."""
    return amount / 1e6


def ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return when(denominator > 0, try_divide(numerator, denominator))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` if the total is positive, otherwise null."""
    return ratio_if_positive(part * 100.0, total)


def threshold_shortfall(part: Column, total: Column, threshold: Column | int) -> Column:
    """Return the shortfall of ``part`` against ``threshold`` percent of ``total``, scaled by 100.

    Integers and decimals are compared exactly; floating-point amounts use ``SUMMATION_TOLERANCE``.
    """
    exact_total, exact_part = (
        amount.try_cast("decimal(26, 6)") for amount in (total, part)
    )
    exact_shortfall = (exact_total * threshold - exact_part * 100).cast("double")
    float_shortfall = (
        total.cast("double") * threshold * (1 - SUMMATION_TOLERANCE) - part * 100.0
    )
    return when(typeof(total).isin("double", "float"), float_shortfall).otherwise(
        exact_shortfall
    )


def meets_threshold(part: Column, total: Column, threshold: Column | int) -> Column:
    """Check whether ``part`` is at least ``threshold`` percent of a positive ``total``."""
    return (total > 0) & (threshold_shortfall(part, total, threshold) <= 0)


def decline_percent(latest: Column, peak: Column) -> Column:
    """Return the percent decline from a positive ``peak``, rounded half-even to an integer."""
    return rint(100.0 * (1.0 - ratio_if_positive(latest, peak))).try_cast("long")


def attack_multiplier(threshold: int) -> float:
    """Return what an attacker must add per existing unit to hold ``threshold`` percent overall."""
    return threshold / (100 - threshold)
