"""Format the report's headline metrics as display text. Text built from a null value is null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_number, lit, when

from quorumscope.functions.dates import format_month
from quorumscope.functions.text import format_fixed_decimal, phrase
from quorumscope.operators.projection import explode_variants
from quorumscope.parameters import ATTACK_THRESHOLD

# Caption text. The two share cards use different labels for "not below".
PEAK_PREFIX = "Peak: "
DECLINE_CAPTION = "from peak to latest"
BELOW_LABEL = "below"
NOT_BELOW_LABELS = {"top5": "above", "top10": "at/above"}

Card = dict[str, Column]


def stat_cards(
    decentralization: DataFrame, security: DataFrame, threshold: int = ATTACK_THRESHOLD
) -> DataFrame:
    """Convert the summaries to eight rows of ``card``, ``headline``, ``caption``, ``is_below``."""
    decentralization_cards = [
        _build_card(
            "nk",
            phrase(col("nk")),
            _format_peak_caption(col("nk_peak"), col("nk_peak_date")),
        ),
        _build_share_card("top5", threshold),
        _build_share_card("top10", threshold),
        _build_card(
            "owners",
            format_number("owners", 0),
            _format_peak_caption(
                format_number("owners_peak", 0), format_month("owners_peak_date")
            ),
        ),
        _build_card("nk_decline", col("nk_decline"), lit(DECLINE_CAPTION)),
    ]
    security_cards = [
        _build_amount_card("atk_cost", places=1, unit="M"),
        _build_amount_card("tvl", places=1, unit="M"),
        _build_amount_card("roi", places=2),
    ]
    return decentralization.select(
        explode_variants(decentralization_cards)
    ).unionByName(security.select(explode_variants(security_cards)))


def _build_card(
    name: str, headline: Column, caption: Column, is_below: Column | None = None
) -> Card:
    return {
        "card": lit(name),
        "headline": headline,
        "caption": caption,
        "is_below": lit(is_below).cast("boolean"),
    }


def _format_peak_caption(value: Column, month: Column) -> Column:
    return phrase(PEAK_PREFIX, value, " (", month, ")")


def _build_share_card(name: str, threshold: int) -> Card:
    is_below = col(name) < threshold
    label = when(is_below, BELOW_LABEL).when(~is_below, NOT_BELOW_LABELS[name])
    headline = phrase(format_fixed_decimal(col(name), 1), "%")
    return _build_card(
        name, headline, phrase(label, f" {threshold}% threshold"), is_below
    )


def _build_amount_card(name: str, places: int, unit: str = "") -> Card:
    latest = phrase(format_fixed_decimal(col(name), places), unit)
    peak = phrase(format_fixed_decimal(col(f"{name}_peak"), places), unit)
    return _build_card(
        name, latest, _format_peak_caption(peak, format_month(f"{name}_peak_date"))
    )
