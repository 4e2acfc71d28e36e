"""Single-row summaries comparing the latest published values with their peaks.

They use the sampled, rounded series, so every value also appears in the report itself. An empty
series produces nulls instead of raising an error.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by

from quorumscope.functions.numbers import decline_percent
from quorumscope.functions.text import phrase
from quorumscope.operators.projection import alias_columns
from quorumscope.operators.series import latest_and_peak
from quorumscope.parameters import ATTACK_THRESHOLD
from quorumscope.plans.security.attack_cost import series_order

_SECURITY_MEASURES = {"atk_cost": "attack_cost_m", "tvl": "tvl_m", "roi": "roi"}


def decentralization_summary(
    concentration: DataFrame, nakamoto: DataFrame, threshold: int = ATTACK_THRESHOLD
) -> DataFrame:
    """Return the latest and peak Nakamoto coefficient and owner count, and the latest shares."""
    nk = latest_and_peak(f"nk{threshold}", "ym")
    owners = latest_and_peak("owners_daily", "date")
    # Each aggregate ignores rows from the other series, where its period column is null.
    return concentration.unionByName(nakamoto, allowMissingColumns=True).agg(
        nk.latest.alias("nk"),
        nk.peak.alias("nk_peak"),
        nk.peak_period.alias("nk_peak_date"),
        phrase("-", decline_percent(nk.latest, nk.peak), "%").alias("nk_decline"),
        max_by("top5_30d", "date").alias("top5"),
        max_by("top10_30d", "date").alias("top10"),
        owners.latest.alias("owners"),
        owners.peak.alias("owners_peak"),
        owners.peak_period.alias("owners_peak_date"),
    )


def security_summary(security: DataFrame, method: str) -> DataFrame:
    """Return the latest value, peak and first peak date for attack cost, TVL and ROI."""
    columns = {"method": lit(method)}
    for name, measure in _SECURITY_MEASURES.items():
        latest, peak, peak_date = latest_and_peak(
            measure, "date", series_order(security)
        )
        columns |= {name: latest, f"{name}_peak": peak, f"{name}_peak_date": peak_date}
    return security.agg(*alias_columns(columns))
