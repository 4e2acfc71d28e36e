"""Queries that train and apply the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quorumscope.models import segments
from quorumscope.models.exit_risk import exit_risk
from quorumscope.models.features import (
    TrainTestSplit,
    build_owner_month_features,
    split_by_time,
)
from quorumscope.models.regimes import detect_concentration_eras
from quorumscope.models.share_forecast import share_forecast
from quorumscope.plans.attribution import read_owner_days, read_owner_months
from quorumscope.plans.decentralization.queries import top_k_shares_daily
from quorumscope.sources.schemas import ANNEX_PROVIDER_DAYS, ANNEX_PROVIDERS, OWNER
from quorumscope.sources.tables import Tables


def owner_exit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each earning owner's risk of no rewards next month, for twelve held-out months."""
    return exit_risk(_load_train_test_split(Tables(spark, data_dir)))


def owner_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each earning owner's next-month reward share, for twelve held-out months."""
    return share_forecast(_load_train_test_split(Tables(spark, data_dir)))


def owner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster owners into five segments by size, lifetime and earning consistency."""
    return segments.cluster_owners(read_owner_days(spark, data_dir))


def concentration_regime_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each daily top-k share series into its five best-fitting eras."""
    return detect_concentration_eras(top_k_shares_daily(spark, data_dir))


def _load_train_test_split(tables: Tables) -> TrainTestSplit:
    provider_days = tables.provider_days("qa_power_gib")
    return split_by_time(build_owner_month_features(provider_days, tables.providers()))
