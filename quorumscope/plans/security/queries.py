"""Query entry points for consensus security metrics over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quorumscope.plans.security import archive, attack_cost, backtest, cleaning, pledges
from quorumscope.sources.schemas import COST_SHEET
from quorumscope.sources.sheets import read_cost_sheet
from quorumscope.sources.tables import Tables


def attack_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly cost of a 33% attack from pledged collateral, along with TVL and ROI."""
    return attack_cost.consensus_security(Tables(spark, data_dir).network_days())


def clean_cost_sheet(
    spark: SparkSession, data_dir: str, sheet_path: str | None = None
) -> DataFrame:
    """Read the directory's cost sheet, or the CSV at ``sheet_path``, as a typed weekly series."""
    sheet = read_cost_sheet(
        spark, sheet_path or Tables(spark, data_dir).path(COST_SHEET)
    )
    return cleaning.clean_records(sheet)


def consensus_security_with_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned cost sheet, extrapolated past its last row in proportion to TVL."""
    tables = Tables(spark, data_dir)
    return attack_cost.consensus_security(tables.network_days(), tables.cost_sheet())


def sheet_files_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each archived sheet from its last row to the end of the network data."""
    tables = Tables(spark, data_dir)
    sheet_rows = cleaning.clean_files(tables.sheet_files())
    anchors = attack_cost.get_anchor_rows(sheet_rows, "record_no", keys=["file_id"])
    return attack_cost.extrapolate_proportionally(anchors, tables.network_days())


def extension_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of proportional extrapolation against each sheet's later rows."""
    return backtest.extrapolation_errors(
        cleaning.clean_files(Tables(spark, data_dir).sheet_files())
    )


def sheet_vs_estimate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pledge-based estimate with the min, median and max cost across all sheets."""
    tables = Tables(spark, data_dir)
    estimate = attack_cost.estimate_from_pledge(tables.network_days())
    return archive.compare_to_estimate(
        cleaning.clean_files(tables.sheet_files()), estimate
    )


def attack_cost_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress attack cost on TVL per sheet by least squares and predict cost at the latest TVL."""
    tables = Tables(spark, data_dir)
    return archive.fit_cost_trend(
        cleaning.clean_files(tables.sheet_files()), tables.network_days()
    )


def attack_cost_from_sector_pledges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly attack cost as required sectors times the exact median pledge to date."""
    tables = Tables(spark, data_dir)
    return pledges.cost_from_sectors(
        tables.sector_pledges("qa_power_gib"), tables.network_days("qa_power_gib")
    )


def insider_attack_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extra pledge an outsider or the top 1, 5 or 10 owners would need to hold 33%."""
    tables = Tables(spark, data_dir)
    return pledges.insider_cost(tables.provider_days("pledge_fil"), tables.providers())


def pledge_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly active collateral and the attack cost after 180 days without renewals."""
    return pledges.collateral_runoff(
        Tables(spark, data_dir).sector_pledges("expires_on")
    )
