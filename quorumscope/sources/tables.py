"""Parquet readers with schema validation. A path can be any URI that Spark can read."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quorumscope.sources import schemas
from quorumscope.sources.schemas import Source


def read_source(
    spark: SparkSession, source: Source, path: str, *extra_cols: str
) -> DataFrame:
    """Read a source's required columns and ``extra_cols``, failing fast on a schema mismatch."""
    return source.conform(spark.read.parquet(path), extra_cols)


@dataclass(frozen=True)
class Tables:
    """The source tables in one data folder, each stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, source: Source) -> str:
        """Return the path of ``source`` in the data folder."""
        return posixpath.join(self.folder, f"{source.name}.parquet")

    def read(self, source: Source, *extra_cols: str) -> DataFrame:
        """Read the required columns of ``source``, plus ``extra_cols``."""
        return read_source(self.spark, source, self.path(source), *extra_cols)

    def provider_days(self, *extra_cols: str) -> DataFrame:
        """Read daily rewards per provider."""
        return self.read(schemas.PROVIDER_DAYS, *extra_cols)

    def providers(self, *extra_cols: str) -> DataFrame:
        """Read the snapshot of the provider-to-owner mapping."""
        return self.read(schemas.PROVIDERS, *extra_cols)

    def network_days(self, *extra_cols: str) -> DataFrame:
        """Read daily network-wide totals."""
        return self.read(schemas.NETWORK_DAYS, *extra_cols)

    def cost_sheet(self) -> DataFrame:
        """Read an analyst's attack-cost sheet, with cells as raw strings."""
        return self.read(schemas.COST_SHEET)

    def sheet_files(self) -> DataFrame:
        """Read the archive of uploaded cost sheets, one CSV file per row."""
        return self.read(schemas.SHEET_FILES)

    def reward_updates(self) -> DataFrame:
        """Read the feed of late, corrected and deleted rewards."""
        return self.read(schemas.REWARD_UPDATES)

    def owner_changes(self) -> DataFrame:
        """Read the log of ownership transfers."""
        return self.read(schemas.OWNER_CHANGES)

    def sector_pledges(self, *extra_cols: str) -> DataFrame:
        """Read the collateral pledged for each sector."""
        return self.read(schemas.SECTOR_PLEDGES, *extra_cols)
