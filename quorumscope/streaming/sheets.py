"""Incrementally merge uploaded cost sheets into one up-to-date weekly series."""

from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, struct

from quorumscope.plans.security.cleaning import clean_records
from quorumscope.sources.schemas import SHEET_FILES, Source
from quorumscope.sources.sheets import parse_sheet_records
from quorumscope.sources.store import TableStore

# The first three columns are the sort key that selects the latest record; the rest are payload.
_RECORD_COLUMNS = (
    "uploaded_at",
    "file_id",
    "record_no",
    "attack_cost_m",
    "tvl_m",
    "roi",
)


class SheetUploads:
    """Maintains the latest uploaded record per date and the number of ``files`` with that date."""

    source: ClassVar[Source] = SHEET_FILES
    result: ClassVar[str] = "current_sheet"

    def absorb(self, store: TableStore, batch_df: DataFrame) -> None:
        """Upsert a batch's records. A late-arriving older upload never overwrites a newer one."""
        latest_record = F.max(struct(*_RECORD_COLUMNS)).alias("winner")
        incoming_df = (
            clean_records(parse_sheet_records(batch_df))
            .groupBy("date")
            .agg(latest_record, count_distinct("file_id").alias("files"))
            .select("date", "winner.*", "files")
        )
        merged_df = (
            store.together_with(self.result, incoming_df)
            .groupBy("date")
            .agg(latest_record, F.sum("files").alias("files"))
        )
        store.replace(self.result, merged_df.select("date", "winner.*", "files"))
