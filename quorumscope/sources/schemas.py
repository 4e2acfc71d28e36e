"""Source table schemas and schema validation."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, timestamp_add, unix_micros
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

PROVIDER = "storage_provider_id"
OWNER = "owner_id"
REWARD = "block_rewards_fil"


class SchemaError(ValueError):
    """Raised when an expected source column is missing or has an incompatible type."""


@dataclass(frozen=True, eq=False)
class Source:
    """A source table schema: columns required by every job, and optional ones used by some."""

    name: str
    required: dict[str, str]
    optional: dict[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The required columns as a DDL schema string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.required.items())

    def conform(self, df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Select the required columns and ``extra_columns``, cast to their declared types.

        Raises ``SchemaError``, naming the table and every invalid column, before any row is read.
        """
        expected_types = self.required | {
            name: self.optional[name] for name in extra_columns
        }
        actual_types = {column.name: column.dataType for column in df.schema}
        errors = []
        for name, dtype in expected_types.items():
            if name not in actual_types:
                errors.append(f"column {name} is missing")
            elif not _is_compatible_type(actual_types[name], dtype):
                errors.append(
                    f"column {name} is {actual_types[name].simpleString()}, not {dtype}"
                )
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return df.select(
            [
                _cast_column(name, actual_types[name], dtype)
                for name, dtype in expected_types.items()
            ]
        )


PROVIDER_DAYS = Source(
    "provider_days",
    {"date": "date", PROVIDER: "string", REWARD: "double"},
    {"qa_power_gib": "bigint", "pledge_fil": "double"},
)
PROVIDERS = Source(
    "providers",
    {PROVIDER: "string", OWNER: "string"},
    {"worker_id": "string", "control_ids": "array<string>", "region_name": "string"},
)
ANNEX_PROVIDER_DAYS = replace(PROVIDER_DAYS, name="annex_provider_days")
ANNEX_PROVIDERS = replace(PROVIDERS, name="annex_providers")
NETWORK_DAYS = Source(
    "network_days",
    {"date": "date", "locked_fil": "double", "pledge_collateral_fil": "double"},
    {"qa_power_gib": "bigint"},
)
COST_SHEET = Source(
    "cost_sheet",
    {
        "line_no": "bigint",
        "state_time": "string",
        "cost_text": "string",
        "locked_text": "string",
        "roi_text": "string",
    },
)
SHEET_FILES = Source(
    "sheet_files",
    {"file_id": "bigint", "uploaded_at": "timestamp_ntz", "content": "string"},
)
REWARD_UPDATES = Source(
    "reward_updates",
    {
        "update_id": "bigint",
        "issued_at": "timestamp_ntz",
        "date": "date",
        PROVIDER: "string",
        REWARD: "double",
        "is_deleted": "boolean",
    },
)
OWNER_CHANGES = Source(
    "owner_changes",
    {
        "change_id": "bigint",
        PROVIDER: "string",
        "effective_on": "date",
        "old_owner_id": "string",
        "new_owner_id": "string",
    },
)
SECTOR_PLEDGES = Source(
    "sector_pledges",
    {"activated_on": "date", "initial_pledge_fil": "double"},
    {"expires_on": "date", "qa_power_gib": "bigint"},
)

# Source types that can be cast to each declared type without changing a value's meaning.
_CASTABLE_TYPES = {
    "double": (NumericType,),
    "bigint": (IntegralType,),
    "string": (IntegralType,),
    "date": (TimestampType, TimestampNTZType),
    "timestamp_ntz": (TimestampType,),
}


def _is_compatible_type(actual_type: DataType, expected_type: str) -> bool:
    return actual_type.simpleString() == expected_type or isinstance(
        actual_type, _CASTABLE_TYPES.get(expected_type, ())
    )


def _cast_column(name: str, actual_type: DataType, expected_type: str) -> Column:
    column = col(name)
    if actual_type.simpleString() == expected_type:
        return column
    if isinstance(actual_type, TimestampType):
        # A plain cast would use the session time zone instead of UTC.
        epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        column = timestamp_add("microsecond", unix_micros(column), epoch)
    return column.cast(expected_type).alias(name)
