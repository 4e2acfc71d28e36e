"""Parse and validate manually entered cost sheet records, and report rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from quorumscope.functions.numbers import to_millions, round_exact
from quorumscope.functions.text import parse_date, parse_number, strip
from quorumscope.operators.projection import with_columns_no_pushdown
from quorumscope.parameters import SECURITY_SAMPLING
from quorumscope.sources.sheets import HEADERS, parse_sheet_records

# Spreadsheet division-by-zero error, treated as a missing value.
DIVISION_ERROR = "#DIV/0!"


def clean_records(
    records: DataFrame, weekday: int = SECURITY_SAMPLING.weekday
) -> DataFrame:
    """Return valid records on ``weekday`` as ``date``, ``attack_cost_m``, ``tvl_m`` and ``roi``.

    Columns other than the four sheet columns, such as a line number, are passed through. Amounts
    are in millions and rounded; ``roi`` is the analyst's reported value and may be null.
    """
    sampled = records.filter(F.weekday(parse_date(strip("state_time"))) == weekday)
    valid_records = _parse_records(sampled).filter(_first_validation_error().isNull())
    return valid_records.select(
        *_passthrough_columns(records),
        "date",
        round_exact(to_millions(col("cost"))).alias("attack_cost_m"),
        round_exact(F.abs("locked")).alias("tvl_m"),
        round_exact(col("roi")).alias("roi"),
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return invalid records on any weekday with the first error's ``reason`` and ``cell_text``."""
    validated = with_columns_no_pushdown(
        _parse_records(records), {"fault": _first_validation_error()}
    )
    return validated.filter(col("fault").isNotNull()).select(
        *_passthrough_columns(records), "fault.*"
    )


def clean_files(files: DataFrame) -> DataFrame:
    """Parse and clean archived sheets into weekly rows keyed by ``file_id`` and ``record_no``."""
    return clean_records(parse_sheet_records(files.select("file_id", "content")))


def _passthrough_columns(records: DataFrame) -> list[str]:
    return [name for name in records.columns if name not in HEADERS]


def _parse_records(records: DataFrame) -> DataFrame:
    parsed_cols = {
        "date": parse_date(col("state_time")),
        "cost": parse_number(col("cost_text")),
        "locked": parse_number(col("locked_text")),
        "roi": parse_number(col("roi_text")),
    }
    return with_columns_no_pushdown(
        records.withColumns({name: strip(name) for name in HEADERS}), parsed_cols
    )


def _first_validation_error() -> Column:
    """Return the first error as a (``reason``, ``cell_text``) struct, or null if valid."""
    rules = [
        ("no_date", "state_time", col("state_time") == ""),
        ("no_cost", "cost_text", _is_missing("cost_text")),
        ("bad_cost", "cost_text", col("cost").isNull()),
        ("bad_locked", "locked_text", col("locked").isNull()),
        ("bad_roi", "roi_text", col("roi").isNull() & ~_is_missing("roi_text")),
        ("bad_date", "state_time", col("date").isNull()),
    ]
    return coalesce(
        *(
            when(
                is_invalid,
                struct(lit(reason).alias("reason"), col(col_name).alias("cell_text")),
            )
            for reason, col_name, is_invalid in rules
        )
    )


def _is_missing(col_name: str) -> Column:
    return col(col_name).isin("", DIVISION_ERROR)
