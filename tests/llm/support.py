"""Small synthetic corpora and helpers for testing the corpus operators."""

import random
import re
import zlib
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_key text_hash digest kept keep_id words size count block run place score label start "
    "value host rule verdict epoch parts node stratum quality training odd.name"
).split()


def create_corpus_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text, lang, source)``, padding short rows with nulls."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_sample_rows(data_dir: str, table: str = "documents") -> list[tuple]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]


def generate_text(seed: object, n_words: int, vocabulary: int = 100_000) -> str:
    """Generate ``n_words`` random words, grouped into twelve-word sentences."""
    rng = random.Random(str(seed))
    suffixes = ["", "."]
    return " ".join(
        f"w{rng.randrange(vocabulary)}{suffixes[n % 12 == 11]}" for n in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def is_in_fold(doc_id: int | None, fold: int, n_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold


EDGE_CASE_ROWS = [
    (-5, None, None, None),
    (-4, "", "en", "web"),
    (-3, " \t\r\n\x0b\x0c ", "en", ""),
    (-2, "one", None, "web"),
    (-1, "ONE", "en", None),
    (9_001, "École ÉTÉ K İ 😀 a\x00b c\x1fd\x85e", "fr", "wéb"),
    (9_002, "école été k i 😀 a\x00b c\x1fd\x85e", "fr", "😀"),
    (9_003, f"  {generate_text('repeated', 70)}\n", "en", "web"),
    (9_003, f"  {generate_text('repeated', 70)}\n", "en", "web"),
    (9_004, generate_text("one of two texts", 60), "en", "books"),
    (9_004, "under the same id", "en", "books"),
    (None, generate_text("no id", 80), "en", None),
    (2**62, generate_text("very long", 150_000), "en", "books"),
]
