"""Column expressions and row filters shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from quorumscope.llm.bloom import split_by_ids
from quorumscope.scratch import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(text_or_empty())


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster ``lower`` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def in_fold(fold: int, folds: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % folds`` equals ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct to avoid name collisions, and add its ``row_key``."""
    rows = documents.select(
        "doc_id", text_hash().alias("text_hash"), struct("*").alias("row")
    )
    return rows.select(row_key(), "row")


def row_hash() -> Column:
    """Hash the entire ``row`` struct for use as a tiebreaker."""
    return xxhash64(col("row").cast("string"))


def row_key() -> Column:
    """Combine ``doc_id`` and ``text_hash`` into a null-safe join key."""
    # Using one type for stored and computed keys avoids a cast in the join and a second shuffle.
    key = struct("doc_id", "text_hash").cast("struct<doc_id: long, text_hash: long>")
    return key.alias("row_key")


def filter_by_verdicts(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop the documents whose verdict has ``kept`` set to false, preserving all columns.

    ``verdicts`` is keyed by ``doc_id`` and ``text_hash``. Rows that cannot match a rejected id skip
    the join, so their text is not shuffled even if the rejected set is too large to broadcast.
    """
    rejected = materialize(
        verdicts.filter(~col("kept")).select("doc_id", "text_hash").distinct()
    )
    unmatched, candidates = split_by_ids(documents, rejected)
    retained = to_keyed_rows(candidates).join(
        rejected.select(row_key()), "row_key", "left_anti"
    )
    return unmatched.union(retained.select("row.*"))
