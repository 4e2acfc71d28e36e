"""Detect credentials in text, using a random forest to filter out false positives.

A high-recall regex finds candidates: assigned values in any common syntax, and long opaque tokens.
Most are hashes, IDs, names or placeholders. A random forest trained on labelled findings classifies
each by its length, character transitions, dictionary coverage, path and context words. No feature
encodes the assignment syntax, so the model generalizes across formats. Matching, feature extraction
and inference all run as SQL expressions, and no document text is shuffled.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    inline,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from quorumscope.llm.byte_pairs import read_ranks
from quorumscope.llm.forest import MAX_EXAMPLES, Forest, fit_forest
from quorumscope.llm.text import let, text_hash, text_or_empty
from quorumscope.operators.projection import with_columns_no_pushdown

# Prefixes that can introduce a value.
_VALUE_PREFIX_PATTERNS = (
    r"(?:=>|[=:])[ \t]*+",
    r">",
    r"(?<!\S)-p(?=[a-z]*+[^\sa-z=:-])",
    r"(?<!\S)--?[A-Za-z][\w-]*+[ \t]++(?!-)",
    r"(?<=(?i:password|secret|token|key))\(",
    r"(?i:pass(?:word|wd|phrase)|bearer|identified by)[ \t]++",
)
# URLs and connection strings are searched for nested values rather than matched as a whole.
_NESTED_VALUE_PATTERN = r"://|(?<=[A-Za-z]{3})=[^\s=\x22\x27<]{6}"
# A value has at least six characters. It spans a quoted string, an XML element's text, a URL's
# password or the rest of a line, and otherwise ends at whitespace or a separator.
_VALUE_PATTERNS = (
    rf'(?<=")(?:(?!{_NESTED_VALUE_PATTERN})[^"\\\r\n]|\\.){{6,}}+(?=")',
    rf"(?<=')(?:(?!{_NESTED_VALUE_PATTERN})[^'\\\r\n]|\\.){{6,}}+(?=')",
    rf"(?<=>)(?:(?!{_NESTED_VALUE_PATTERN})[^<>\r\n]){{6,}}+(?=</)",
    r"""(?<=:)[^\s"'/:@]{6,}+(?=@[\w.-]++(?![!#$%*^@]))""",
    r"""(?<!>)[^\s"'`=:]{6,}+(?<![,;)])(?![^\r\n])""",
    r"""(?<!>)(?:[^\s"'`,;&():]|:(?!//)){6,}+(?!://)""",
)
# At least 16 token characters, with a digit or uppercase letter somewhere after the first.
_OPAQUE_TOKEN_PATTERN = (
    r"(?<![\w+/-])(?=[\w+/-]{16})[\w+/-][a-z_+/-]*+[A-Z0-9][\w+/-]*+"
)
_ASSIGNED_VALUE_PATTERN = rf"""((?:{"|".join(_VALUE_PREFIX_PATTERNS)})["']?)(?!//|=)(?:{"|".join(_VALUE_PATTERNS)})"""
# Group 1 captures the prefix, if any. The leading lookarounds only serve to skip mid-word positions.
CANDIDATE_PATTERN = rf"(?:(?<![A-Za-z0-9])|(?=[=:>(]))(?:{_ASSIGNED_VALUE_PATTERN}|{_OPAQUE_TOKEN_PATTERN})"
CONTEXT_CHARS = 48

# Common words in identifiers and placeholders.
DICTIONARY = tuple("""
    abstract access account action adapter address admin and api application array auth base buffer
    build cache change check class client code config connection content context control count
    create custom data default delete dummy element enter env error event example exception factory
    field file filter for format function get group handler here host http index input insert
    instance item key length list load local manager max message method min model name none null
    number object option output page password path placeholder private process provider public query
    read redacted replace request resource response result sample secret server service session set
    size source state status stream string system table test text the time token type update user
    value version view with word write your
    """.split())

# Context keywords that indicate a password, another credential, a non-secret or an example value.
_PASSWORD_WORDS = (
    r"pass(word|wd|phrase|code)?|pwd|(?<![a-z])(pw|pin)|(?<!\S)-p|identified by"
)
_SECRET_WORDS = rf"{_PASSWORD_WORDS}|secret|token|key|auth|bearer|basic|credentials?"
_NON_SECRET_WORDS = (
    r"sha\d*|md5|hash|digest|checksum|integrity|commit|revision|etag|uuid|id|version"
)
_SAMPLE_WORDS = "example|sample|dummy|fake|placeholder"
# A reference to a value stored elsewhere: a variable, template, call, attribute or file path.
_REFERENCE_PATTERN = r"^(\$\{|\{\{|\$[A-Z_]+$|%\w+%$|<.*>$|[./~]*/[a-z]+/|[A-Za-z_]+[.(\[][A-Za-z_.]*\W?$)"
# Path patterns that indicate example data, live configuration and generated hash lists.
_PATH_PATTERNS = {
    "sample_path": r"(?<![a-z])(tests?|examples?|samples?|docs?|fixtures?|mocks?|readme)(?![a-z])",
    "settings_path": r"\.env|config|settings|secret|credential|deploy|\.(ya?ml|ini|properties)$",
    "generated_path": r"lock|\.sum$|\.min\.js$|checksums",
}


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: tuple[str, ...]


def load_vocabulary_words(ranks_file: str) -> tuple[str, ...]:
    """Return ``DICTIONARY`` extended with a tokenizer's words of at least four letters."""
    tokens = (
        token for token in read_ranks(ranks_file) if re.fullmatch(b" [a-z]{4,}", token)
    )
    return (*DICTIONARY, *(token.decode().strip() for token in tokens))


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_examples: int = MAX_EXAMPLES,
) -> SecretModel:
    """Train a classifier on ``find_candidates`` rows labelled with a boolean ``is_secret``.

    At most ``max_examples`` rows are used; see ``fit_forest``. Findings with a null label are
    ignored, and duplicates count once. A model trained on no findings keeps every candidate.
    """
    input_columns = (
        _null_to_empty(name) for name in ("value", "before", "after", "path")
    )
    examples = findings.select(
        *input_columns, col("is_secret").cast("boolean").alias("label")
    )
    forest = fit_forest(
        examples, build_candidate_features(dictionary), max_examples=max_examples
    )
    return SecretModel(forest, tuple(dictionary))


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path_column: str = "path",
    min_probability: float = 0.5,
) -> DataFrame:
    """Find candidate secrets and classify them with ``model``.

    Returns ``doc_id``, ``start``, ``end``, ``preview``, ``probability`` and ``is_secret`` for each
    candidate. The preview shows only two characters to avoid leaking secrets. A probability equal
    to ``min_probability`` counts as a secret. See ``find_candidates`` for offsets and edge cases.
    """
    features = with_columns_no_pushdown(
        find_candidates(documents, path_column),
        build_candidate_features(model.dictionary),
    )
    return with_columns_no_pushdown(
        features, {"probability": model.forest.probability()}
    ).select(
        "doc_id",
        "start",
        (col("start") + F.length("value")).alias("end"),
        concat(substring("value", 1, 2), lit("...")).alias("preview"),
        "probability",
        (col("probability") >= min_probability).alias("is_secret"),
    )


def find_candidates(documents: DataFrame, path_column: str = "path") -> DataFrame:
    """Extract candidate secrets with their surrounding context.

    Returns ``doc_id``, ``path``, ``start``, ``value`` and the text ``before`` and ``after`` it.
    ``start`` is a zero-based character offset. Texts are scanned in full, up to Spark's 2 GB value
    limit; null and empty texts have no candidates. A null path is treated as empty. Duplicate rows
    are reported once. Other columns are ignored, and empty input returns no rows.
    """
    text = col("text")

    def attach_context(parts: Column) -> Column:
        matches, prefixes, gaps = (parts[i] for i in range(3))

        def build_candidate(match: Column, index: Column) -> Column:
            prefix = prefixes[index]
            preceding_text = concat_ws("", get(matches, index - 1), gaps[index])
            return struct(
                index.alias("number"),
                substr(match, F.length(prefix) + 1).alias("value"),
                (F.length(gaps[index]) + F.length(prefix)).alias("gap"),
                concat(right(preceding_text, lit(CONTEXT_CHARS)), prefix).alias(
                    "before"
                ),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        return transform(matches, build_candidate)

    def parse_matches(matches: Column) -> Column:
        prefixes = regexp_extract_all(text, lit(CANDIDATE_PATTERN), 1)
        gaps = split(text, CANDIDATE_PATTERN)
        return when(
            size(matches) > 0, let(array(matches, prefixes, gaps), attach_context)
        )

    candidates = let(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), parse_matches)
    document_keys = ["doc_id", "path", "text_hash"]
    end_offset = F.sum(col("gap") + F.length("value")).over(
        Window.partitionBy(*document_keys).orderBy("number")
    )
    return (
        documents.select(
            "doc_id",
            _null_to_empty(path_column).alias("path"),
            text_or_empty().alias("text"),
        )
        .select("doc_id", "path", text_hash().alias("text_hash"), inline(candidates))
        .distinct()
        .withColumn("start", end_offset - F.length("value"))
        .select("doc_id", "path", "start", "value", "before", "after")
    )


def build_candidate_features(
    dictionary: Sequence[str] = DICTIONARY,
) -> dict[str, Column]:
    """Build numeric features from a candidate's ``value``, ``before``, ``after`` and ``path``."""
    value = col("value")
    length = greatest(F.length("value"), lit(1))
    before = lower("before")
    context = lower(concat_ws(" ", "before", "after"))
    is_url_password = before.rlike(r"://[^\s/:@]*:$") & col("after").startswith("@")

    def is_preceded_by(keyword_pattern: str) -> Column:
        return before.rlike(rf"({keyword_pattern})\W*+$")

    def word_coverage(words: Sequence[str]) -> Column:
        pattern = _build_trie_pattern(sorted({word.lower() for word in words}))
        return 1 - F.length(regexp_replace(lower(value), pattern, "")) / length

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = {
        "length": length,
        "letter_digit_transitions": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_transitions": match_rate(
            r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})"
        ),
        "digit_pairs": match_rate("[0-9](?=[0-9])"),
        "capital_pairs": match_rate("[A-Z](?=[A-Z])"),
        "consonant_pairs": match_rate("(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])"),
        "rare_letters": match_rate("(?i)[jkqvwxz]"),
        "repeated_characters": match_rate(r"(.)(?=\1)"),
        "hexadecimal": match_rate(r"\p{XDigit}"),
        "separators": match_rate(r"[ _.-]"),
        "other_symbols": match_rate(r"[^\w .-]"),
        "dictionary_coverage": word_coverage(dictionary),
        "placeholder_coverage": word_coverage(DICTIONARY),
        "reference": value.rlike(_REFERENCE_PATTERN),
        **{
            name: lower("path").rlike(pattern)
            for name, pattern in _PATH_PATTERNS.items()
        },
        "after_password_word": is_preceded_by(_PASSWORD_WORDS) | is_url_password,
        "after_secret_word": is_preceded_by(_SECRET_WORDS) | is_url_password,
        "after_harmless_word": is_preceded_by(rf"(?<![a-z])({_NON_SECRET_WORDS})"),
        "near_secret_word": context.rlike(rf"(?<![a-z])({_SECRET_WORDS})(?![a-z])"),
        "near_sample_word": context.rlike(rf"(?<![a-z.@])({_SAMPLE_WORDS})(?![a-z])"),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _build_trie_pattern(words: Sequence[str]) -> str:
    """Build a longest-match regex from sorted words, structured as a trie to scale to long lists."""
    branches = [
        re.escape(first_char) + _build_trie_pattern([word[1:] for word in group])
        for first_char, group in groupby(filter(None, words), key=lambda word: word[0])
    ]
    if "" in words:
        branches.append("")
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else "".join(branches)


def _null_to_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit("")).alias(column)
