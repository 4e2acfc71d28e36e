"""Allow or block pages using host and path rules and a URL blocklist.

The blocklist may be far too large to broadcast, so a size-bounded blocked Bloom filter (Putze et
al., 2007) rules out most pages without a shuffle. Only candidate matches are shuffled into an exact
hash join, which removes the false positives. The module uses only DataFrame operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)

from quorumscope.llm.bloom import MAX_BLOCKS, BlockedBloomFilter, get_num_blocks
from quorumscope.llm.text import ascii_lower
from quorumscope.operators.joins import skew_safe_lookup_join
from quorumscope.operators.projection import with_columns_no_pushdown
from quorumscope.scratch import materialize, materialize_with_count

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid|ref)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for URLs with the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The rule as reports show it, such as ``example.org/es/``."""
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Label each page as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and
    ``listed``. The longest matching rule applies; ties prefer the longer host, then block over
    allow. If no rule matches, a page is blocked when its canonical URL matches that of a ``url``
    in ``blocklist``.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed; such blocklist
    entries are ignored. Duplicate pages are preserved, and duplicate blocklist entries have no
    effect. Extra columns are ignored, empty input returns no rows, and an empty blocklist blocks
    nothing. URL length is bounded only by Spark's 2 GB value limit.
    """
    url = col("url")
    entries = with_columns_no_pushdown(
        blocklist.select("url"), {"canonical_url": canonical_url(url)}
    )
    entries, n_entries = materialize_with_count(
        entries.select("canonical_url").dropna().distinct()
    )
    bloom = BlockedBloomFilter.of(
        entries, "canonical_url", min(get_num_blocks(n_entries), max_blocks)
    )

    parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "canonical_url": canonical_url(url),
    }
    parsed = with_columns_no_pushdown(pages.select("page_id", "url"), parts).drop("url")
    probed = materialize(bloom.probe(parsed))
    is_candidate = col("possibly_listed") & col("canonical_url").isNotNull()
    non_candidates = probed.filter(~is_candidate)
    joined_candidates = skew_safe_lookup_join(
        probed.filter(is_candidate),
        entries.withColumn("listed", lit(True)).hint("shuffle_hash"),
        "canonical_url",
    )

    is_listed = col("listed").isNotNull()
    blocklist_verdict = when(is_listed, BLOCK).otherwise(ALLOW)
    return (
        non_candidates.unionByName(joined_candidates, allowMissingColumns=True)
        .withColumn("decision", _match_longest_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            "decision.rule",
            coalesce("decision.verdict", blocklist_verdict).alias("verdict"),
            "canonical_url",
            is_listed.alias("listed"),
        )
    )


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return ascii_lower(_extract_url_part(url, r"://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Removes the scheme, user info, ``www.``, default port, repeated and trailing slashes, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = regexp_replace(extract_path(url), r"/(?=/|$)", "")
    parameters = F.filter(
        split(_extract_url_part(url, r"://[^?#]*\??([^#]*)"), "&"),
        lambda parameter: (parameter != "")
        & ~parameter.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


def _extract_url_part(url: Column, pattern: str) -> Column:
    return regexp_extract(coalesce(url, lit("")), pattern, 1)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(
            ascii_lower(lit(f".{rule.host}"))
        )
        decision = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), decision)

    ranked = sorted(
        rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict == ALLOW)
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(match_rule, ranked), no_match)
