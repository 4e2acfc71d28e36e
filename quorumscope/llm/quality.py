"""Quality filters with cutoffs calibrated on labelled documents to bound the false rejection rate.

Each rule has a grid of cutoffs from lenient to strict, fixed independently of the labels, so all
labelled documents serve as a holdout set. In each stratum, exact binomial tests run along the grid
and stop at the first cutoff whose false rejection rate cannot be certified to be within the rule's
risk budget. Fixed-sequence testing needs no multiple-testing correction, and a Bonferroni
correction covers the strata and rules ("Learn then Test", Angelopoulos et al., 2021). The guarantee
then holds for any certified cutoff. Only DataFrame operations are used, and no text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    floor,
    get,
    greatest,
    lead,
    least,
    length,
    lit,
    map_from_entries,
    max_by,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from quorumscope.llm.binomial import compute_allowed_failures
from quorumscope.llm.text import WORD_PATTERN, let, text_hash, text_or_empty, words
from quorumscope.operators.joins import lookup_join
from quorumscope.operators.projection import explode_variants
from quorumscope.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

NUM_CUTOFF_STEPS = 101


@dataclass(frozen=True)
class Rule:
    """A quality rule that rejects documents whose ``measure`` crosses a cutoff.

    ``measure`` is a SQL expression over the output of ``measure_documents``. The cutoff lies
    between ``lenient`` and ``strict``, and values past it in the direction of ``lenient`` are
    rejected. Rules split the risk budget by ``weight``; a larger share needs fewer labels.
    """

    name: str
    measure: str
    lenient: float
    strict: float
    weight: float = 1.0

    def first_rejecting_step(self) -> Column:
        """Return the most lenient step that rejects a row, or ``NUM_CUTOFF_STEPS`` if none does."""
        position = (expr(self.measure) - self.lenient) / self.step_size
        step = coalesce(floor(position) + 1, lit(NUM_CUTOFF_STEPS))
        return least(greatest(step, lit(0)), lit(NUM_CUTOFF_STEPS))

    @property
    def step_size(self) -> float:
        """The signed distance between adjacent cutoffs."""
        return (self.strict - self.lenient) / (NUM_CUTOFF_STEPS - 1)


RULES = (
    Rule(
        "symbols",
        "try_divide(n_symbols, word_chars)",
        lenient=0.5,
        strict=0.0,
        weight=6.0,
    ),
    Rule("capitals", "try_divide(n_capitals, word_chars)", lenient=1.0, strict=0.1),
    Rule(
        "duplicate_lines", "try_divide(n_dup_lines, n_lines)", lenient=1.0, strict=0.1
    ),
    Rule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", lenient=0.5, strict=0.1
    ),
    Rule("word_length", "try_divide(word_chars, n_words)", lenient=30.0, strict=8.0),
)


@dataclass(frozen=True)
class RiskControl:
    """Settings that bound each stratum's false rejection rate by ``risk`` with ``confidence``.

    The guarantee covers documents that pass the base rules, and the labelled documents must be a
    random sample of those. Each stratum is calibrated on its own labels only. When choosing among
    certified cutoffs, rejecting one good document offsets rejecting ``rejection_cost`` bad ones.
    """

    risk: float = 0.05
    confidence: float = 0.95
    strata: Sequence[str] = ("lang",)
    rejection_cost: float = 5.0
    rules: Sequence[Rule] = RULES

    def __post_init__(self) -> None:
        if not (0 < self.risk < 1 and 0 < self.confidence < 1 and self.rules):
            raise ValueError(
                "risk and confidence must lie between 0 and 1, and rules be given"
            )


def evaluate_quality(
    documents: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return the ``measure_documents`` columns plus ``kept``, ``failed_rules`` and ``calibrated``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null and conflicting labels
    are ignored, and duplicates count once. A stratum with too few labels to certify any cutoff is
    not ``calibrated``, and only the base rules apply to it. Null and empty texts fail those rules.

    Null is treated as its own stratum, duplicate rows are each evaluated, and a measure equal to
    its cutoff passes. Other columns are ignored, and empty input returns no rows. A text is limited
    to about 100 million words, because its word array must fit in a single 2 GB value.
    """
    measures = materialize(measure_documents(documents, control.strata))
    steps_by_rule = map_from_entries(collect_list(struct("rule", "step"))).alias(
        "steps"
    )
    cutoffs = calibrate_cutoffs(measures, labels, control).filter(
        col("allowed").isNotNull()
    )
    with_steps = lookup_join(
        measures, cutoffs.groupBy("stratum").agg(steps_by_rule), "stratum"
    )

    def name_if_failed(rule: Rule) -> Column:
        return when(rule.first_rejecting_step() <= col("steps")[rule.name], rule.name)

    failed_rules = concat_ws(",", *map(name_if_failed, control.rules))
    return with_steps.select(
        *measures.columns,
        (~col("base_failed") & (failed_rules == "")).alias("kept"),
        failed_rules.alias("failed_rules"),
        col("steps").isNotNull().alias("calibrated"),
    )


def measure_documents(documents: DataFrame, strata: Sequence[str] = ()) -> DataFrame:
    """Compute full-text quality metrics and flag short or repetitive texts as ``base_failed``.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words covered by repeated trigrams, including the first occurrence.
    """
    text = col("text")
    stratum_values = (col(name).cast("string") for name in strata)
    tokenized = documents.select(
        "doc_id",
        to_json(array(*stratum_values).cast("array<string>")).alias("stratum"),
        text_or_empty().alias("text"),
    ).withColumns(
        {
            "words": words(text),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    measures = tokenized.select(
        "doc_id",
        text_hash().alias("text_hash"),
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return measures.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def calibrate_cutoffs(
    measures: DataFrame, labels: DataFrame, control: RiskControl
) -> DataFrame:
    """Return the selected ``cutoff``, its ``step`` and test statistics per ``stratum`` and ``rule``.

    ``cutoff`` and ``step`` are null, disabling the rule, if no cutoff is certified or none has a
    positive net gain. Among cutoffs that reject the same labelled documents, the midpoint is used.
    """
    counts = materialize(_count_holdout_labels(measures, labels, control))
    # Tests with too few trials to reach significance even without correction cannot cause a
    # type I error, so exclude them from the Bonferroni correction (Tarone, 1990).
    tests = counts.groupBy("stratum", "rule", "risk").agg(F.sum("good").alias("trials"))
    has_enough_trials = F.pow(1 - col("risk"), "trials") <= 1 - control.confidence
    n_tests = max(1, tests.filter(has_enough_trials).count())

    rule_window = Window.partitionBy("stratum", "rule")
    cumulative_window = rule_window.orderBy("first_step")
    last_step = lead("first_step", default=NUM_CUTOFF_STEPS).over(cumulative_window) - 1
    step_stats = counts.withColumns(
        {
            "trials": F.sum("good").over(rule_window),
            "good_rejected": F.sum("good").over(cumulative_window),
            "bad_rejected": F.sum("bad").over(cumulative_window),
            "step": floor((col("first_step") + last_step) / 2),
        }
    )
    allowed_failures = compute_allowed_failures(
        step_stats, (1 - control.confidence) / n_tests
    )

    net_gain = col("bad_rejected") - control.rejection_cost * col("good_rejected")
    is_certified = (col("first_step") < NUM_CUTOFF_STEPS) & (
        col("good_rejected") <= col("allowed")
    )
    ranking_key = when(is_certified & (net_gain > 0), struct(net_gain, -col("step")))
    cutoff = (col("lenient") + col("step") * col("step_size")).alias("cutoff")
    candidate = struct("step", cutoff, "good_rejected", "bad_rejected")
    group_keys = ["stratum", "rule", "risk", "trials", "allowed"]
    return (
        step_stats.join(allowed_failures, ["trials", "risk"])
        .groupBy(*group_keys)
        .agg(max_by(candidate, ranking_key).alias("choice"))
        .select(*group_keys, "choice.*")
    )


def _count_holdout_labels(
    measures: DataFrame, labels: DataFrame, control: RiskControl
) -> DataFrame:
    """Count ``good`` and ``bad`` documents per stratum, rule and first rejecting step."""
    quality = col("quality").cast("int")
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(when(F.min(quality) == F.max(quality), F.min(quality)).alias("quality"))
        .filter(col("quality").isin(0, 1))
    )
    holdout = (
        measures.filter(~col("base_failed"))
        .join(consistent_labels, "doc_id")
        .distinct()
    )
    total_weight = sum(rule.weight for rule in control.rules)
    exploded_rules = explode_variants(
        {
            "rule": lit(rule.name),
            "risk": lit(control.risk * rule.weight / total_weight),
            "lenient": lit(float(rule.lenient)),
            "step_size": lit(rule.step_size),
            "first_step": rule.first_rejecting_step(),
        }
        for rule in control.rules
    )
    group_keys = ["stratum", "rule", "risk", "lenient", "step_size", "first_step"]
    return (
        holdout.select("stratum", "quality", exploded_rules)
        .groupBy(*group_keys)
        .agg(F.sum("quality").alias("good"), F.sum(1 - col("quality")).alias("bad"))
    )


def _count_repeated_words(text_words: Column) -> Column:
    """Count words in repeated n-grams, sorting by 64-bit hash to make duplicates adjacent."""

    def hash_ngram(word: Column, start: Column) -> Column:
        next_words = (text_words[start + offset] for offset in range(1, REPEAT_WINDOW))
        return struct(xxhash64(word, *next_words).alias("hash"), start.alias("start"))

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            prev_ngram = get(ngrams, index - 1)
            next_ngram = get(ngrams, index + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        return sort_array(F.filter(ngrams, is_repeated)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_until_next(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_until_next), lit(0), lambda acc, n: acc + n
        )

    n_ngrams = greatest(size(text_words) - REPEAT_WINDOW + 1, lit(0))
    ngrams = sort_array(transform(F.slice(text_words, 1, n_ngrams), hash_ngram))
    return let(let(ngrams, find_repeated_starts), count_covered_words)
