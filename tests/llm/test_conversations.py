"""All chat turns in these tests are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, when

from quorumscope.llm.conversations import EditCosts, repair_conversations
from quorumscope.llm.queries import read_table
from tests.llm.support import read_sample_rows, with_conflicting_columns, split_words
from tests.support import assert_rows, collect_rows, settings

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}


def create_conversations_df(spark, rows):
    records = [dict(zip(TURN_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, TURN_SCHEMA))


def brute_force_reports(rows, costs: EditCosts = EditCosts()) -> list[tuple]:
    """Build each conversation's report by searching edit scripts by cost, then lexicographically."""
    rows_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        rows_by_conv_id[conv_id].append(
            (turn is not None, turn, role or "", text or "")
        )
    reports = []
    for conv_id, conv_rows in rows_by_conv_id.items():
        turns = {turn for has_turn, turn, *_ in conv_rows if has_turn}
        messages = [row[2:] for row in sorted(conv_rows)]
        faults = [
            detect_message_fault(message, messages[:i])
            for i, message in enumerate(messages)
        ]
        transitions = [
            prev_role[:1] + next_role[:1]
            for (prev_role, _), (next_role, _) in pairwise(messages)
        ]
        cost, edit_script, repaired = find_min_cost_edit_script(messages, faults, costs)
        reports.append(
            (
                conv_id,
                max(turns) - min(turns) + 1 - len(turns) if turns else 0,
                *map(faults.count, ("blank", "duplicate", "truncated")),
                sum(pair not in ("su", "ua", "au") for pair in transitions),
                cost,
                edit_script,
                hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
            )
        )
    return reports


def detect_message_fault(
    message: tuple[str, str], previous_messages: list
) -> str | None:
    if not (words := split_words(message[1])):
        return "blank"
    if message in previous_messages:
        return "duplicate"
    return None if words[-1][-1] in ".!?" else "truncated"


def find_min_cost_edit_script(
    messages: list, faults: list, costs: EditCosts
) -> tuple[int, str, tuple]:
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, position, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (position, role_initials) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        visited.add((position, role_initials))
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, repaired
        steps = [(costs.insert, "I", [(role, "")]) for role in ("user", "assistant")]
        if position < len(messages):
            steps.append((costs.delete, "D", []))
        if position < len(messages) and faults[position] in (None, "truncated"):
            penalty, text = (
                costs.truncated * bool(faults[position]),
                messages[position][1],
            )
            steps.append((penalty, "K", [messages[position]]))
            steps += [
                (costs.rerole + penalty, "R", [(role, text)])
                for role in ("user", "assistant")
            ]
        for step_cost, edit, added in steps:
            next_state = (
                cost + step_cost,
                edit_script + edit,
                position + (edit != "I"),
                (*repaired, *added),
            )
            heapq.heappush(heap, next_state)


def test_malformed_conversation_repair_matches_hand_computed_result(spark):
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hello?"),
        (7, 1, "user", "Hello?"),
        (7, 2, "user", "Hello!\n"),
        (7, 5, "user", "Is it raining"),
        (7, 6, "assistant", "No."),
        (7, 7, "user", "Good."),
        (7, 8, "assistant", " \t"),
    ]
    repair = repair_conversations(create_conversations_df(spark, rows[::-1]))
    assert repair.report().first()[:-1] == (7, 2, 1, 1, 1, 3, 17, "KKDRKKKDI")
    assert collect_rows(
        repair.turns().orderBy("position").select("position", "role", "text")
    ) == [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (3, "assistant", "Hello!\n"),
        (4, "user", "Is it raining"),
        (5, "assistant", "No."),
        (6, "user", "Good."),
        (8, "assistant", ""),
    ]
    assert_rows(
        repair.edits()
        .filter("cost > 0")
        .select("turn", "edit", "fault", "cost", "original_role"),
        [
            (1, "D", "duplicate", 4, "user"),
            (2, "R", None, 3, "user"),
            (5, "K", "truncated", 3, "user"),
            (8, "D", "blank", 4, "assistant"),
            (None, "I", None, 3, None),
        ],
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=7, delete=9, insert=1, truncated=2)]
)
def test_short_conversations_get_lexicographically_first_min_cost_script(spark, costs):
    message_types = [
        *product(["system", "user", "assistant", "tool"], ["{}.", "{}"]),
        ("user", ""),
    ]
    templates = [
        template
        for length in range(1, 5)
        for template in product(message_types, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, template in enumerate(templates)
        for turn, (role, text) in enumerate(template)
    ]
    report_df = repair_conversations(
        create_conversations_df(spark, rows), costs
    ).report()
    assert_rows(report_df, brute_force_reports(rows, costs))


def test_edge_case_rows_match_brute_force_across_arrow_batches(spark):
    rng = random.Random(5)
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "agent",
        "User",
        "",
        None,
    ]
    texts = [
        "Yes.",
        "No!",
        "Why? \x0b",
        "and",
        "é…",
        "x.\xa0",
        "\r\n",
        "\x85",
        "",
        None,
    ]
    conv_ids = [None, 0, -1, 2**62, 2**62 + 1, *range(1, 40)]
    turns = [None, -3, 2**62 + 1, *range(9)]
    rows = [tuple(map(rng.choice, (conv_ids, turns, roles, texts))) for _ in range(400)]
    rows += [(50, None, None, None), (51, 0, "user", "word " * 1_000_000)]
    with settings(spark, SMALL_BATCH_CONF):
        repair = repair_conversations(
            with_conflicting_columns(create_conversations_df(spark, rows))
        )
        assert_rows(repair.report(), brute_force_reports(rows))
        original_turns_df = (
            repair.edits().filter("edit != 'I'").select("conv_id", "turn")
        )
        assert_rows(original_turns_df, [row[:2] for row in rows])


def test_repairs_large_conversation_when_backpointers_spill(spark):
    n_turns, turn = 60_000, col("id")
    role = when((turn % 2 == 0) | (turn % 1_000 == 501), "user").otherwise("assistant")
    turns_df = spark.range(n_turns).select(lit(1), turn, role, concat(turn, lit(".")))
    turns_df = turns_df.toDF(*TURN_SCHEMA.names)
    lines = (f"{'assistant' if n % 2 else 'user'}:{n}." for n in range(n_turns))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    edit_script = ("K" * 501 + "R" + "K" * 498) * 60

    executor_conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    executor_conf.set("spark.shuffle.spill.numElementsForceSpillThreshold", "5000")
    try:
        assert_rows(
            repair_conversations(turns_df).report(),
            [(1, 0, 0, 0, 0, 120, 180, edit_script, digest)],
        )
    finally:
        executor_conf.remove("spark.shuffle.spill.numElementsForceSpillThreshold")


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(create_conversations_df(spark, []))
    assert collect_rows(repair.report()) == collect_rows(repair.turns()) == []


def test_repairs_sample_with_single_shuffle(spark, sample_dir):
    report_df = repair_conversations(
        read_table(spark, sample_dir, "conversations")
    ).report()
    assert (
        report_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert_rows(
        report_df, brute_force_reports(read_sample_rows(sample_dir, "conversations"))
    )
