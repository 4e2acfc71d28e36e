"""Repair conversations using the minimum-cost edits that produce a valid role sequence.

A valid conversation is either empty, or an optional system turn followed by one or more
user/assistant pairs. Roles are identified by their first letter. Dynamic programming over this
four-state grammar finds the edits without loading a whole conversation into memory:

1. Shuffle once by conversation, flag faulty rows and sort by turn in descending order.
2. Run the backward pass. Its state, four costs, carries over between Arrow batches, and each row is
   emitted with its best moves packed into 16 bits of backpointers.
3. Sort the rows back into forward order. Spark spills very large conversations to disk.
4. Run the forward pass, following the backpointers from the first turn.
"""

import hashlib
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cache
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    right,
    row_number,
    rtrim,
    when,
)

from quorumscope.llm.batches import batch_rows_by_size
from quorumscope.llm.text import text_or_empty

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
TERMINAL_PUNCTUATION = (".", "!", "?")

# The state is the initial of the last output role, or empty at the start.
_STATES = ("", "s", "u", "a")
_VALID_TRANSITIONS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
_EXPECTED_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}
_CLOSING_ROLES = {"": (), "s": ("user", "assistant"), "u": ("assistant",), "a": ()}
# Possible edit sequences for one row, in ASCII order. A backpointer is an index into this list.
_MOVES = sorted(INSERT * n + edit for n in range(3) for edit in (KEEP, REROLE, DELETE))
_POINTER_BITS = 4

_SORT_COLUMNS = ("turn", "role", "text", "occurrence")
_BATCH_CHARS = 1 << 22
_POINTER_SCHEMA = (
    "conv_id string, turn string, role string, fault string, from_end long, pointers int, "
    "text string"
)
_EDIT_SCHEMA = (
    "conv_id long, position long, turn long, edit string, fault string, cost long, "
    "original_role string, role string, text string"
)
_REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "repaired_sha256 string, audit string"
)


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit type. Keeping a row is free, but retaining a ``truncated`` row adds a penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("costs must be positive")

    def of(self, edit: str, fault: str | None) -> int:
        """Return the cost of applying ``edit`` to a row with the given fault."""
        if edit in (DELETE, INSERT):
            return self.delete if edit == DELETE else self.insert
        return self.rerole * (edit == REROLE) + self.truncated * (fault == TRUNCATED)


class Edit(NamedTuple):
    """A single edit. Insertions have empty ``text`` and no ``turn`` or ``original_role``."""

    conv_id: int | None
    position: int
    turn: int | None
    edit: str
    fault: str | None
    cost: int
    original_role: str | None
    role: str
    text: str


@dataclass(frozen=True)
class Repair:
    """Minimum-cost conversation repairs, represented as sorted rows with backpointers."""

    pointers: DataFrame
    costs: EditCosts

    def edits(self) -> DataFrame:
        """Return one ``Edit`` per input row and inserted turn, with a zero-based ``position``."""
        costs = self.costs
        return self.pointers.mapInPandas(
            lambda batches: _iter_pandas_batches(_trace_edits(batches, costs)),
            _EDIT_SCHEMA,
        )

    def turns(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, increasing ``position``, ``role`` and ``text``."""
        is_retained = col("edit") != DELETE
        return (
            self.edits()
            .where(is_retained)
            .select("conv_id", "position", "role", "text")
        )

    def report(self) -> DataFrame:
        """Aggregate the edits per conversation in a single streaming pass.

        ``gaps`` counts missing turn numbers, each of the three faults has a count column, and
        ``illegal`` counts invalid role transitions between adjacent rows. ``audit`` concatenates
        the edit codes, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
        """
        costs = self.costs

        def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            conversations = groupby(_trace_edits(batches, costs), attrgetter("conv_id"))
            return _iter_pandas_batches(
                (conv_id, *_summarize_edits(edits)) for conv_id, edits in conversations
            )

        metric_columns = ["gaps", *FAULTS, "illegal", "cost"]
        report_df = self.pointers.mapInPandas(summarize, _REPORT_SCHEMA)
        return report_df.select("conv_id", *metric_columns, "audit", "repaired_sha256")


def repair_conversations(
    conversations: DataFrame, costs: EditCosts = EditCosts()
) -> Repair:
    """Repair conversations given as rows of integer ``conv_id`` and ``turn``, ``role`` and ``text``.

    Each row is flagged with the first matching fault: ``blank`` (only ASCII whitespace),
    ``duplicate`` (same role and text as an earlier row) or ``truncated`` (does not end in
    ``TERMINAL_PUNCTUATION``). Blank and duplicate rows are always deleted. Ties between equal-cost
    repairs are broken by the ASCII order of their edit codes.

    Rows are ordered by turn (nulls first), role and text, so a repeated row is a duplicate. A null
    role or text is treated as empty, and rows with a null id form one conversation. Other columns
    are ignored, and empty input returns no rows. Text can be up to Spark's 2 GB value limit.
    Conversation length is unlimited, but each conversation is streamed through a single task.
    """
    pointers_df = (
        _flag_faults(conversations)
        .sortWithinPartitions("conv_id", *map(desc, _SORT_COLUMNS))
        # Cast ids and turns to string to keep precision: pandas converts integers with nulls to float.
        .selectExpr("string(conv_id)", "string(turn)", "role", "fault", "text")
        .mapInPandas(
            lambda batches: _iter_pandas_batches(_compute_pointers(batches, costs)),
            _POINTER_SCHEMA,
        )
    )
    return Repair(pointers_df.sortWithinPartitions("conv_id", desc("from_end")), costs)


def _flag_faults(conversations: DataFrame) -> DataFrame:
    last_char = right(rtrim("text", lit(string.whitespace)), lit(1))
    dedup_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        when(col("last_mark") == "", BLANK)
        .when(col("occurrence") > 1, DUPLICATE)
        .when(~col("last_mark").isin(*TERMINAL_PUNCTUATION), TRUNCATED)
    )
    normalized_df = conversations.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    return (
        normalized_df.repartition("conv_id")
        .withColumns(
            {"last_mark": last_char, "occurrence": row_number().over(dedup_window)}
        )
        .withColumn("fault", fault)
    )


def _compute_pointers(
    batches: Iterable[pd.DataFrame], costs: EditCosts
) -> Iterator[tuple]:
    """Yield each row with its offset from the end and backpointers. Expects reverse turn order."""
    cached_step = cache(lambda *args: _backward_step(costs, *args))
    terminal_costs = tuple(
        costs.insert * len(_CLOSING_ROLES[state]) for state in _STATES
    )
    for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
        suffix_costs = terminal_costs
        for from_end, (_, turn, role, fault, text) in enumerate(rows):
            suffix_costs, pointers = cached_step(
                suffix_costs, _get_role_initial(role), fault
            )
            yield conv_id, turn, role, fault, from_end, pointers, text


def _backward_step(
    costs: EditCosts, suffix_costs: Sequence[int], role_initial: str, fault: str | None
) -> tuple[tuple[int, ...], int]:
    """Extend each state's minimum suffix cost by one row, returning the costs and backpointers.

    Only cost differences between states matter. These are bounded, so there are few distinct steps
    to cache.
    """
    best_moves = []
    for state in _STATES:
        candidates = []
        for move_index, move in enumerate(_MOVES):
            if transition := _apply_move(state, move, role_initial, fault):
                cost = sum(costs.of(edit, fault) for edit in move)
                candidates.append(
                    (cost + suffix_costs[_STATES.index(transition[0])], move_index)
                )
        best_moves.append(min(candidates))
    min_cost, _ = min(best_moves)
    pointers = sum(
        move_index << _POINTER_BITS * i for i, (_, move_index) in enumerate(best_moves)
    )
    return tuple(cost - min_cost for cost, _ in best_moves), pointers


@cache
def _apply_move(
    state: str, move: str, role_initial: str, fault: str | None
) -> tuple[str, tuple[str | None, ...]] | None:
    """Return the next state and any role assigned by each edit, or None if the move is invalid."""
    if fault in (BLANK, DUPLICATE) and DELETE not in move:
        return None
    roles = []
    for edit in move:
        role = _EXPECTED_ROLE[state] if edit in (INSERT, REROLE) else None
        if edit == KEEP and (state, role_initial) not in _VALID_TRANSITIONS:
            return None
        if edit != DELETE:
            state = role[0] if role else role_initial
        roles.append(role)
    return state, tuple(roles)


def _trace_edits(batches: Iterable[pd.DataFrame], costs: EditCosts) -> Iterator[Edit]:
    """Yield edits by following the backpointers from each conversation's first row."""
    for key, rows in groupby(_rows(batches), itemgetter(0)):
        conv_id, state, position = key and int(key), "", 0
        for _, turn, original_role, fault, _, pointers, text in rows:
            move = _MOVES[
                (pointers >> _POINTER_BITS * _STATES.index(state)) % 2**_POINTER_BITS
            ]
            state, (*inserted_roles, role) = _apply_move(
                state, move, _get_role_initial(original_role), fault
            )
            yield from _build_insert_edits(conv_id, position, inserted_roles, costs)
            position += len(move)
            edit_fields = move[-1], fault, costs.of(move[-1], fault)
            roles = original_role, role or original_role
            yield Edit(
                conv_id, position - 1, turn and int(turn), *edit_fields, *roles, text
            )
        yield from _build_insert_edits(conv_id, position, _CLOSING_ROLES[state], costs)


def _build_insert_edits(
    conv_id: int | None, start: int, roles: Sequence[str], costs: EditCosts
) -> list[Edit]:
    return [
        Edit(conv_id, position, None, INSERT, None, costs.insert, None, role, "")
        for position, role in enumerate(roles, start)
    ]


def _summarize_edits(edits: Iterable[Edit]) -> tuple:
    fault_counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    separator = ""
    gaps = invalid_transitions = cost = 0
    prev_turn = prev_initial = None
    for edit in edits:
        cost += edit.cost
        audit.append(ord(edit.edit))
        if edit.edit != DELETE:
            digest.update(f"{separator}{edit.role}:{edit.text}".encode())
            separator = "\n"
        if edit.edit != INSERT:
            fault_counts[edit.fault] += 1
            role_initial = _get_role_initial(edit.original_role)
            invalid_transitions += (
                prev_initial is not None
                and (prev_initial, role_initial) not in _VALID_TRANSITIONS
            )
            gaps += prev_turn is not None and max(0, edit.turn - prev_turn - 1)
            prev_turn, prev_initial = edit.turn, role_initial
    metrics = (
        min(gaps, 2**63 - 1),
        *(fault_counts[fault] for fault in FAULTS),
        invalid_transitions,
        cost,
    )
    return *metrics, digest.hexdigest(), audit.decode()


def _get_role_initial(role: str) -> str:
    """Return the role's first letter, or ``?`` if it is not in the grammar."""
    return role[0] if role.startswith(_STATES[1:]) else "?"


def _rows(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from batch.itertuples(index=False, name=None)


def _iter_pandas_batches(rows: Iterable[tuple]) -> Iterator[pd.DataFrame]:
    """Batch rows ending in a text field into size-bounded DataFrames with positional columns."""
    for batch in batch_rows_by_size(rows, _BATCH_CHARS):
        yield pd.DataFrame(map(tuple, batch), dtype=object)
