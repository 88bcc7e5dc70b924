"""Test conversation repair against an exhaustive edit search. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, translate

from halfstar.llm.conversations import repair_conversations
from halfstar.llm.repair_grammar import (
    END,
    FAULTS,
    FULL_PARSE_STATES,
    EditCosts,
    ChartParser,
    terminal,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import documents

pytestmark = pytest.mark.usefixtures("scalable_plans")

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLE_FAULT_STRATEGY = st.tuples(
    st.sampled_from(["system", "user", "assistant", "tool"]),
    st.sampled_from([None, None, *FAULTS]),
)


def candidate_edits(role: str, fault: str | None, text: str = "") -> list[tuple]:
    """Return the possible edits for a row as (cost, audit code, resulting turns) tuples."""
    if fault in ("blank", "duplicate"):
        return [(4, "D", ())]
    penalty = 3 * (fault == "truncated")
    role_changes = [
        (3 + penalty, "R", ((new_role, text),)) for new_role in ("user", "assistant")
    ]
    return [(4, "D", ()), (penalty, "K", ((role, text),)), *role_changes]


INSERTIONS = [
    (3 * n, "I" * n, tuple((role, "") for role in roles))
    for n in range(3)
    for roles in product(("user", "assistant"), repeat=n)
]


def role_initials(turns: tuple) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def find_min_cost_repair(rows: list[tuple], exhaustive: bool = False) -> tuple:
    """Return the minimum-cost repair by extending candidates one edit at a time.

    Unless `exhaustive` is set, keep only the best candidate for each last role after every row.
    """
    repairs = [(0, "", ())]
    for row in [*rows, None]:
        for edits in (INSERTIONS, candidate_edits(*row) if row else [(0, "", ())]):
            extended = (
                (c + d, a + b, t + u) for c, a, t in repairs for d, b, u in edits
            )
            repairs = [
                r for r in extended if re.fullmatch("s?(ua)*u?", role_initials(r[2]))
            ]
        if not exhaustive:
            repairs = {
                role_initials(r[2][-1:]): r for r in sorted(repairs, reverse=True)
            }.values()
    return min(r for r in repairs if re.fullmatch("(s?(ua)+)?", role_initials(r[2])))


def expected_repairs(rows: list[tuple], conv_ids=()) -> tuple[list[tuple], list[tuple]]:
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, *content in rows:
        coalesced = (" " if value is None else value for value in content)
        conversations[conv_id].append((turn is not None, turn or 0, *coalesced))

    report, repaired = [], []
    for conv_id, conv_rows in conversations.items():
        contents, faults = [row[2:] for row in sorted(conv_rows)], []
        for index, (role, text) in enumerate(contents):
            chars = re.findall(r"[^\x20\x09-\x0D]", text)
            fault_flags = (
                not chars,
                (role, text) in contents[:index],
                chars and chars[-1] not in ".!?",
            )
            faults.append(
                next((fault for fault, flag in zip(FAULTS, fault_flags) if flag), None)
            )
        cost, audit, turns = find_min_cost_repair(
            [(r, f, t) for (r, t), f in zip(contents, faults)]
        )
        turn_numbers = {turn for has_turn, turn, *_ in conv_rows if has_turn}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_illegal = sum(
            a + b not in ("su", "ua", "au")
            for a, b in pairwise(role_initials(contents))
        )
        digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
        report.append(
            (conv_id, gaps, *map(faults.count, FAULTS), n_illegal, cost, audit, digest)
        )
        repaired += [(conv_id, index, *turn) for index, turn in enumerate(turns)]
    return report, repaired


def make_malformed_conversations(n_conversations: int, max_turns: int) -> list[tuple]:
    rng, rows = random.Random(0), []
    roles = ["user", "assistant"] * 4 + ["system", "admin", "User", "", None]
    for conv_id in [None, *range(n_conversations)]:
        for turn in range(rng.randint(1, max_turns)):
            text = rng.choice(
                [f"Turn {turn}. ", f"{turn}?", "Yes!", "cut é", " \t", "", None]
            )
            turn_number = rng.choice([turn] * 6 + [turn - 1, 3 * turn, None])
            rows += [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [3]
            )
    return rows


@given(st.lists(ROLE_FAULT_STRATEGY, max_size=4))
@settings(max_examples=150, deadline=None)
def test_parser_finds_min_cost_repair(role_faults):
    terminals = "".join(terminal(*role_fault) for role_fault in role_faults)
    assert (
        ChartParser(EditCosts()).parse(terminals + END)[FULL_PARSE_STATES]
        == find_min_cost_repair(role_faults, exhaustive=True)[:2]
    )


@given(st.lists(ROLE_FAULT_STRATEGY, min_size=8, max_size=130))
@settings(max_examples=60, deadline=None)
def test_nested_charts_preserve_min_cost_repair(role_faults):
    terminals = "".join(terminal(*role_fault) for role_fault in role_faults)
    assert (
        ChartParser(EditCosts()).parse(terminals + END)[FULL_PARSE_STATES]
        == find_min_cost_repair(role_faults)[:2]
    )


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hello?"),
        (7, 1, "user", "Hello?"),
        (7, 2, "user", "Hi."),
        (7, 5, "user", "And then"),
    ]
    repairs = repair_conversations(documents(spark, rows, TURNS_SCHEMA))
    assert repairs.report().first()[:-1] == (7, 2, 0, 1, 1, 3, 11, "KKDRD")
    expected_turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (2, "assistant", "Hi."),
    ]
    assert_same_rows(repairs.turns().drop("conv_id"), expected_turns)


@pytest.mark.parametrize("section_bytes", [1 << 22, 5000])
def test_repairs_malformed_rows_at_different_section_sizes(spark, section_bytes):
    rows = make_malformed_conversations(30, 12) + [
        (99, *row[1:]) for row in make_malformed_conversations(3, 40)
    ]
    rows += [(100, 0, "user", "long " * 100_000), *[(101, None, "user", "Again.")] * 20]
    conv_ids_df = spark.range(98, 103).toDF("conv_id")
    turns_df = documents(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["place", "cost"], lit("x"))
    )
    repairs = repair_conversations(turns_df, conv_ids_df, section_bytes=section_bytes)
    expected_report, expected_turns = expected_repairs(rows, range(98, 103))
    assert_same_rows(repairs.report(), expected_report)
    assert_same_rows(repairs.turns(), expected_turns)
    max_section_turns = repairs.sections.agg(
        F.max(length(translate("audit", "I", "")))
    ).first()[0]
    assert max_section_turns <= section_bytes // 1024 + 1


def test_custom_edit_costs_change_repair(spark):
    turns_df = documents(spark, [(1, 0, "user", "Anyone?")], TURNS_SCHEMA)
    assert repair_conversations(turns_df).report().first().audit == "KI"
    assert (
        repair_conversations(turns_df, costs=EditCosts(insert=5)).report().first().audit
        == "D"
    )


def test_gap_count_is_capped_at_max_bigint(spark):
    rows = [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    assert (
        repair_conversations(documents(spark, rows, TURNS_SCHEMA)).report().first().gaps
        == 2**63 - 1
    )


def test_empty_input_returns_empty_report(spark):
    assert (
        repair_conversations(documents(spark, [], TURNS_SCHEMA)).report().collect()
        == []
    )
