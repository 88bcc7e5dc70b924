"""Repair conversation structure using minimum-cost edits (see ``repair_grammar``).

The unit of work is a *section*. A typical conversation is a single section and needs one shuffle.
A conversation too large for one task is split into multiple sections that are parsed independently.
Only their chart cells are brought together and combined, and each section is then repaired using
the entry and exit states from the full parse. Both paths produce the same result.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    unhex,
    zeroifnull,
)

from halfstar.llm.batches import stream_groups
from halfstar.llm.repair_grammar import (
    BLANK,
    CLOSED,
    DELETE,
    EXPECTED_ROLE,
    DUPLICATE,
    END,
    FAULTS,
    INSERT,
    KEEP,
    NEXT_STATE,
    OPENING,
    TRUNCATED,
    FULL_PARSE_STATES,
    EditCosts,
    ChartParser,
    combine_cells,
    terminal,
)
from halfstar.llm.tables import stage
from halfstar.operators.lookup import attach
from halfstar.operators.ranking import with_running_total

SECTION_BYTES = 4 << 20
# Fixed per-turn overhead added to the text size, which bounds the number of turns in a section.
TURN_BYTES = 1024
WHITESPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
METRICS_SCHEMA = "".join(f"{name} bigint, " for name in COUNT_COLUMNS) + "audit string"
# A section's placement in its conversation: its entry and exit states, the number of repaired
# turns before it, and the turn number and role of the preceding row.
PLACEMENT_SCHEMA = (
    "entry int, exit int, first_turn bigint, last_turn bigint, last_role string"
)
SINGLE_SECTION_PLACEMENT = {
    "entry": OPENING,
    "exit": CLOSED,
    "first_turn": 0,
    "last_turn": None,
    "last_role": None,
}
CANDIDATES_SCHEMA = (
    "array<struct<entry: int, exit: int, cost: bigint, rank: string, n_turns: bigint>>"
)


@dataclass(frozen=True)
class RepairResult:
    """Repair output with one row per conversation section, holding its metrics and ``turns``."""

    sections: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired turns as ``conv_id``, ``turn`` (0-based), ``role`` and ``text``."""
        exploded_df = self.sections.select(
            "*", posexplode("turns").alias("offset", "repaired")
        )
        turn = col("first_turn") + col("offset")
        return exploded_df.select("conv_id", turn.alias("turn"), "repaired.*")

    def report(self) -> DataFrame:
        """Return one row per ``conv_id`` summarizing the faults found and the edits applied.

        - ``gaps``: count of missing turn numbers from first to last turn, capped at the bigint max.
        - ``blank``, ``duplicate`` and ``truncated``: row counts by first matching fault.
        - ``illegal``: count of invalid role transitions between adjacent rows.
        - ``cost`` and ``audit``: the total edit cost, and the edit sequence as one-letter codes.
        - ``repaired_sha256``: the digest of the repaired turns, formatted as ``role:text`` lines.

        Hashing is sequential, so all sections of a conversation are streamed through one task.
        """
        schema = f"{METRICS_SCHEMA}, repaired_sha256 string"
        return stream_groups(
            self.sections, ["conv_id"], ["section"], _summarize_sections, schema
        )


def repair_conversations(
    turns_df: DataFrame,
    conversations_df: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    section_bytes: int = SECTION_BYTES,
) -> RepairResult:
    """Repair conversations given as ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    Other columns are ignored. Rows are ordered by ``turn`` (nulls first), then by role and text.
    Roles are identified by their first character. A null role or text is replaced with a single
    space, and a null ``conv_id`` is treated as a regular key.

    Each row is assigned the first matching fault: *blank*, *duplicate* (same role and text as an
    earlier row, including exact duplicate rows) or *truncated* (does not end in ``.``, ``!`` or
    ``?``). Blank and duplicate rows are always deleted. Cost ties are broken by choosing the
    lexicographically smallest audit string.

    Every ``conv_id`` in ``conversations_df`` is reported, as an empty conversation if it has no
    turns. Empty inputs produce no rows. Conversations and texts of any length are processed in
    full. ``section_bytes`` bounds the data held per task, excluding the longest text, and does not
    affect the result.
    """
    df = turns_df.select(
        "conv_id",
        col("turn").cast("long"),
        _sanitize_string_column("role"),
        _sanitize_string_column("text"),
    )
    if conversations_df is not None:
        df = df.unionByName(conversations_df.select("conv_id").distinct(), True)
    row_bytes = zeroifnull(octet_length("text")).cast("long") + TURN_BYTES
    size_flags_df = df.groupBy("conv_id").agg(
        (F.sum(row_bytes) > section_bytes).alias("is_large")
    )
    large_convs = stage(size_flags_df.filter("is_large"))

    def repair_sections(sections: DataFrame, *keys: str) -> DataFrame:
        schema = f"first_turn bigint, {METRICS_SCHEMA}, turns array<struct<role: string, text: string>>"
        sort_cols = [
            "turn",
            "role",
            "text",
            *(["repeats"] if "section" in keys else []),
        ]
        return stream_groups(
            sections,
            keys,
            sort_cols,
            partial(_repair_section, ChartParser(costs)),
            schema,
        )

    if not large_convs.n_rows:
        return RepairResult(
            repair_sections(df, "conv_id").withColumn("section", lit(0).cast("long"))
        )
    flagged_df = attach(df, {"conv_id": large_convs}, null_is_key=True)
    single_section_df = repair_sections(
        flagged_df.filter("is_large IS NULL").drop("is_large"), "conv_id"
    )
    sectioned_df = _assign_sections(
        flagged_df.filter("is_large").drop("is_large"), row_bytes, section_bytes
    )
    placed_df = attach(
        sectioned_df,
        {("conv_id", "section"): stage(_compute_placements(sectioned_df, costs))},
        null_is_key=True,
    )
    single_section_df = single_section_df.withColumn("section", lit(0))
    return RepairResult(
        repair_sections(placed_df, "conv_id", "section").unionByName(single_section_df)
    )


def _sanitize_string_column(name: str) -> Column:
    return coalesce(make_valid_utf8(name), lit(" ")).alias(name)


def _assign_sections(df: DataFrame, row_bytes: Column, section_bytes: int) -> DataFrame:
    """Add a ``section`` number and a ``repeats`` flag for duplicates within or across sections."""
    # The IDs break ties between identical rows. Materialize them so they are never recomputed.
    numbered_df = stage(df.withColumn("copy", monotonically_increasing_id())).rows
    ordered_df = with_running_total(
        numbered_df, ["conv_id", "turn", "role", "text", "copy"], row_bytes, "end"
    )
    content_hash = unhex(md5(concat(md5("role"), "text"))).alias("content")
    ordered_df = stage(ordered_df.select("*", content_hash)).rows
    first_occurrences = stage(
        ordered_df.groupBy("conv_id", "content").agg(F.min("end").alias("first"))
    )
    joined_df = attach(
        ordered_df, {("conv_id", "content"): first_occurrences}, null_is_key=True
    )
    derived_exprs = f"end div {section_bytes} AS section", "end > first AS repeats"
    return stage(joined_df.selectExpr(*df.columns, *derived_exprs)).rows


def _compute_placements(sectioned_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each section's placement (``place``) in its conversation's minimum-cost repair."""
    parser = ChartParser(costs)
    sort_cols = ["turn", "role", "text", "repeats"]
    schema = f"options {CANDIDATES_SCHEMA}, last_turn bigint, last_role string"
    cells_df = stream_groups(
        sectioned_df,
        ["conv_id", "section"],
        sort_cols,
        partial(_section_candidates, parser),
        schema,
    )
    schema = f"section bigint, place struct<{PLACEMENT_SCHEMA}>"
    return stream_groups(
        cells_df, ["conv_id"], ["section"], partial(_choose_placements, parser), schema
    )


def _detect_faults(rows: list[dict]) -> Iterator[str | None]:
    seen = set()
    for row in rows:
        dedup_key = (row["role"], row["text"])
        trimmed = row["text"].rstrip(WHITESPACE)
        if not trimmed:
            yield BLANK
        elif dedup_key in seen or row.get("repeats"):
            yield DUPLICATE
        else:
            yield None if trimmed.endswith(SENTENCE_TERMINATORS) else TRUNCATED
        seen.add(dedup_key)


def _read_section(section: Iterable[dict]) -> tuple[list[dict], list[str | None], str]:
    """Return a section's non-placeholder rows, their faults and their grammar terminals."""
    rows = [row for row in section if row["role"] is not None]
    faults = list(_detect_faults(rows))
    return rows, faults, "".join(map(terminal, map(itemgetter("role"), rows), faults))


def _section_candidates(parser: ChartParser, section: Iterable[dict]) -> Iterator[dict]:
    """Yield a section's chart cell, encoding each audit string as one order-preserving character."""
    rows, _, terminals = _read_section(section)
    if rows:
        cell = parser.parse(terminals)
        audits = sorted(audit for _, audit in cell.values())
        candidates = [
            (
                *states,
                cost,
                chr(ord("a") + audits.index(audit)),
                len(audit) - audit.count(DELETE),
            )
            for states, (cost, audit) in cell.items()
        ]
        yield {
            "options": candidates,
            "last_turn": rows[-1]["turn"],
            "last_role": rows[-1]["role"][:1],
        }


def _choose_placements(
    parser: ChartParser, conversation: Iterable[dict]
) -> Iterator[dict]:
    """Combine a conversation's chart cells and yield each section's placement in the best parse."""
    sections = list(conversation)
    cells = [
        {(c["entry"], c["exit"]): (c["cost"], c["rank"]) for c in section["options"]}
        for section in sections
    ]
    _, ranks = combine_cells([*cells, parser.parse(END)])[FULL_PARSE_STATES]
    placement = SINGLE_SECTION_PLACEMENT
    for section, rank in zip(sections, ranks):
        chosen = {(c["entry"], c["rank"]): c for c in section["options"]}[
            placement["entry"], rank
        ]
        exit_state = CLOSED if section is sections[-1] else chosen["exit"]
        yield {"section": section["section"], "place": placement | {"exit": exit_state}}
        placement = {
            "entry": exit_state,
            "first_turn": placement["first_turn"] + chosen["n_turns"],
            "last_turn": section["last_turn"],
            "last_role": section["last_role"],
        }


def _repair_section(parser: ChartParser, section: Iterable[dict]) -> Iterator[dict]:
    rows, faults, terminals = _read_section(section)
    placement = (
        rows[0].get("place", SINGLE_SECTION_PLACEMENT)
        if rows
        else SINGLE_SECTION_PLACEMENT
    )
    state = placement["entry"]
    exit_state = placement["exit"]
    cost, audit = parser.parse(terminals + END * (exit_state == CLOSED))[
        state, exit_state
    ]

    turns, remaining = [], iter(rows)
    for edit in audit:
        row = {"text": ""} if edit == INSERT else next(remaining)
        if edit != DELETE:
            role = row["role"] if edit == KEEP else EXPECTED_ROLE[state]
            turns.append((role, row["text"]))
            state = NEXT_STATE[state, role[0]]

    turn_numbers = [
        n
        for n in (placement["last_turn"], *(row["turn"] for row in rows))
        if n is not None
    ]
    roles = [
        r
        for r in (placement["last_role"], *(row["role"] for row in rows))
        if r is not None
    ]
    yield {
        "first_turn": placement["first_turn"],
        "gaps": _clamp_to_bigint(
            sum(max(curr - prev - 1, 0) for prev, curr in pairwise(turn_numbers))
        ),
        **{fault: faults.count(fault) for fault in FAULTS},
        "illegal": sum(
            a[:1] + b[:1] not in VALID_ROLE_TRANSITIONS for a, b in pairwise(roles)
        ),
        "cost": cost,
        "audit": audit,
        "turns": turns,
    }


def _summarize_sections(sections: Iterable[dict]) -> Iterator[dict]:
    totals, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        "",
    )
    for section in sections:
        totals = {
            name: _clamp_to_bigint(total + section[name])
            for name, total in totals.items()
        }
        audits.append(section["audit"])
        for turn in section["turns"]:
            digest.update(f"{separator}{turn['role']}:{turn['text']}".encode())
            separator = "\n"
    yield totals | {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _clamp_to_bigint(value: int) -> int:
    return min(value, (1 << 63) - 1)
