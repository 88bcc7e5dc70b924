"""Find the minimum-cost edits that make a conversation well formed, using weighted CYK parsing.

A well-formed conversation is either empty or an optional system turn followed by one or more
user/assistant exchanges. The grammar is in Chomsky normal form (Aho and Peterson 1972). Nonterminal
``(p, q)`` derives the spans whose repair transitions from state p to state q:

- ``(p, r) -> (p, q) (q, r)``, at no cost.
- ``(p, q) -> turn``, at the cost of keeping, re-roling or deleting the turn. These rules are closed
  under inserting empty turns before it, and an end terminal accounts for trailing insertions.

A chart cell maps each nonterminal of a span to its minimum ``(cost, edit_script)`` pair, where the
edit script has one letter per edit. No edit script for a span is a proper prefix of another, so the
lexicographically smallest script is the concatenation of the smallest scripts of its subspans.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

OPENING, INSTRUCTED, ASKED, ANSWERED, CLOSED = range(5)
FULL_PARSE_STATES = (OPENING, CLOSED)
# Transition table: (state, role initial) -> next state.
NEXT_STATE = {
    (OPENING, "s"): INSTRUCTED,
    (OPENING, "u"): ASKED,
    (INSTRUCTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
# The role assigned to an inserted or re-roled turn in each state.
EXPECTED_ROLE = {
    OPENING: "user",
    INSTRUCTED: "user",
    ASKED: "assistant",
    ANSWERED: "user",
}
KEEP, REROLE, DELETE, INSERT = "KRDI"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

OTHER_ROLE_INITIAL = "?"
# Maps each turn type, (role initial, fault or None), to a single-character terminal.
TERMINALS = {
    turn_type: chr(ord("a") + index)
    for index, turn_type in enumerate(
        product(f"sua{OTHER_ROLE_INITIAL}", (None, *FAULTS))
    )
}
END = "$"
# Maximum leaves per chart. The root cell of each chart becomes a leaf at the next level.
CHART_WIDTH = 10
MAX_CACHED_SPANS = 20_000

Cell = dict[tuple[int, int], tuple[int, str]]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for a truncated turn that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


def terminal(role: str, fault: str | None) -> str:
    """Return the terminal symbol for a turn."""
    return TERMINALS.get((role[:1], fault)) or TERMINALS[OTHER_ROLE_INITIAL, fault]


class ChartParser:
    """Parses strings of terminals, memoizing cells by span in a chart shared across inputs."""

    def __init__(self, costs: EditCosts):
        self._leaves = {
            t: _close_under_insertions(_iter_edits(*turn_type, costs), costs)
            for turn_type, t in TERMINALS.items()
        }
        self._leaves[END] = _close_under_insertions(
            [(p, CLOSED, 0, "") for p in (OPENING, ANSWERED)], costs
        )
        self._chart = dict(self._leaves)

    def parse(self, symbols: str) -> Cell:
        """Return the cell for a non-empty string of terminals."""
        if len(self._chart) > MAX_CACHED_SPANS:
            self._chart = dict(self._leaves)
        return combine_cells(
            [_fill_chart(self._chart, block) for block in _blocks(symbols)]
        )


def combine_cells(cells: Sequence[Cell]) -> Cell:
    """Combine the cells of adjacent spans into a single cell.

    Every repair passes through some state at each span boundary, so parsing in fixed-width charts
    misses no repairs and runs in time linear in the number of spans.
    """
    while len(cells) > 1:
        cells = [
            _fill_chart(
                {(i,): cell for i, cell in enumerate(block)}, tuple(range(len(block)))
            )
            for block in _blocks(cells)
        ]
    return cells[0]


def _fill_chart(chart: dict, symbols: Sequence) -> Cell:
    """Fill a chart bottom-up from its existing leaves and return the root cell for ``symbols``."""
    if symbols not in chart:
        for length in range(2, len(symbols) + 1):
            for start in range(len(symbols) - length + 1):
                span = symbols[start : start + length]
                if span not in chart:
                    splits = (
                        (chart[span[:k]], chart[span[k:]]) for k in range(1, length)
                    )
                    chart[span] = _min_cost_cell(_iter_derivations(splits))
    return chart[symbols]


def _iter_derivations(splits: Iterable[tuple[Cell, Cell]]) -> Iterator[tuple]:
    for left, right in splits:
        for (p, q), (cost, edit_script) in left.items():
            for r in range(min(q, ASKED), CLOSED + 1):
                if right_entry := right.get((q, r)):
                    yield p, r, cost + right_entry[0], edit_script + right_entry[1]


def _min_cost_cell(derivations: Iterable[tuple]) -> Cell:
    cell = {}
    for p, q, cost, edit_script in derivations:
        if (p, q) not in cell or (cost, edit_script) < cell[p, q]:
            cell[p, q] = cost, edit_script
    return cell


def _iter_edits(
    role_initial: str, fault: str | None, costs: EditCosts
) -> Iterator[tuple]:
    penalty = costs.truncated if fault == TRUNCATED else 0
    for state, role in EXPECTED_ROLE.items():
        yield state, state, costs.delete, DELETE
        if fault not in (BLANK, DUPLICATE):
            yield state, NEXT_STATE[state, role[0]], costs.rerole + penalty, REROLE
            if (state, role_initial) in NEXT_STATE:
                yield state, NEXT_STATE[state, role_initial], penalty, KEEP


def _close_under_insertions(derivations: Iterable[tuple], costs: EditCosts) -> Cell:
    """Return the cell for a terminal, allowing any number of insertions before it."""
    cell, prev_cell = _min_cost_cell(derivations), None
    while cell != prev_cell:
        current = [(*states, *value) for states, value in cell.items()]
        extended = [
            (p, r, cost + costs.insert, INSERT + edit_script)
            for p, role in EXPECTED_ROLE.items()
            for q, r, cost, edit_script in current
            if q == NEXT_STATE[p, role[0]]
        ]
        cell, prev_cell = _min_cost_cell(current + extended), cell
    return cell


def _blocks(items: Sequence) -> Iterator[Sequence]:
    return (
        items[start : start + CHART_WIDTH]
        for start in range(0, len(items), CHART_WIDTH)
    )
