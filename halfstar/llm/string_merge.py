"""Front coding and k-way merge of sorted string runs using longest common prefix (LCP) lengths.

This follows Bingmann, Sanders and Schimek (2020), "Communication-efficient string sorting".
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np

# (string, LCP length with the previous string, payload)
MergeEntry = tuple[bytes, int, Any]
EXHAUSTED = (None, -1, None)


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming their first ``known`` bytes are equal."""
    end = min(len(first), len(second))
    first = first[known:end]
    second = second[known:end]
    if first == second:
        return end
    return (
        end - ((int.from_bytes(first) ^ int.from_bytes(second)).bit_length() + 7) // 8
    )


def common_prefix_lengths(strings: Iterable[bytes]) -> list[int]:
    """Return each string's LCP length with its predecessor, or 0 for the first string."""
    return [common_prefix(*pair) for pair in pairwise([b"", *strings])]


def front_code(strings: Sequence[bytes]) -> bytes:
    """Front-code sorted strings, omitting the prefix each shares with its predecessor."""
    lcps = common_prefix_lengths(strings)
    suffixes = [string[lcp:] for string, lcp in zip(strings, lcps)]
    header = np.array([len(strings), *lcps, *map(len, suffixes)], "<u4")
    return header.tobytes() + b"".join(suffixes)


def front_decode(encoded: bytes, payloads: Iterable) -> Iterator[MergeEntry]:
    """Lazily decode the entries of a front-coded run."""
    count = int.from_bytes(encoded[:4], "little")
    lcps, sizes = np.frombuffer(encoded, "<u4", 2 * count, 4).reshape(2, count).tolist()
    string, offset = b"", 4 + 8 * count
    for lcp, size, payload in zip(lcps, sizes, payloads):
        string = string[:lcp] + encoded[offset : offset + size]
        offset += size
        yield string, lcp, payload


def merge_runs(runs: Sequence[Iterator[MergeEntry]]) -> Iterator[MergeEntry]:
    """Merge sorted runs with an LCP-aware loser tree that skips prefixes known to be equal.

    ``lcps`` holds the LCP length between each run's head and the string it last lost to. Along the
    tree path of the last emitted string, every head lost to that string. Of two such heads, the one
    with the longer LCP is smaller, so bytes are compared only on a tie, starting after the LCP.
    """
    n_runs = len(runs)
    heads = [next(run, EXHAUSTED) for run in runs]
    lcps = [head[1] for head in heads]

    def compare_heads(first: int, second: int) -> tuple[int, int]:
        lcp = lcps[first]
        if lcp != lcps[second] or lcp < 0:
            return (first, second) if lcp > lcps[second] else (second, first)
        first_string = heads[first][0]
        second_string = heads[second][0]
        lcp = common_prefix(first_string, second_string, lcp)
        if first_string[lcp : lcp + 1] > second_string[lcp : lcp + 1]:
            first, second = second, first
        lcps[second] = lcp
        return first, second

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1] if runs else None
    while runs and lcps[winner] >= 0:
        string, _, payload = heads[winner]
        yield string, lcps[winner], payload
        heads[winner] = next(runs[winner], EXHAUSTED)
        lcps[winner] = heads[winner][1]
        node = (n_runs + winner) // 2
        while node:
            winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2
