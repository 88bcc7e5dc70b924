"""Prefix filtering for shingle sets, with no false negatives and without materializing pairs.

Order all shingles globally, rarest first. If fractions a and b of two sets' weights remain from
their first common shingle onward, their similarity is at most ``1 / (1/a + 1/b - 1)`` (Xiao et al.
2008). A set's *slack* at a shingle is ``1/a - 1``. Two sets can therefore meet a threshold only if
they share a shingle at which their combined slack is within a *budget*.

The set with the minimum slack at a shingle is its *pivot*. The sets whose combined slack with a
pivot is within the budget form that pivot's *candidate group* ("circle" in ``circles_of``). Any two
sets that meet the threshold share a candidate group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from halfstar.functions.aggregates import sql_array
from halfstar.llm import arrays
from halfstar.llm.tables import stage
from halfstar.operators.lookup import attach
from halfstar.storage.scratch import discard
from halfstar.storage.sized import Sized

# Tolerance that prevents floating-point error from pruning a valid pair.
ROUNDING = 1e-4
CHUNK_BYTES = 4 << 20
CHUNK_SETS = 1024
SLACK_BANDS = 8


def compute_slack_budget(threshold: float) -> float:
    """Return the maximum combined slack at which two sets can still meet the threshold."""
    return 1 / threshold - 1 + ROUNDING


def circles_of(postings: DataFrame, budget: float) -> Sized:
    """Return ``pivot``, ``node``, ``n_bytes`` and minimum ``slack`` per candidate group member.

    ``postings`` has one row, including ``n_bytes``, for each ``node`` and ``shingle`` whose
    ``slack`` is within the budget.
    """
    pivot_agg = F.min(struct(col("slack").alias("least"), col("node").alias("pivot")))
    shingle_stats = postings.groupBy("shingle").agg(
        pivot_agg.alias("best"), count("*").alias("n")
    )
    pivots = stage(shingle_stats.filter("n > 1").select("shingle", "best.*"))
    members = stage(
        attach(postings, {"shingle": pivots})
        .filter(col("slack") + col("least") <= budget)
        .groupBy("pivot", "node", "n_bytes")
        .agg(F.min("slack").alias("slack"))
    )
    discard(pivots)
    return members


def tiles_of(members: DataFrame, budget: float) -> Sized:
    """Return ``node``, ``root`` and ``tile`` rows for members whose cluster id is in ``root``.

    Any two members of a group that are in different clusters and within the budget share a tile. A
    small group is a single tile. A large one is split into chunks by slack, with its largest
    cluster chunked separately, and each tile is a pair of chunks. Two chunks are never paired if
    both belong to the largest cluster or their combined slack is too high. A large duplicate
    cluster is therefore compared only with the few sets outside it.
    """
    return _build_tiles(members, budget, "root")


def build_counting_tiles(members: DataFrame, budget: float) -> Sized:
    """Build tiles that cover every within-budget pair in each group, regardless of cluster.

    A pair may appear in several tiles, so each ``node`` includes the columns ``owned_pair_mask``
    needs: its ``slack``, the ``side`` of the tile its chunk is on, and its ``earlier`` groups.
    """
    window = (
        Window.partitionBy("node")
        .orderBy("pivot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_groups = collect_list(struct("pivot", "slack")).over(window)
    singletons = members.withColumns({"root": col("node"), "earlier": earlier_groups})
    return _build_tiles(
        singletons, budget, "slack", "int(signum(own - met)) AS side", "earlier"
    )


def owned_pair_mask(members: pa.Table, budget: float) -> np.ndarray:
    """Return a mask of the member pairs this tile owns. Each candidate pair has exactly one owner.

    The owner is the tile of the pair's two chunks, in the first group where it is within budget.
    """

    def within_budget(slacks: np.ndarray) -> np.ndarray:
        return np.add.outer(slacks, slacks) <= budget - ROUNDING / 2

    sides = members["side"].to_numpy()
    earlier_groups = members["earlier"].combine_chunks()
    is_owned = (np.add.outer(sides, sides) == 0) & within_budget(
        members["slack"].to_numpy()
    )
    pivots, slacks = (field.to_numpy() for field in earlier_groups.flatten().flatten())
    row_ids = arrays.sizes_to_segment_ids(earlier_groups.value_lengths().to_numpy())
    order = np.argsort(pivots)
    starts, sizes = arrays.find_equal_runs(pivots[order])
    for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
        group = order[start : start + size]
        is_owned[np.ix_(row_ids[group], row_ids[group])] &= ~within_budget(
            slacks[group]
        )
    return is_owned


def _build_tiles(members: DataFrame, budget: float, *extra_exprs: str) -> Sized:
    band = least(
        (col("slack") / budget * SLACK_BANDS).cast("int"), lit(SLACK_BANDS - 1)
    )
    load = greatest(col("n_bytes") / CHUNK_BYTES, lit(1 / CHUNK_SETS))
    members = members.withColumns({"band": band, "load": load})
    layouts = _plan_tile_layouts(members)

    in_main = "bigint(root = main)"
    stratum = f"int(band + {SLACK_BANDS} * {in_main})"
    chunk_id = (
        f"shiftleft(bigint({stratum}), 32) + pmod(xxhash64(node), chunks[{stratum}])"
    )
    should_pair = (
        f"n > 0 AND greatest(band + s % {SLACK_BANDS}, s * {in_main}) < {SLACK_BANDS}"
    )
    stratum_chunks = (
        "sequence(shiftleft(bigint(s), 32), shiftleft(bigint(s), 32) + n - 1)"
    )
    paired_chunks = f"flatten(transform(chunks, (n, s) -> if({should_pair}, {stratum_chunks}, array())))"
    assigned = attach(members, {"pivot": layouts}).filter("main IS NOT NULL")
    assigned = assigned.selectExpr(
        "*",
        f"if(is_small, 0, {chunk_id}) AS own",
        f"explode(if(is_small, array(0), {paired_chunks})) AS met",
    )
    tile_key = concat_ws(":", "pivot", least("own", "met"), greatest("own", "met"))
    tiles = stage(
        assigned.select("node", *map(expr, extra_exprs), tile_key.alias("tile"))
    )
    discard(layouts)
    return tiles


def _plan_tile_layouts(members: DataFrame) -> Sized:
    """Return the chunk layout of each candidate group that spans multiple clusters.

    ``chunks`` holds chunk counts per band, first outside and then inside the ``main`` cluster.
    """
    bands = range(SLACK_BANDS)
    load_by_band = sql_array(
        f"sum(if(band = {band}, load, 0))" for band in bands
    ).alias("own")
    clusters = members.groupBy("pivot", "root").agg(
        F.sum("load").alias("load"), load_by_band
    )
    groups = clusters.groupBy("pivot").agg(
        count("*").alias("n_classes"),
        (F.sum("load") <= 2).alias("is_small"),
        F.max(struct("load", "root", "own")).alias("main"),
        sql_array(f"sum(own[{band}])" for band in bands).alias("loads"),
    )
    loads = [
        *(f"loads[{b}] - main.own[{b}]" for b in bands),
        *(f"main.own[{b}]" for b in bands),
    ]
    chunk_counts = sql_array(f"ceil({load} - {ROUNDING})" for load in loads).alias(
        "chunks"
    )
    main_root = col("main.root").alias("main")
    return stage(
        groups.filter("n_classes > 1").select(
            "pivot", "is_small", main_root, chunk_counts
        )
    )
