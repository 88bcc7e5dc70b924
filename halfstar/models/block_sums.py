"""Task-level logic for ``rating_blocks``: process one rating block or one movie partition.

Blocks and partitions exchange packed arrays without IDs: both sides use the stored link table to
map array positions to movies. NaN represents null, and null IDs never match.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.functions.packing import factorize_ids, packed, unpack_array

# Approximate shuffle size of one raw rating plus its share of the user columns, measured in sums.
SUMS_PER_RATING = 2
PARTIAL_RESULT_COLUMNS = ("partial", "ratings", "users", "numbers")


@dataclass(frozen=True)
class SumSpec:
    """Specification of named sums over ratings, grouped by user or by movie.

    ``values`` computes arrays from the ratings and the other side's features. Each ``products``
    entry lists the indices of the arrays to multiply and sum; an empty tuple counts the ratings.
    Only the grand total is needed for ``pooled`` movie sums, so most of their entries can be
    zeros, which compress well.
    """

    values: Callable[..., Sequence[np.ndarray]]
    products: Mapping[str, tuple[int, ...]]
    pooled: tuple[str, ...] = ()

    def are_smaller(self, counts: np.ndarray) -> np.ndarray:
        """Return, for each rating count, whether the sums are no larger than the raw ratings."""
        return counts >= (len(self.products) - len(self.pooled)) / SUMS_PER_RATING

    def terms(self, rating: np.ndarray, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the per-rating contributions to each sum."""
        values = self.values(rating, *features)
        for factors in self.products.values():
            yield reduce(
                np.multiply, [values[i] for i in factors] or [np.ones(len(rating))]
            )


@dataclass(frozen=True)
class UserStep:
    """User update given fixed movies: ``solve`` computes the user ``columns`` from ``sums``."""

    sums: SumSpec
    solve: Callable[..., Sequence[np.ndarray]]
    columns: tuple[str, ...]


class _SumAccumulator:
    """Running sums per group. As in SQL, nulls are skipped and an empty sum is null."""

    def __init__(self, spec: SumSpec, n_groups: int):
        self.sums = np.zeros((len(spec.products), n_groups))
        self.is_empty = np.ones(self.sums.shape, bool)

    def add(self, group_idx: np.ndarray, terms: Iterator[np.ndarray]) -> None:
        for total, is_empty, term in zip(self.sums, self.is_empty, terms, strict=True):
            not_null = ~np.isnan(term) if np.isnan(term).any() else slice(None)
            np.add.at(total, group_idx[not_null], term[not_null])
            is_empty[group_idx[not_null]] = False

    def result(self) -> np.ndarray:
        self.sums[self.is_empty] = np.nan
        return self.sums


def pack_block(
    rows: pa.Table, value_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Pack a block's ratings, ordered by movie, into one row per movie partition (``part``).

    Users are indexed across the whole block, and each row stores one chunk of their IDs.
    ``value_columns`` names the rating column, optionally followed by a marker column.
    """
    user_ids, user_idx = factorize_ids(rows["user_id"])
    row_partitions = rows["part"].to_numpy()
    columns = [rows[name].to_numpy() for name in value_columns]
    partitions, sizes = np.unique(row_partitions, return_counts=True)
    chunk_size = -(-len(user_ids) // len(partitions))
    for i, row_idx in enumerate(
        np.split(np.argsort(row_partitions, kind="stable"), sizes.cumsum()[:-1])
    ):
        movie_ids, movie_idx = factorize_ids(rows["movie_id"].take(row_idx))
        row_idx = row_idx[np.lexsort((user_idx[row_idx], movie_idx))]
        yield pa.record_batch(
            {
                "block": [rows["block"][0].as_py()],
                "part": [int(partitions[i])],
                "movie_ids": _to_single_list_array(movie_ids),
                "user_ids": _to_single_list_array(
                    user_ids[i * chunk_size : (i + 1) * chunk_size]
                ),
                "counts": [packed(np.bincount(movie_idx))],
                "users": [packed(user_idx[row_idx].astype(np.int64))],
                "ratings": [
                    packed(np.array([column[row_idx] for column in columns], float))
                ],
            }
        )


def send_movies(links: pa.Table, movies: pa.Table) -> pa.Table:
    """Pack a partition's movie features into one message per block with ratings of those movies."""
    linked_ids = pc.list_flatten(links["movie_ids"])
    movie_idx = pc.index_in(
        linked_ids, movies["movie_id"].combine_chunks(), skip_nulls=True
    )
    features = movies.drop_columns(["part", "movie_id"]).combine_chunks()
    start = 0
    messages = []
    for length in pc.list_value_length(links["movie_ids"]).to_pylist():
        block_features = features.take(movie_idx[start : start + length])
        messages.append(
            packed(
                np.array(
                    [column.to_numpy() for column in block_features.columns], float
                )
            )
        )
        start += length
    return links.select(["block", "part"]).append_column(
        "numbers", pa.array(messages, pa.binary())
    )


class RatingBlock:
    """``pack_block`` rows and their ``send_movies`` messages, unpacked one partition at a time."""

    def __init__(self, rows: pa.Table, messages: pa.Table):
        self.rows = rows.sort_by("part")
        self.sent = dict(
            zip(messages["part"].to_pylist(), messages["numbers"], strict=True)
        )
        self.user_ids = pc.list_flatten(self.rows["user_ids"]).combine_chunks()

    def movie_numbers(self) -> np.ndarray:
        """Return the features received for each movie in the block."""
        return np.hstack(
            [
                unpack_array(self.sent[partition])
                for partition in self.rows["part"].to_pylist()
            ]
        )

    def marked(self, markers: Sequence[int]) -> tuple[np.ndarray, ...]:
        """Return the movie index, user index and value of each rating with one of ``markers``."""
        matches, start = [], 0
        for counts, user_idx, values in zip(
            *self.rows.select(["counts", "users", "ratings"]).columns
        ):
            counts, (rating, marker) = unpack_array(counts, np.int64)[0], unpack_array(
                values
            )
            movie_idx = np.arange(start, start + len(counts)).repeat(counts)
            mask = np.isin(marker, markers)
            matches.append(
                (
                    movie_idx[mask],
                    unpack_array(user_idx, np.int64)[0][mask],
                    rating[mask],
                )
            )
            start += len(counts)
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    def user_sums(self, spec: SumSpec) -> np.ndarray:
        """Compute each user's sums over their ratings in this block."""
        acc = _SumAccumulator(spec, len(self.user_ids))
        partitions = self.rows["part"].to_pylist()
        for partition, (counts, user_idx, rating) in zip(
            partitions, self._ratings(), strict=True
        ):
            acc.add(
                user_idx,
                spec.terms(
                    rating, unpack_array(self.sent[partition]).repeat(counts, axis=1)
                ),
            )
        return acc.result()

    def users(self, step: UserStep, hot_user_sums: pa.Table | None) -> np.ndarray:
        """Solve for the user columns. ``hot_user_sums`` has global sums for multi-block users."""
        sums = self.user_sums(step.sums)
        if hot_user_sums is not None:
            user_idx = pc.index_in(hot_user_sums["user_id"], self.user_ids)
            matched = hot_user_sums.filter(user_idx.is_valid())
            sums[:, user_idx.drop_null().to_numpy()] = [
                matched[name].to_numpy() for name in step.sums.products
            ]
        return np.hstack(
            [step.solve(*chunk) for chunk in np.array_split(sums, len(self.rows), 1)]
        )

    def user_table(self, names: Sequence[str], values: np.ndarray) -> pa.Table:
        """Build a table of ``user_id``, the named value columns and ``block``."""
        block = pa.repeat(self.rows["block"][0], len(self.user_ids))
        return _build_table("user_id", self.user_ids, names, values).append_column(
            "block", block
        )

    def reply(self, user_features: np.ndarray, spec: SumSpec) -> pa.Table:
        """Return a row per partition with each movie's partial sums, or raw ratings if smaller."""
        user_features[:, self.user_ids.is_null().to_numpy(zero_copy_only=False)] = (
            np.nan
        )
        partial_results = []
        for movie_ids, (counts, user_idx, rating) in zip(
            self.rows["movie_ids"], self._ratings()
        ):
            is_summed = spec.are_smaller(counts)
            sum_mask = is_summed.repeat(counts)
            n_summed = np.count_nonzero(is_summed)
            acc = _SumAccumulator(spec, n_summed)
            movie_idx = np.arange(n_summed).repeat(counts[is_summed])
            acc.add(
                movie_idx,
                spec.terms(
                    rating[sum_mask], user_features.take(user_idx[sum_mask], axis=1)
                ),
            )
            has_id = movie_ids.values.is_valid().to_numpy(zero_copy_only=False)[
                is_summed
            ]
            partial_sums = _pool_partial_sums(acc.result(), spec, has_id)
            raters, rater_idx = np.unique(user_idx[~sum_mask], return_inverse=True)
            partial_results.append(
                [
                    *map(
                        packed,
                        (
                            partial_sums,
                            rating[~sum_mask],
                            rater_idx,
                            user_features[:, raters],
                        ),
                    )
                ]
            )
        columns = (
            pa.array(column, pa.binary())
            for column in zip(*partial_results, strict=True)
        )
        key_columns = self.rows["block"], self.rows["part"]
        return pa.table(
            [*key_columns, *columns], ["block", "part", *PARTIAL_RESULT_COLUMNS]
        )

    def _ratings(self) -> Iterator[tuple[np.ndarray, ...]]:
        for counts, user_idx, rating in zip(
            *self.rows.select(["counts", "users", "ratings"]).columns
        ):
            yield unpack_array(counts, np.int64)[0], unpack_array(user_idx, np.int64)[
                0
            ], unpack_array(rating)[0]


def merge_partial_sums(
    links: pa.Table, partial_results: pa.Table, spec: SumSpec
) -> pa.Table:
    """Merge every block's ``RatingBlock.reply`` output into final sums for a partition's movies."""
    links = links.sort_by("block")
    partial_results = partial_results.sort_by("block").select(PARTIAL_RESULT_COLUMNS)
    movie_ids, linked_idx = factorize_ids(pc.list_flatten(links["movie_ids"]))
    idx_by_block = np.split(
        linked_idx, pc.list_value_length(links["movie_ids"]).to_numpy().cumsum()[:-1]
    )
    acc = _SumAccumulator(spec, len(movie_ids))
    for movie_idx, counts, partial_sums, rating, rater_idx, rater_features in zip(
        idx_by_block, links["counts"], *partial_results.columns, strict=True
    ):
        counts = unpack_array(counts, np.int64)[0]
        is_raw = ~spec.are_smaller(counts)
        acc.add(movie_idx[~is_raw], unpack_array(partial_sums))
        user_features = unpack_array(rater_features).take(
            unpack_array(rater_idx, np.int64)[0], axis=1
        )
        acc.add(
            movie_idx.repeat(counts * is_raw),
            spec.terms(unpack_array(rating)[0], user_features),
        )
    return _build_table("movie_id", movie_ids, list(spec.products), acc.result())


def _pool_partial_sums(
    partial_sums: np.ndarray, spec: SumSpec, has_id: np.ndarray
) -> np.ndarray:
    for name, row in zip(spec.products, partial_sums, strict=True):
        if name in spec.pooled:
            valid_idx = np.flatnonzero(has_id & ~np.isnan(row))
            row[valid_idx[:1]], row[valid_idx[1:]] = row[valid_idx].sum(), 0.0
    return partial_sums


def _to_single_list_array(ids: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(ids)], ids)


def _build_table(
    key: str, ids: pa.Array, names: Sequence[str], values: np.ndarray
) -> pa.Table:
    return pa.table(
        [ids, *(pa.array(row, mask=np.isnan(row)) for row in values)], [key, *names]
    )
