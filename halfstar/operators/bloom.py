"""A size-bounded Bloom filter for pruning keys that are absent from a table before a shuffle.

This is a blocked Bloom filter (Putze et al. 2007). Each key hashes to one block and sets one bit in
each of its words. Blocks are stored as DataFrame rows, so the filter is built with an aggregation
and probed with a broadcast join. Building it shuffles two bytes per key.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import DataType

from halfstar.operators.lookup import attach, broadcast_limit, can_broadcast
from halfstar.storage.sized import BYTES_PER_ROW, BYTES_PER_VALUE, Sized

# These settings give a false positive rate of about 1%.
BITS_PER_KEY = 10
WORDS_PER_BLOCK = 8
BYTES_PER_BLOCK = BYTES_PER_ROW + BYTES_PER_VALUE * (1 + WORDS_PER_BLOCK)
# Each key maps to one of 65,536 patterns. Six bits of the pattern's hash select the bit in each word.
KEY_BIT_MASKS = tuple(
    f"shiftleft(1L, int(_hash >> {6 * i} & 63))" for i in range(WORDS_PER_BLOCK)
)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter holding the first ``n_built`` of ``n_blocks`` blocks, up to the broadcast limit.

    Keys that hash to the remaining blocks always pass. A filter that exceeds the broadcast limit
    therefore has a higher false positive rate, but still no false negatives.
    """

    blocks: DataFrame
    key_types: tuple[DataType, ...]
    n_blocks: int
    n_built: int

    @classmethod
    def of(cls, keys_df: DataFrame, n_keys: int) -> "BloomFilter":
        """Build a filter for about ``n_keys`` keys. All columns form the key, and null is allowed."""
        n_blocks = max(1, math.ceil(n_keys * BITS_PER_KEY / (64 * WORDS_PER_BLOCK)))
        n_built = min(
            n_blocks, max(broadcast_limit(keys_df.sparkSession), 0) // BYTES_PER_BLOCK
        )
        word_aggs = (
            expr(f"bit_or({mask}) AS _word{i}") for i, mask in enumerate(KEY_BIT_MASKS)
        )
        block, pattern = _place(list(map(col, keys_df.columns)), n_blocks)
        blocks_df = (
            keys_df.filter(block < n_built)
            .groupBy(block.alias("_block"))
            .agg(explode(collect_set(pattern)).alias("pattern"))
            .withColumn("_hash", xxhash64("pattern"))
            .groupBy("_block")
            .agg(*word_aggs)
        )
        return cls(
            blocks_df,
            tuple(field.dataType for field in keys_df.schema),
            n_blocks,
            n_built,
        )

    def possible(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return self._select(df, key_cols, passing=True)

    def ruled_out(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._select(df, key_cols, passing=False)

    def _select(
        self, df: DataFrame, key_cols: Sequence[str], passing: bool
    ) -> DataFrame:
        if not self.n_built:
            return df.filter(lit(passing))
        typed_keys = [
            col(name).cast(dtype)
            for name, dtype in zip(key_cols, self.key_types, strict=True)
        ]
        all_bits_set = " AND ".join(
            f"_word{i} & {mask} != 0" for i, mask in enumerate(KEY_BIT_MASKS)
        )
        might_contain = expr(f"_block >= {self.n_built} OR ({all_bits_set}) IS TRUE")
        block, pattern = _place(typed_keys, self.n_blocks)
        return (
            df.withColumns({"_block": block, "_hash": xxhash64(pattern)})
            .join(broadcast(self.blocks), "_block", "left")
            .filter(might_contain == passing)
            .select(df.columns)
        )


def bloom_inner_join(
    facts: DataFrame, join_key: str | tuple[str, ...], table: Sized
) -> DataFrame:
    """Inner-join ``facts`` to ``table`` using ``attach``, for cases where few fact rows match.

    If the table is too large to broadcast, a Bloom filter prunes the facts before the shuffle.
    """
    candidates_df = facts
    flagged_table = table.map(lambda df: df.withColumn("_found", lit(True)))
    if not can_broadcast(flagged_table):
        key_cols = [join_key] if isinstance(join_key, str) else join_key
        candidates_df = BloomFilter.of(
            table.rows.select(*key_cols), table.n_rows
        ).possible(facts, *key_cols)
    return (
        attach(candidates_df, {join_key: flagged_table}, like=facts)
        .filter("_found")
        .drop("_found")
    )


def _place(key_cols: Sequence[Column], n_blocks: int) -> tuple[Column, Column]:
    key_hash = xxhash64(*key_cols)
    return pmod(key_hash, lit(n_blocks)), shiftright(key_hash, 48).cast("short")
