"""DataFrames with size statistics, used to decide whether a broadcast join is safe."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, StringType

BYTES_PER_VALUE = 8
BYTES_PER_ROW = 16


@dataclass(frozen=True)
class Sized:
    """A DataFrame with upper bounds on its row count and the bytes in its variable-length columns.

    ``totals`` holds any additional aggregates collected along with the size statistics.
    """

    rows: DataFrame
    n_rows: int
    variable_bytes: int = 0
    totals: Mapping[str, Any] = field(default_factory=dict)

    @property
    def n_bytes(self) -> int:
        """Approximate upper bound on the uncompressed in-memory size."""
        fixed_bytes = self.n_rows * (
            BYTES_PER_ROW + BYTES_PER_VALUE * len(self.rows.columns)
        )
        variable_types = StringType | BinaryType | ArrayType
        has_variable_columns = any(
            isinstance(column.dataType, variable_types) for column in self.rows.schema
        )
        return fixed_bytes + (self.variable_bytes if has_variable_columns else 0)

    @property
    def bounds(self) -> dict[str, int]:
        """The size bounds as a dict, for storing alongside the data."""
        return {"n_rows": self.n_rows, "variable_bytes": self.variable_bytes}

    def derive(self, rows: DataFrame) -> "Sized":
        """Reuse the bounds for a derived DataFrame that adds no rows, text or array elements."""
        return replace(self, rows=rows)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Sized":
        """Apply a row-wise transformation and reuse the bounds, as in ``derive``."""
        return self.derive(transform(self.rows))

    def union(self, other: "Sized") -> "Sized":
        """Union the two tables by column name and sum their bounds."""
        bounds = {
            name: bound + other.bounds[name] for name, bound in self.bounds.items()
        }
        return Sized(self.rows.unionByName(other.rows), **bounds)

    def select(self, *columns: str | Column) -> "Sized":
        """Select columns, keeping the same bounds."""
        return self.map(lambda rows: rows.select(*columns))


def compute_stats(rows: DataFrame, **totals: Column) -> Sized:
    """Compute size statistics in one scan. Best for stored tables, which are cheap to re-read."""
    return _attach_stats(
        rows, rows.agg(*_build_stats_aggregates(rows, totals)).first().asDict()
    )


def observe_stats(
    rows: DataFrame, action: Callable[[DataFrame], None], **totals: Column
) -> Sized:
    """Collect size statistics while running ``action``, which must read every row."""
    observation = Observation()
    action(rows.observe(observation, *_build_stats_aggregates(rows, totals)))
    return _attach_stats(rows, observation.get)


def write_with_stats(rows: DataFrame, folder: str, **totals: Column) -> Sized:
    """Write ``rows`` to a new Parquet folder, collecting size statistics, and read them back."""
    stats = observe_stats(
        rows, lambda observed_df: observed_df.write.parquet(folder), **totals
    )
    return stats.derive(rows.sparkSession.read.schema(rows.schema).parquet(folder))


def _build_stats_aggregates(
    rows: DataFrame, totals: Mapping[str, Column]
) -> list[Column]:
    length_exprs = ["0L"]
    for column in rows.schema:
        if isinstance(column.dataType, StringType | BinaryType):
            length_exprs.append(f"coalesce(octet_length(`{column.name}`), 0)")
        elif isinstance(column.dataType, ArrayType):
            length_exprs.append(
                f"coalesce(array_size(`{column.name}`), 0) * {BYTES_PER_VALUE}L"
            )
    size_exprs = (
        "count(*) AS n_rows",
        f"sum({' + '.join(length_exprs)}) AS variable_bytes",
    )
    return [
        *map(expr, size_exprs),
        *(aggregate.alias(name) for name, aggregate in totals.items()),
    ]


def _attach_stats(rows: DataFrame, stats: Mapping[str, Any]) -> Sized:
    return Sized(rows, stats["n_rows"], stats["variable_bytes"] or 0, stats)
