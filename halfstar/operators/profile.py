"""Column profiling: schema descriptions and summary statistics."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import NumericType, StructField

from halfstar.operators.brackets import compute_bracketed_distributions
from halfstar.session import create_small_dataframe, union_all

SUMMARY_SCHEMA = (
    "column_name string, column_no int, data_type string, n_rows long, n_missing long, "
    "min_value double, q1 double, q2 double, mean_value double, q3 double, max_value double"
)
QUARTILES = (0.25, 0.5, 0.75)


def describe_table_shape(
    df: DataFrame, lookup_fields: Iterable[StructField] = ()
) -> DataFrame:
    """Return each column's name, position and type, with the table's row and column counts.

    ``lookup_fields`` lists columns that a lookup join would add. The join isn't needed to count
    the rows.
    """
    column_structs = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(field.dataType.simpleString()).alias("data_type"),
        )
        for position, field in enumerate([*df.schema, *lookup_fields], 1)
    ]
    return df.agg(count("*").alias("n_rows")).select(
        inline(array(*column_structs)),
        "n_rows",
        lit(len(column_structs)).alias("n_columns"),
    )


def summarize_columns(df: DataFrame, grouped_df: DataFrame | None = None) -> DataFrame:
    """Return each column's type, missing value count, min, max, mean and exact quartiles.

    ``grouped_df`` holds additional columns of the same table, pre-aggregated so that each row
    represents ``n`` rows. This allows profiling dimension attributes without a fact table join.
    """
    weighted_columns = [(field, df, "1") for field in df.schema]
    if grouped_df is not None:
        weighted_columns += [
            (field, grouped_df, "n") for field in grouped_df.schema if field.name != "n"
        ]
    fields = [field for field, _, _ in weighted_columns]
    # A scan per column costs no more in a columnar file, and later passes skip finished columns.
    values_df = union_all(
        _column_to_series(position, *column)
        for position, column in enumerate(weighted_columns, 1)
    )
    distributions = compute_bracketed_distributions(values_df, QUARTILES, df.count())
    quantiles = distributions.quantiles((0, *QUARTILES, 1))
    summary_rows = []
    for position, field in enumerate(fields, 1):
        statistics = [None] * 6
        if isinstance(field.dataType, NumericType) and position in quantiles:
            low, q1, q2, q3, high = quantiles[position]
            statistics = [low, q1, q2, distributions.mean(position), q3, high]
        column_info = (field.name, position, field.dataType.simpleString())
        n_missing = distributions.count(-position)
        summary_rows.append(
            (
                *column_info,
                distributions.count(position) + n_missing,
                n_missing,
                *statistics,
            )
        )
    return create_small_dataframe(df.sparkSession, summary_rows, SUMMARY_SCHEMA)


def _column_to_series(
    series: int, field: StructField, df: DataFrame, weight_expr: str
) -> DataFrame:
    """Return a column's values under the id ``series`` and its missing values under ``-series``.

    Non-numeric values are mapped to zero.
    """
    quoted_name = f"`{field.name}`"
    value_expr = "0D"
    is_present = f"{quoted_name} IS NOT NULL"
    if isinstance(field.dataType, NumericType):
        value_expr = f"double({quoted_name})"
        is_present = f"abs(double({quoted_name})) < double('inf')"
    return df.selectExpr(
        f"if({is_present}, {series}, {-series}) AS series",
        f"if({is_present}, {value_expr}, 0D) AS value",
        f"bigint({weight_expr}) AS weight",
    )
