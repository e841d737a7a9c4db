"""Per-column summary statistics for data profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.expressions import (
    array_of,
    double_literal,
    finite_column,
    quote,
    sample_std,
    is_non_constant,
)
from tickloom.functions.frames import (
    aggregate,
    select_columns,
    create_local_df,
    numeric_columns,
    slot_name,
    stack,
    unpivot_raw,
)
from tickloom.operators.quantiles import exact_quantiles
from tickloom.session import run_concurrently

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
QUARTILES = (0.25, 0.5, 0.75)


def aggregate_per_column(
    cells: DataFrame,
    columns: Sequence[str],
    count_names: Sequence[str],
    **aggregates: str,
) -> DataFrame:
    """Aggregate unpivoted values into one row per `column_name`, including columns with no input rows.

    For those columns, the aggregates listed in `count_names` are 0 and the others are null.
    """
    column_index_df = cells.sparkSession.range(
        len(columns), numPartitions=1
    ).selectExpr("CAST(id AS INT) AS slot")
    output_exprs = {
        name: f"coalesce({name}, 0)" if name in count_names else name
        for name in aggregates
    }
    summary = column_index_df.join(
        aggregate(cells, ["slot"], **aggregates).hint("broadcast"), "slot", "left"
    )
    return select_columns(summary, [], column_name=slot_name(columns), **output_exprs)


def column_statistics(
    df: DataFrame, columns: Sequence[str], **aggregates: str
) -> dict[str, dict]:
    """Collect SQL aggregates of `value` for each non-empty column in a single scan."""
    summary = aggregate(
        stack(df, columns).filter("value IS NOT NULL"), ["slot"], **aggregates
    )
    return {columns[row.pop("slot")]: row for row in summary.toArrow().to_pylist()}


def missing_counts(df: DataFrame) -> DataFrame:
    """Count nulls, NaNs and infinities in every numeric column."""
    count_exprs = {
        "n_null": "count_if(value IS NULL)",
        "n_nan": "count_if(isnan(value))",
        "n_infinite": f"count_if(abs(value) = {double_literal(float('inf'))})",
    }
    columns = numeric_columns(df)
    summary = aggregate_per_column(
        unpivot_raw(df, columns),
        columns,
        list(count_exprs),
        n_rows="count(1)",
        **count_exprs,
    )
    missing_expr = " + ".join(count_exprs)
    return select_columns(
        summary,
        ["column_name", *count_exprs],
        n_missing=missing_expr,
        missing_share=f"try_divide({missing_expr}, n_rows)",
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Compute the exact number of distinct non-missing values in every numeric column.

    Integers are compared as integers, since large ones would collide as doubles.
    """
    integer_columns = [name for name, dtype in df.dtypes if dtype in INTEGER_TYPES]
    double_columns = [
        name for name in numeric_columns(df) if name not in integer_columns
    ]
    integers_df = df.selectExpr(
        f"posexplode(CAST({array_of(integer_columns)} AS ARRAY<BIGINT>)) AS (slot, value)"
    )

    def deduplicate(cells: DataFrame, index_offset: int) -> DataFrame:
        return (
            cells.filter("value IS NOT NULL")
            .distinct()
            .selectExpr(f"slot + {index_offset} AS slot")
        )

    distinct_df = deduplicate(integers_df, 0).union(
        deduplicate(stack(df, double_columns), len(integer_columns))
    )
    return aggregate_per_column(
        distinct_df,
        integer_columns + double_columns,
        ["n_distinct"],
        n_distinct="count(1)",
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    aggregates = {
        "n": "count(1)",
        "mean": "avg(value)",
        "std": sample_std("value"),
        "low": "min(value)",
        "high": "max(value)",
    }
    stats_by_column, quartiles = run_concurrently(
        df.sparkSession,
        lambda: column_statistics(df, columns, **aggregates),
        lambda: exact_quantiles(df, columns, QUARTILES),
    )

    def build_row(name: str) -> tuple:
        if name not in stats_by_column:
            return (name, 0, *[None] * 7)
        stats = stats_by_column[name]
        return (
            name,
            stats["n"],
            stats["mean"],
            stats["std"],
            stats["low"],
            *quartiles[name],
            stats["high"],
        )

    return create_local_df(
        df.sparkSession,
        map(build_row, columns),
        "column_name string, n_present bigint, mean_value double, std_value double, min_value double, "
        "q1 double, median_value double, q3 double, max_value double",
    )


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's mean, sample variance, bias-corrected skewness and uncorrected excess kurtosis."""
    n = "CAST(count(value) AS DOUBLE)"
    return aggregate_per_column(
        stack(df, columns),
        columns,
        ["n_present"],
        n_present="count(value)",
        mean_value="avg(value)",
        sample_variance=f"pow({sample_std('value')}, 2)",
        skew=f"IF({is_non_constant('value')} AND {n} > 2, skewness(value) * sqrt({n} * ({n} - 1)) / ({n} - 2), NULL)",
        excess_kurtosis=f"IF({is_non_constant('value')}, kurtosis(value), NULL)",
    )


def approximate_profile(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int] = (1, 25, 50, 75, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate distinct counts and percentiles in a single scan using mergeable sketches.

    Distinct counts have a standard error under 1%. Each percentile is an actual value of the column
    with a rank error of at most n / `accuracy`.
    """
    probabilities = ", ".join(double_literal(percent / 100) for percent in percents)
    sketches = aggregate_per_column(
        stack(df, columns).filter("value IS NOT NULL"),
        columns,
        ["n_present", "approx_distinct"],
        n_present="count(1)",
        approx_distinct="hll_sketch_estimate(hll_sketch_agg(xxhash64(value), 14))",
        percentiles=f"percentile_approx(value, array({probabilities}), {accuracy})",
    )
    percentile_exprs = {
        f"p{percent:02d}": f"percentiles[{index}]"
        for index, percent in enumerate(percents)
    }
    return select_columns(
        sketches, ["column_name", "n_present", "approx_distinct"], **percentile_exprs
    )


def mean_by(df: DataFrame, by: str, column: str, output: str) -> DataFrame:
    """Compute the row count, non-missing count and mean of `column` for each group."""
    value = finite_column(column)
    return aggregate(
        df,
        [by],
        n_rows="count(1)",
        n_present=f"count({value})",
        **{output: f"avg({value})"},
    )


def preview(df: DataFrame, order: Sequence[str], n_rows: int = 5) -> DataFrame:
    """Return the first `n_rows` rows in the given order, using a per-task top-k instead of a full sort."""
    return df.orderBy(*map(quote, order)).limit(n_rows)
