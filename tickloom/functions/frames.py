"""DataFrame helpers used throughout the library."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tickloom.functions.expressions import (
    constant_array,
    double_array,
    finite_or_null,
    quote,
    quote_all,
)


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    projection = dict.fromkeys(df.columns) | dict(expressions)
    return df.selectExpr(
        *(
            f"{sql} AS {quote(name)}" if sql else quote(name)
            for name, sql in projection.items()
        )
    )


def select_columns(
    df: DataFrame, columns: Iterable[str], **expressions: str
) -> DataFrame:
    """Select `columns` by their literal names, followed by the named SQL expressions."""
    return df.selectExpr(
        *map(quote, columns),
        *(f"{sql} AS {quote(name)}" for name, sql in expressions.items()),
    )


def aggregate(
    df: DataFrame, group_cols: Sequence[str], **expressions: str
) -> DataFrame:
    """Group by the given columns and compute the named SQL aggregates."""
    agg_exprs = [F.expr(f"{sql} AS {quote(name)}") for name, sql in expressions.items()]
    return df.groupBy(*map(quote, group_cols)).agg(*agg_exprs)


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def nullify_non_finite(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Cast floating-point `columns` (all by default) to double and replace NaN and infinity with null."""
    selected_cols = df.columns if columns is None else columns
    float_cols = [
        name
        for name, dtype in df.dtypes
        if dtype in ("float", "double") and name in selected_cols
    ]
    return with_columns(
        df,
        {name: finite_or_null(f"CAST({quote(name)} AS DOUBLE)") for name in float_cols},
    )


def unpivot_raw(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to long format: `id_cols`, the source column's index as `slot`, and its `value`.

    Grouping the result by `slot` keeps the generated code to one small loop regardless of the column count.
    """
    packed_df = select_columns(df, id_cols, _cells=double_array(columns))
    # For a plain posexplode, Catalyst adds a filter on the array's size, which would evaluate the array twice.
    generator = "posexplode_outer" if columns else "posexplode"
    return packed_df.selectExpr(
        *map(quote, id_cols), f"{generator}(_cells) AS (slot, value)"
    )


def stack(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like `unpivot_raw`, normalizing missing values to null and -0.0 to 0.0."""
    return select_columns(
        unpivot_raw(df, columns, id_cols),
        [*id_cols, "slot"],
        value=f"{finite_or_null('value')} + 0D",
    )


def slot_name(columns: Sequence[str]) -> str:
    """Build an expression that maps an unpivoted row's `slot` to its source column name."""
    return f"{constant_array(columns, 'string')}[slot]"


def first_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: str, n: int = 1
) -> DataFrame:
    """Return the first `n` rows of each group according to the SQL ordering `order_by`.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {quote_all(group_cols)} ORDER BY {order_by})"
    )
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter(f"_place <= {n}")
        .drop("_place")
    )


def last_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the last `n` rows of each group by `order_cols`, treating null as the lowest value."""
    return first_rows(
        df, group_cols, ", ".join(f"{quote(name)} DESC" for name in order_cols), n
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted parameters or summary rows via Arrow, without triggering a Spark job."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], names=struct.names), struct
    )


def collect_bounded(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if it has more than `max_rows` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def require_columns(
    df: DataFrame, columns: Iterable[str], dataset_name: str
) -> DataFrame:
    """Return `df`, or raise a ValueError listing the missing columns."""
    missing_cols = sorted(set(columns) - set(df.columns))
    if missing_cols:
        raise ValueError(f"{dataset_name} lacks the columns {missing_cols}")
    return df
