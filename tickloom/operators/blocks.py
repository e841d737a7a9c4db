"""Split long ordered series into blocks to avoid partition skew in window functions.

A window partitioned by symbol sends all of a symbol's rows to one task, and one symbol may hold a
third of the table. A small sample of the sort keys identifies the long series and their split
points. Operators then partition by series and block, and carry over the small amount of state that
a block needs from preceding blocks. Block boundaries only affect work distribution, never results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.functions.expressions import (
    count_at_most,
    partition_by,
    quote,
    quote_all,
    text,
)
from tickloom.functions.frames import aggregate, with_columns
from tickloom.operators.joins import null_safe_join

BLOCK = "_block"
BLOCK_ROWS_SETTING = "spark.tickloom.blockRows"
DEFAULT_BLOCK_ROWS = 25_000
MAX_CUTS = 50_000
SAMPLES_PER_BLOCK = 32
MIN_TASK_ROWS = 2_000
TARGET_TASK_ROWS = 200_000
MAX_TASKS = 100_000
TARGET_TASK_VALUES = 4_000_000

_JSON_OPTIONS = "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"


@dataclass(frozen=True)
class BlockPlan:
    """Block boundaries for a table's series. `cuts` is a SQL array of the ascending sort keys that start a block.

    Windows cost far more per byte than adaptive query execution assumes when it coalesces small partitions,
    so the number of `tasks` is derived from the row count instead.
    """

    series: tuple[str, ...]
    order: tuple[str, ...]
    tasks: int
    cuts: str = ""
    n_cuts: int = 0

    @property
    def keys(self) -> list[str]:
        """The columns that identify a block. The blocks of a series are numbered consecutively."""
        return [*self.series, BLOCK]

    @property
    def partition(self) -> list[str]:
        """The window partition columns. If there are no boundaries, each series is a single block."""
        return self.keys if self.n_cuts else list(self.series)

    @property
    def _sort_key(self) -> str:
        return f"struct({quote_all(self.series + self.order)})"

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's block number."""
        block_expr = (
            count_at_most(self.cuts, self.n_cuts, self._sort_key)
            if self.n_cuts
            else "0"
        )
        return df.selectExpr("*", f"{block_expr} AS {BLOCK}")

    def distribute(self, assigned_df: DataFrame) -> DataFrame:
        """Repartition to co-locate the rows of each block."""
        return (
            assigned_df.repartition(self.tasks, *map(quote, self.partition))
            if self.partition
            else assigned_df
        )

    def has_successor(self) -> str:
        """Return a SQL predicate that is true if the row's series continues in a later block."""
        if not self.n_cuts:
            return "false"
        same_series = [
            f"get({self.cuts}, {BLOCK}).{quote(name)} <=> {quote(name)}"
            for name in self.series
        ]
        return " AND ".join([f"{BLOCK} < {self.n_cuts}", *same_series])

    def is_on_cut(self) -> str:
        """Return a SQL predicate that is true if the row's sort key equals its block's lower boundary."""
        return (
            f"get({self.cuts}, {BLOCK} - 1) <=> {self._sort_key}"
            if self.n_cuts
            else "false"
        )

    def over_series(self, running: bool) -> str:
        """Return an OVER clause for a table with one row per block: cumulative if `running`, else the whole series."""
        end = "CURRENT ROW" if running else "UNBOUNDED FOLLOWING"
        return f"OVER ({partition_by(self.series)} ORDER BY {BLOCK} ROWS BETWEEN UNBOUNDED PRECEDING AND {end})"


def plan_blocks(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    min_rows: int = 0,
    total_rows: int | None = None,
    row_values: int = 1,
) -> BlockPlan:
    """Choose boundaries so that blocks have about `spark.tickloom.blockRows` rows.

    Very large tables get larger blocks, which caps the sample and the boundary list at about
    `MAX_CUTS` blocks regardless of the data. If sort keys are unique, every block except the last
    in its series has at least `min_rows` rows, because it contains that many sampled rows.

    For wide outputs (high `row_values`), tasks and blocks get fewer rows. Each task writes one file, and
    Parquet falls back from dictionary encoding when a column has too many distinct values in that file.
    """
    total_rows = df.count() if total_rows is None else total_rows
    target_rows = int(
        df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
    )
    task_rows = min(
        TARGET_TASK_ROWS, max(TARGET_TASK_VALUES // row_values, MIN_TASK_ROWS)
    )
    target_rows = (
        min(target_rows, task_rows) if task_rows < TARGET_TASK_ROWS else target_rows
    )
    block_rows = max(target_rows, math.ceil(total_rows / MAX_CUTS))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    min_tasks = min(total_rows // min(MIN_TASK_ROWS, block_rows), 2 * parallelism)
    n_tasks = max(min_tasks, min(total_rows // task_rows, MAX_TASKS), 1)
    if total_rows <= block_rows:
        return BlockPlan(tuple(series), tuple(order), n_tasks)

    stride = max(SAMPLES_PER_BLOCK, min_rows)
    sample_df = df.selectExpr(*map(quote, [*series, *order])).sample(
        min(stride / block_rows, 1.0), seed=0
    )
    ranked_df = sample_df.selectExpr(
        "struct(*) AS cut",
        f"row_number() OVER ({partition_by(series)} ORDER BY {quote_all(order)}) - 1 AS earlier",
    )
    bounds_df = ranked_df.filter(f"earlier > 0 AND earlier % {stride} = 0").selectExpr(
        f"to_json(cut, {_JSON_OPTIONS})"
    )
    bounds = [row[0] for row in bounds_df.collect()]
    fields = ", ".join(f"{quote(name)}: {dtype}" for name, dtype in sample_df.dtypes)
    bounds_expr = f"from_json({text('[' + ','.join(bounds) + ']')}, {text(f'array<struct<{fields}>>')}, {_JSON_OPTIONS})"
    return BlockPlan(
        tuple(series), tuple(order), n_tasks, f"sort_array({bounds_expr})", len(bounds)
    )


def with_positions(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    total_rows: int | None = None,
    plan: BlockPlan | None = None,
) -> DataFrame:
    """Add each row's zero-based `position` in its series, and the series' length as `series_rows`."""
    plan = plan or plan_blocks(df, series, order, total_rows=total_rows)
    assigned_df = plan.assign(df)
    window = f"{partition_by(plan.partition)} ORDER BY {quote_all(order)}"
    position_in_block = f"row_number() OVER ({window}) - 1L"
    if not plan.n_cuts:
        length = f"count(1) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        return with_columns(
            plan.distribute(assigned_df),
            {"position": position_in_block, "series_rows": length},
        ).drop(BLOCK)

    offsets_df = with_columns(
        aggregate(assigned_df, plan.keys, _rows="count(1)"),
        {
            "_offset": f"sum(_rows) {plan.over_series(running=True)} - _rows",
            "series_rows": f"sum(_rows) {plan.over_series(running=False)}",
        },
    )
    joined_df = null_safe_join(
        with_columns(plan.distribute(assigned_df), {"position": position_in_block}),
        offsets_df,
        plan.keys,
    )
    return with_columns(joined_df, {"position": "position + _offset"}).drop(
        BLOCK, "_rows", "_offset"
    )
