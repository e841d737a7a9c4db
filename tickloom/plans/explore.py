"""Exploratory analysis of a panel: missing values, the target's distribution and tails, and sample weights."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.expressions import quote
from tickloom.functions.frames import aggregate, create_local_df
from tickloom.operators import distributions, profiling, tails
from tickloom.operators.correlation import pearson
from tickloom.session import run_concurrently
from tickloom.sources.tables import read_parquet, write_parquet
from tickloom.spec import PANEL, PanelSpec

_SUMMARY_SCHEMA = (
    "n_rows bigint, missing_cells bigint, target_mean double, target_variance double, target_skewness double, "
    "target_kurtosis double, target_tail_index double, weight_count bigint, weight_mean double, weight_std double, "
    "weight_min double, weight_q1 double, weight_median double, weight_q3 double, weight_max double, "
    "weight_target_corr double"
)


def explore(
    spark: SparkSession, source: str, output: str, spec: PanelSpec = PANEL
) -> DataFrame:
    """Write the data for each exploratory plot under `output`, and return a one-row summary."""
    target, weight = spec.target, spec.weight
    panel_df = read_parquet(spark, source, required=[*spec.identifiers, target, weight])

    def write_table(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return write_parquet(build(), f"{output}/{name}")

    table_builders = {
        "survival_curve": lambda: tails.survival_curve(panel_df, target, spec.row_id),
        "densities": lambda: distributions.kernel_density(panel_df, [target, weight]),
        "histograms": lambda: distributions.histograms(panel_df, [target, weight]),
        "weight_box_summary": lambda: distributions.box_summary(panel_df, weight),
        "joint_counts": lambda: distributions.joint_histogram(
            panel_df, {"weight_bin": weight, "target_bin": target}
        ),
        "target_mean_by_date": lambda: profiling.mean_by(
            panel_df, spec.date, target, "mean_target"
        ),
        "first_rows": lambda: profiling.preview(panel_df, spec.order),
    }
    missing_counts, tail_stats, weight_stats, target_moments, global_stats, *_ = (
        run_concurrently(
            spark,
            lambda: write_table(
                "missing_counts", lambda: profiling.missing_counts(panel_df)
            ).collect(),
            lambda: tails.hill_tail_index(panel_df, [target]).first(),
            lambda: profiling.describe(panel_df, [weight]).drop("column_name").first(),
            lambda: profiling.moments(panel_df, [target])
            .drop("column_name", "n_present")
            .first(),
            aggregate(
                panel_df,
                [],
                n_rows="count(1)",
                correlation=pearson(quote(weight), quote(target)),
            ).first,
            *(
                partial(write_table, name, build)
                for name, build in table_builders.items()
            ),
        )
    )
    missing_cells = sum(
        row.n_missing
        for row in missing_counts
        if row.column_name in spec.values(panel_df.columns)
    )
    summary = (
        global_stats.n_rows,
        missing_cells,
        *target_moments,
        tail_stats.tail_index,
        *weight_stats,
        global_stats.correlation,
    )
    return write_parquet(
        create_local_df(spark, [summary], _SUMMARY_SCHEMA), f"{output}/summary"
    )
