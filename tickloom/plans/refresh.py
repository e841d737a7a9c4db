"""Incrementally update the target's stored time-series features as new, late and corrected rows arrive."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.expressions import quote, quote_all, text
from tickloom.functions.frames import (
    aggregate,
    collect_bounded,
    select_columns,
    last_rows,
    with_columns,
)
from tickloom.operators.arrivals import (
    ARRIVAL_VERSION,
    with_null_version,
    get_latest_records,
)
from tickloom.operators.indicators import RunningPeak
from tickloom.operators.joins import skew_safe_join, null_safe_join
from tickloom.operators.series import (
    STATE,
    add_series_features,
    lookback,
    output_names,
    standard_features,
)
from tickloom.sources.keyed import STORED, KeyedTable
from tickloom.sources.schemas import PANEL_ARRIVALS
from tickloom.sources.scratch import temporary_table
from tickloom.sources.tables import read_parquet
from tickloom.spec import PANEL, PanelSpec

RECENT_DATES = 30
MAX_LISTED_SERIES = 10_000

_KNOWN = "_known"


class FeatureTable:
    """A stored table of the target's standard features, keyed by row id and sorted by series and time.

    Each series is recomputed from its earliest change onward. Every row also stores its running peak and EMA
    state, so recomputation can resume from a few preceding rows without reading the full history.
    """

    def __init__(self, spark: SparkSession, table_dir: str, spec: PanelSpec = PANEL):
        self._spec = spec
        self._shown = standard_features([spec.target])
        self._features = [*self._shown, RunningPeak([spec.target])]
        self._peak = output_names(self._features)[-1]
        self._inputs = [*spec.identifiers, spec.target, *ARRIVAL_VERSION]
        self._table = KeyedTable(
            spark,
            f"{table_dir}/series_features",
            [spec.row_id],
            ARRIVAL_VERSION,
            layout=[*spec.series, *spec.order],
        )

    @property
    def exists(self) -> bool:
        return self._table.exists

    def read(self) -> DataFrame:
        """Return the identifier and feature columns for all rows."""
        return select_columns(
            self._table.read(), [*self._spec.identifiers, *output_names(self._shown)]
        )

    def create(self, panel_df: DataFrame) -> None:
        """Compute and store the initial features from the base panel."""
        self._table.create(
            self._compute(select_columns(with_null_version(panel_df), self._inputs))
        )

    def apply(self, arrivals: DataFrame) -> None:
        """Upsert feed records and recompute the affected features, ignoring already applied or stale records."""
        spec, table = self._spec, self._table
        updates_df = get_latest_records(select_columns(arrivals, self._inputs), spec)
        if not self.exists:
            table.create(self._compute(updates_df))
            return
        with ExitStack() as stack:

            def materialize(df: DataFrame) -> DataFrame:
                return stack.enter_context(temporary_table(df, "refresh"))

            changes_df = materialize(
                table.look_up(updates_df, [*spec.identifiers, *ARRIVAL_VERSION]).filter(
                    table.supersedes()
                )
            )
            if changes_df.isEmpty():
                return
            history_df, affected_df = self._around(
                self._earliest_changes(changes_df), materialize
            )
            unchanged_df = select_columns(
                affected_df.join(changes_df, spec.row_id, "left_anti"),
                self._inputs,
                **{_KNOWN: "true"},
            )
            upserts_df = select_columns(
                changes_df, self._inputs, **{_KNOWN: f"{STORED} IS NOT NULL"}
            )
            table.append(
                self._compute(
                    materialize(unchanged_df.unionByName(upserts_df)),
                    materialize(history_df),
                ),
                replaces=_KNOWN,
            )

    def _compute(self, df: DataFrame, history_df: DataFrame | None = None) -> DataFrame:
        spec = self._spec
        return add_series_features(
            df,
            self._features,
            spec.series,
            spec.order,
            keep_state=True,
            history=history_df,
        )

    def _earliest_changes(self, changes_df: DataFrame) -> DataFrame:
        """Return each series' `_earliest` sort key at which a row was inserted, updated or moved out."""
        spec = self._spec
        stored_ids = ", ".join(f"{STORED}.{quote(name)}" for name in spec.identifiers)
        positions_df = changes_df.selectExpr(
            f"inline(array(struct({quote_all(spec.identifiers)}), struct({stored_ids})))"
        )
        non_null_df = positions_df.filter(f"{quote(spec.row_id)} IS NOT NULL")
        return aggregate(
            non_null_df, spec.series, _earliest=f"min(struct({quote_all(spec.order)}))"
        )

    def _around(
        self, earliest_df: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the lookback rows before each series' earliest change, and all stored rows from that change onward.

        Searches the `RECENT_DATES` dates before the change first. Older dates are read only for series that have
        too few rows in that range.
        """
        spec = self._spec
        lookback_rows = lookback(self._features)
        date_col = quote(spec.date)
        is_before = f"struct({quote_all(spec.order)}) < _earliest"
        bounds_df = with_columns(
            earliest_df, {"_since": f"bigint(_earliest.{date_col}) - {RECENT_DATES}"}
        )
        recent_df = materialize(self._read_since(bounds_df))

        covered_series_df = aggregate(
            recent_df.filter(is_before), spec.series, _rows="count(1)"
        ).filter(f"_rows > {lookback_rows}")
        sparse_series_df = null_safe_join(
            bounds_df, covered_series_df, spec.series, "left_anti"
        )
        fallback_bounds_df = with_columns(
            sparse_series_df, {"_until": "_since", "_since": "bigint(NULL)"}
        )
        older_df = (
            self._read_since(fallback_bounds_df)
            .filter(f"{date_col} < _until")
            .drop("_until")
        )
        history_df = last_rows(
            recent_df.filter(is_before).unionByName(older_df),
            spec.series,
            spec.order,
            lookback_rows + 1,
        )

        # The extra row outside the lookback window only seeds the running peak, so use its stored peak as its target.
        order_desc = ", ".join(f"{quote(name)} DESC" for name in spec.order)
        recency_rank = f"row_number() OVER (PARTITION BY {quote_all(spec.series)} ORDER BY {order_desc})"
        target_expr = f"IF({recency_rank} > {lookback_rows}, {quote(self._peak)}, {quote(spec.target)})"
        lookback_df = select_columns(
            history_df, [*spec.identifiers, STATE], **{spec.target: target_expr}
        )
        return lookback_df, recent_df.filter(f"NOT ({is_before})")

    def _read_since(self, bounds_df: DataFrame) -> DataFrame:
        """Read stored rows joined to their series' bounds, starting at date `_since` (unbounded if null)."""
        spec = self._spec
        stored_df = select_columns(
            self._table.read().filter(self._scan_filter(bounds_df)),
            [*self._inputs, self._peak, STATE],
        )
        joined_df = skew_safe_join(
            stored_df, bounds_df, spec.series, spec.row_id, "inner"
        )
        return joined_df.filter(f"_since IS NULL OR {quote(spec.date)} >= _since")

    def _scan_filter(self, bounds_df: DataFrame) -> str:
        """Build a Parquet pushdown predicate, tiered so a few early start dates don't widen the scan for all series."""
        spec = self._spec
        collected_bounds = collect_bounded(
            bounds_df.selectExpr(f"string({quote(spec.entity)}) AS name", "_since"),
            MAX_LISTED_SERIES,
        )
        if collected_bounds is None:
            min_date = aggregate(bounds_df, [], since="min(_since)").first().since
            return "true" if min_date is None else f"{quote(spec.date)} >= {min_date}"
        sorted_bounds = collected_bounds.sort_by("_since").to_pylist()
        entity_type = dict(bounds_df.dtypes)[spec.entity]
        predicates = ["false"]
        for tier in filter(
            len, np.split(np.array(sorted_bounds), [4**power for power in range(7)])
        ):
            entity_literals = ", ".join(
                f"CAST({text(bound['name'])} AS {entity_type})" for bound in tier
            )
            date_filter = (
                "true"
                if tier[0]["_since"] is None
                else f"{quote(spec.date)} >= {tier[0]['_since']}"
            )
            predicates.append(
                f"{quote(spec.entity)} IN ({entity_literals}) AND {date_filter}"
            )
        return " OR ".join(predicates)


def refresh_features(
    spark: SparkSession,
    source: str,
    arrivals: str,
    output: str,
    schema: str = PANEL_ARRIVALS,
    spec: PanelSpec = PANEL,
) -> DataFrame:
    """Upsert `arrivals` into the feature table under `output`, first creating it from `source` if it is missing."""
    table = FeatureTable(spark, output, spec)
    if not table.exists:
        table.create(
            read_parquet(spark, source, required=[*spec.identifiers, spec.target])
        )
    table.apply(read_parquet(spark, arrivals, schema))
    return table.read()
