"""Column roles for panel data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class PanelSpec:
    """Column names for a panel dataset, in which multiple entities are observed over time."""

    row_id: str = "row_id"
    date: str = "date_id"
    time: str = "time_id"
    entity: str = "symbol_id"
    period: str = "partition_id"
    dates_per_period: int = 20
    target: str = "responder_6"
    weight: str = "weight"
    feature_prefix: str = "feature_"
    responder_prefix: str = "responder_"
    #: Split assignment and lineage columns added by jobs.
    bookkeeping: tuple[str, ...] = (
        "split",
        "origin",
        "arrival_id",
        "received_at",
        "remark",
    )

    @property
    def series(self) -> tuple[str, ...]:
        """The key columns that identify a time series."""
        return (self.entity,)

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns that uniquely order rows within a series."""
        return (self.date, self.time, self.row_id)

    @property
    def identifiers(self) -> tuple[str, ...]:
        """The identifier columns required on every row."""
        return (self.row_id, self.date, self.time, self.entity)

    @property
    def metadata(self) -> tuple[str, ...]:
        """The identifier and partition columns, which are never model inputs."""
        return (*self.identifiers, self.period)

    def features(self, columns: Sequence[str]) -> list[str]:
        return [name for name in columns if name.startswith(self.feature_prefix)]

    def responders(self, columns: Sequence[str]) -> list[str]:
        return [name for name in columns if name.startswith(self.responder_prefix)]

    def values(self, columns: Sequence[str]) -> list[str]:
        """Return the value columns in order: weight, features, responders."""
        weight_columns = [self.weight] if self.weight in columns else []
        return weight_columns + self.features(columns) + self.responders(columns)


PANEL = PanelSpec()
