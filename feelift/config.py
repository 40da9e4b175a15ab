"""Configuration for an experiment analysis."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    nullifzero,
    regexp_extract,
    size,
    struct,
    when,
)

from feelift.functions.geometry import EdgeModel, PlanarEdgeModel
from feelift.functions.sphere import GeodesicEdgeModel
from feelift.terms import (
    CONTROL,
    DATE_COL,
    NON_TARGET_GROUP,
    OTHER_TARGET_GROUPS,
    TREATMENT_SCOPE,
    EXPERIMENT_SCOPE,
)

DateRange = tuple[date, date]  # Start and end dates, inclusive


@dataclass(frozen=True)
class ExperimentConfig:
    """The experiments, date range and traffic to analyse. A filter set to ``None`` selects everything.

    ``scheme_combinations`` overrides the price schemes allowed by the experiment setups with an explicit
    list of entries such as ``"TG1 | Control | 12"``. ``report_groups`` are the target groups that
    get their own columns in the wide report.

    ``treated_groups`` and ``whole_test_groups`` select the target groups whose orders are included in the two
    combined scopes. ``scope_order`` sets the sort order of scopes in the results.

    With ``geodesic_edges``, zone edges are great-circle arcs instead of straight lines in longitude/latitude.
    """

    entities: Sequence[str] | None = None
    countries: Sequence[str] | None = None
    test_ids: Sequence[int] | None = None
    test_names: Sequence[str] | None = None
    # Defaults for the analysis: the experiment's date range and the verticals classified as shops.
    start_date: date = date(2022, 5, 9)
    end_date: date = date(2022, 6, 13)
    verticals: Sequence[str] = ("groceries", "health_and_wellness")
    parent_verticals: Sequence[str] = ("shop", "Shop")
    variants: Sequence[str] = (CONTROL, "Variation1", "Variation2")
    scheme_combinations: Sequence[str] | None = None
    report_groups: Sequence[str] = ("TG1", "TG2", "TG3", "TG4")
    treated_groups: Sequence[str] | None = None
    whole_test_groups: Sequence[str] | None = None
    scope_order: Sequence[str] = (
        NON_TARGET_GROUP,
        OTHER_TARGET_GROUPS,
        TREATMENT_SCOPE,
        EXPERIMENT_SCOPE,
    )
    geodesic_edges: bool = False

    def __post_init__(self) -> None:
        for field in fields(self):
            if isinstance(getattr(self, field.name), str):
                raise TypeError(
                    f"{field.name} must be of type {field.type}, not a single string"
                )
        if self.start_date > self.end_date:
            raise ValueError(
                f"start_date {self.start_date} is after end_date {self.end_date}"
            )

    @property
    def variations(self) -> list[str]:
        """The variants that are compared with Control."""
        return [variant for variant in self.variants if variant != CONTROL]

    @property
    def report_scopes(self) -> list[str]:
        """The scopes of the wide report, in column order."""
        return [
            NON_TARGET_GROUP,
            *self.report_groups,
            TREATMENT_SCOPE,
            EXPERIMENT_SCOPE,
        ]

    @property
    def edges(self) -> EdgeModel:
        return GeodesicEdgeModel() if self.geodesic_edges else PlanarEdgeModel()

    @property
    def runs_of_weeks(self) -> list[DateRange]:
        """All ranges of consecutive Monday-to-Sunday weeks, clipped to the analysis window."""
        days = [
            self.start_date + timedelta(offset)
            for offset in range((self.end_date - self.start_date).days + 1)
        ]
        week_starts = [
            day for day in days if day == self.start_date or day.isoweekday() == 1
        ]
        week_ends = [
            day for day in days if day == self.end_date or day.isoweekday() == 7
        ]
        return [
            (start, end) for start in week_starts for end in week_ends if start <= end
        ]

    def scope_sort_key(self) -> Column:
        """Return a key that sorts ``target_group`` by ``scope_order``, with TG2 before TG10 and unlisted scopes last."""
        order = lit(list(self.scope_order)).cast("array<string>")
        scope = col("target_group")
        group_number = regexp_extract(scope, r"^TG(\d+)$", 1).try_cast("bigint")
        lookup_names = scope, when(group_number.isNotNull(), OTHER_TARGET_GROUPS)
        positions = (nullifzero(array_position(order, name)) for name in lookup_names)
        return struct(coalesce(*positions, size(order) + 1), group_number, scope)

    def in_window(self, day: str = DATE_COL) -> Column:
        """Return a predicate that checks whether a date column is within the analysis window, inclusive."""
        return col(day).between(self.start_date, self.end_date)

    def restrict(
        self, df: DataFrame, entity_col: str = "entity_id", day: str | None = DATE_COL
    ) -> DataFrame:
        """Filter to the configured entities and dates, using literal predicates that can be pushed down to the scan."""
        if self.entities is not None:
            df = df.filter(col(entity_col).isin(*self.entities))
        return df if day is None else df.filter(self.in_window(day))

    def to_json(self) -> str:
        """Serialise the config to deterministic JSON, which is stored with tables to record how they were built."""
        return json.dumps(asdict(self), default=str, sort_keys=True)


DEFAULT_CONFIG = ExperimentConfig()
