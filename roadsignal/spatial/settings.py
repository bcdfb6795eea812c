"""User configuration for hotspot detection."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadsignal.functions.geo import CITY_PROJECTION, Projection
from roadsignal.functions.sql import aliased_columns
from roadsignal.operators.skew import join_back
from roadsignal.schema import KEY, LABEL
from roadsignal.sources.tables import conform_to_schema, create_local_dataframe
from roadsignal.spatial.clusters import (
    aggregate_labelled_positions,
    cluster_outcomes_by_position,
)
from roadsignal.spatial.dbscan import HOTSPOT_DENSITY, Density, dbscan
from roadsignal.spatial.density import find_elbow

_LABELS_SCHEMA = (
    StructType().add(KEY, "string").add("cluster_id", "long").add("role", "string")
)
_SETTINGS_SCHEMA = "origin_lat double, origin_lon double, radius_m double, min_reports int, labels_path string"


@dataclass(frozen=True)
class ClusteringConfig:
    """Clustering settings. ``radius_m=None`` infers the radius from the k-distance curve; ``labels_path`` skips clustering."""

    radius_m: float | None = HOTSPOT_DENSITY.radius_m
    min_reports: int = HOTSPOT_DENSITY.min_reports
    origin: Projection = CITY_PROJECTION
    labels_path: str | None = None

    def with_radius(self, prepared_reports: DataFrame) -> ClusteringConfig:
        """Return the config with the radius inferred if needed; it stays ``None`` if the curve has no elbow."""
        if self.radius_m is not None or self.labels_path:
            return self
        elbow = find_elbow(
            self.origin.with_metres(prepared_reports), self.min_reports
        ).first()
        return replace(self, radius_m=elbow and elbow.radius_m)

    def density(self, prepared_reports: DataFrame) -> Density:
        if (radius := self.with_radius(prepared_reports).radius_m) is None:
            raise ValueError(
                "the k-distance curve suggests no radius, so one must be given"
            )
        return Density(radius, self.min_reports)

    def labelled(self, prepared_reports: DataFrame) -> DataFrame:
        """Return the reports with their position in metres, ``cluster_id`` and ``role``."""
        if not self.labels_path:
            return dbscan(
                self.origin.with_metres(prepared_reports),
                self.density(prepared_reports),
            )
        grouped_labels = conform_to_schema(
            prepared_reports.sparkSession.read.parquet(self.labels_path), _LABELS_SCHEMA
        ).groupBy(KEY)
        labels_by_key = grouped_labels.agg(
            *aliased_columns(
                weight="count(1)", cluster_id="min(cluster_id)", role="min(role)"
            )
        )
        return self.origin.with_metres(
            join_back(prepared_reports, labels_by_key, [KEY])
        )

    def outcomes(self, prepared_reports: DataFrame) -> DataFrame:
        """Aggregate report outcomes by clustered position, as in ``cluster_outcomes_by_position``."""
        if not self.labels_path:
            return cluster_outcomes_by_position(
                self.origin.with_metres(prepared_reports),
                self.density(prepared_reports),
            )
        return aggregate_labelled_positions(self.labelled(prepared_reports))

    def as_table(self, spark: SparkSession) -> DataFrame:
        record = (
            self.origin.lat,
            self.origin.lon,
            self.radius_m,
            self.min_reports,
            self.labels_path,
        )
        return create_local_dataframe(
            spark, [record], StructType.fromDDL(_SETTINGS_SCHEMA)
        )


DEFAULT_CLUSTERING = ClusteringConfig()
