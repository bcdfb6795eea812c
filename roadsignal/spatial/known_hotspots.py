"""Persist hotspot clusters and match new reports against them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadsignal.functions.geo import POSITION
from roadsignal.functions.sql import aliased_columns
from roadsignal.operators.skew import join_back
from roadsignal.runtime import materialize_with_metrics
from roadsignal.sources.tables import write_and_reload_all
from roadsignal.spatial.clusters import IS_CLUSTERED, compute_profiles
from roadsignal.spatial.dbscan import (
    HOTSPOT_DENSITY,
    NOISE,
    Density,
    cluster_positions,
    tile_positions,
)
from roadsignal.spatial.neighbors import (
    distinct_positions,
    label_pairs_within_radius,
    with_radius,
)
from roadsignal.spatial.tiles import Tiling


def write_hotspots(
    reports: DataFrame, output_dir: str, density: Density = HOTSPOT_DENSITY
) -> None:
    """Cluster prepared, projected reports and write the ``cores`` and ``profiles`` tables."""
    positions = materialize_with_metrics(
        cluster_positions(tile_positions(reports), density)
    )
    table_builders = {
        "cores": lambda: with_radius(
            positions.rows.where("role = 'core'").drop("role"), density.radius_m
        ),
        "profiles": lambda: compute_profiles(join_back(reports, positions, POSITION)),
    }
    write_and_reload_all(reports.sparkSession, table_builders, output_dir)


@dataclass(frozen=True)
class KnownHotspots:
    cores: Tiling
    rates: DataFrame
    radius_m: float

    @classmethod
    def load(cls, spark: SparkSession, input_dir: str) -> KnownHotspots:
        cores = spark.read.parquet(f"{input_dir}/cores")
        rates = spark.read.parquet(f"{input_dir}/profiles").selectExpr(
            "cluster_id", "pct_real as hotspot_pct_real"
        )
        tiling = Tiling.of(cores.selectExpr(*POSITION, "weight", "cluster_id as label"))
        first_core = cores.first()
        return cls(tiling, rates, first_core.radius if first_core else 0.0)

    def flag(self, reports: DataFrame) -> DataFrame:
        """Add ``in_hotspot``, ``hotspot_pct_real`` and the lowest ``cluster_id`` with a core point within the radius."""
        positions = materialize_with_metrics(
            distinct_positions(reports).selectExpr(
                "*", "monotonically_increasing_id() as label"
            )
        )
        # With many core points, counting the load pays off even for small batches: tiles with no reports are skipped.
        load = max(positions.n_rows, self.cores.n_points)
        hotspot_matches = (
            label_pairs_within_radius(
                self.cores, positions.rows, self.cores.points, self.radius_m, load
            )
            .groupBy("label")
            .agg(*aliased_columns(cluster_id="min(other_label)"))
            .join(self.rates, "cluster_id")
        )
        flags = (
            positions.rows.join(hotspot_matches, "label", "left")
            .drop("label")
            .fillna(NOISE, "cluster_id")
        )
        return join_back(
            reports, flags.selectExpr("*", f"{IS_CLUSTERED} as in_hotspot"), POSITION
        )
