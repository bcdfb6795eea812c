"""Downstream analyses that read tables written by upstream jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from roadsignal.functions.geo import POSITION
from roadsignal.functions.sql import literal, total
from roadsignal.plans import exploration, hotspots, preparation
from roadsignal.plans.inputs import WithPrepared, load_prepared_reports
from roadsignal.runtime import run_concurrently, materialize, resolve_output_folder
from roadsignal.schema import KEY, LABEL
from roadsignal.sources.files import is_complete
from roadsignal.sources.tables import (
    read_table,
    write_and_reload,
    write_and_reload_all,
    write_table,
)
from roadsignal.spatial import clusters
from roadsignal.spatial.settings import DEFAULT_CLUSTERING, ClusteringConfig


def analyse_reports(
    prepared: DataFrame,
    output_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Write the exploration and hotspot validation tables for prepared reports and return the ``headlines`` summary.

    If ``clustering.labels_path`` is not set, the reports are clustered once and the result is written to ``labels``.
    """
    spark = prepared.sparkSession

    def validate_hotspots() -> dict[str, DataFrame]:
        resolved_config = replace(
            clustering, labels_path=clustering.labels_path or f"{output_dir}/labels"
        )
        if not clustering.labels_path:
            write_table(
                clustering.labelled(prepared).select(KEY, "cluster_id", "role"),
                resolved_config.labels_path,
            )
        required_columns = ["cluster_id", "role", *POSITION, *clusters.PROFILED_COLUMNS]
        labelled = materialize(
            resolved_config.labelled(prepared).select(required_columns)
        )
        positions = materialize(clusters.aggregate_labelled_positions(labelled))
        analyses = {
            "profiles": lambda: clusters.compute_profiles(labelled),
            "shapes": lambda: clusters.compute_shapes(positions),
            "coverage": lambda: clusters.compute_coverage(positions),
            "cluster_vs_noise": lambda: clusters.compare_cluster_and_noise_rates(
                positions
            ),
            "rate_spread": lambda: clusters.compute_rate_spread(
                positions, clustering.min_reports
            ),
            "silhouette": lambda: clusters.silhouette(positions),
        }
        return write_and_reload_all(spark, analyses, output_dir)

    exploration_tables, validation_tables = run_concurrently(
        spark,
        [
            lambda: exploration.write_exploration_tables(prepared, output_dir),
            validate_hotspots,
        ],
    )

    def get_metrics(table: str, condition: str = "true", **exprs: str) -> list[Column]:
        filtered = (exploration_tables | validation_tables)[table].where(condition)
        return [
            filtered.selectExpr(expr).scalar().alias(name)
            for name, expr in exprs.items()
        ]

    summary = spark.range(1).select(
        *get_metrics(
            "class_balance",
            prepared_rows=total("n"),
            real_share=f"sum(share * {LABEL})",
        ),
        *get_metrics(
            "numeric_summary",
            f"column_name = '{exploration.CLOSING_TIME}'",
            closing_median="median",
        ),
        *get_metrics("borough_channel_independence", cramers_v="cramers_v"),
        *get_metrics(
            "coverage",
            n_clusters="n_clusters",
            n_clustered="n_clustered",
            n_noise="n_noise",
        ),
        *get_metrics(
            "shapes", f"shape = {literal(clusters.CORRIDOR)}", n_corridors="count(1)"
        ),
        *get_metrics(
            "cluster_vs_noise", "area = 'cluster'", pct_real_clustered="pct_real"
        ),
        *get_metrics("cluster_vs_noise", "area = 'noise'", pct_real_noise="pct_real"),
        *get_metrics(
            "rate_spread", min_pct="min_pct", median_pct="median_pct", max_pct="max_pct"
        ),
        *get_metrics("silhouette", silhouette="silhouette"),
    )
    return write_and_reload(summary, f"{output_dir}/headlines")


def analyse_stored_reports(
    spark: SparkSession,
    data_dir: str | WithPrepared,
    output_dir: str | None = None,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Explore a stored prepared table and validate its hotspots, reusing the same cluster labels for all analyses.

    Unless ``data_dir`` is a ``WithPrepared``, read the ``prepared`` table in the output folder,
    running ``prepare_with_user_steps`` first if it is missing.
    """
    folder = resolve_output_folder(spark, output_dir)
    if not isinstance(data_dir, WithPrepared):
        if not is_complete(spark, f"{folder}/prepared"):
            preparation.prepare_with_user_steps(spark, data_dir, folder)
        data_dir = WithPrepared(data_dir, f"{folder}/prepared")
    return analyse_reports(load_prepared_reports(spark, data_dir), folder, clustering)


def refresh_hotspots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_path: str | None = None,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Recompute hotspots after merging an export and report which were retained, added, removed or regrouped.

    Runs ``find_hotspots`` and ``merge_export_into_prepared`` if their results are missing from the output folder.
    An explicit ``export_path`` is always merged. Previous results are preserved; new ones are written to ``refreshed``.
    """
    folder = resolve_output_folder(spark, output_dir)
    merged_table = preparation.open_refreshable_table(
        spark, f"{folder}/current_reports"
    )
    refreshed_dir = f"{folder}/refreshed"

    def ensure_baseline_hotspots() -> None:
        if not is_complete(spark, f"{folder}/top_hotspots"):
            hotspots.find_hotspots(spark, data_dir, folder, clustering)

    def recompute_hotspots() -> None:
        # Version 0 is the initial table, before any export has been merged.
        if export_path or not merged_table.version():
            preparation.merge_export_into_prepared(spark, data_dir, folder, export_path)
        gazetteer = read_table(spark, data_dir, "gazetteer")
        hotspots.locate_hotspots(
            merged_table.read(),
            gazetteer,
            refreshed_dir,
            replace(clustering, labels_path=None),
        )

    def load_hotspot_names(results_dir: str, prefix: str) -> DataFrame:
        profiles = spark.read.parquet(f"{results_dir}/profiles")
        return profiles.selectExpr(
            f"cluster_id as {prefix}_cluster_id", f"hotspot_name as {prefix}_name"
        )

    run_concurrently(spark, [ensure_baseline_hotspots, recompute_hotspots])
    changes = clusters.diff_clusterings(
        *(
            spark.read.parquet(f"{results_dir}/labels")
            for results_dir in (folder, refreshed_dir)
        )
    )
    named_changes = (
        changes.join(load_hotspot_names(folder, "old"), "old_cluster_id", "left")
        .join(load_hotspot_names(refreshed_dir, "new"), "new_cluster_id", "left")
        .selectExpr(*changes.columns, "coalesce(new_name, old_name) as hotspot_name")
    )
    return write_and_reload(named_changes, f"{refreshed_dir}/changes")
