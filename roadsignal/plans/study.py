"""Resumable end-to-end study pipeline, from raw reports to output tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadsignal.plans.classification import train
from roadsignal.plans.exploration import explore
from roadsignal.plans.hotspots import locate_hotspots
from roadsignal.plans.inputs import load_raw_reports
from roadsignal.plans.preparation import write_prepared
from roadsignal.runtime import run_concurrently, resolve_output_folder
from roadsignal.schema import PREPARED_SCHEMA, SEED
from roadsignal.sources.files import is_complete
from roadsignal.sources.tables import (
    read_stored,
    read_table,
    create_local_dataframe,
    write_and_reload,
)
from roadsignal.spatial.clusters import IS_CLUSTERED

STAGES = ("prepare", "explore", "classify", "cluster")

_PROGRESS_SCHEMA = (
    StructType()
    .add("stage_no", "integer")
    .add("stage", "string")
    .add("rows_in", "long")
    .add("rows_out", "long")
    .add("data_dir", "string")
    .add("seed", "long")
)


class Study:
    """Pipeline runner. Each stage overwrites its own folder under ``output_dir`` and records progress only on completion."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str, seed: int = SEED
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.output_dir = output_dir
        self.seed = seed

    def run(self) -> DataFrame:
        """Run any incomplete stages and return the input and output row counts of every stage."""
        completed_stages = [
            stage
            for stage in STAGES
            if is_complete(self.spark, self._record_path(stage))
        ]
        config_mismatch = (col("data_dir") != self.data_dir) | (
            col("seed") != self.seed
        )
        if (
            completed_stages
            and not self._records(completed_stages).where(config_mismatch).isEmpty()
        ):
            raise ValueError(
                f"{self.output_dir} holds a study of other data or with another seed"
            )
        if "prepare" not in completed_stages:
            self._run_stage("prepare")
        run_concurrently(
            self.spark,
            [
                partial(self._run_stage, stage)
                for stage in STAGES[1:]
                if stage not in completed_stages
            ],
        )
        return self._records(STAGES).drop("data_dir", "seed").orderBy("stage_no")

    def prepare(self, reports: DataFrame, stage_dir: str) -> DataFrame:
        return write_prepared(reports, stage_dir)

    def explore(self, prepared: DataFrame, stage_dir: str) -> DataFrame:
        explore(load_raw_reports(self.spark, self.data_dir), prepared, stage_dir)
        return self.spark.read.parquet(f"{stage_dir}/rate_by_channel")

    def classify(self, prepared: DataFrame, stage_dir: str) -> DataFrame:
        train(prepared, stage_dir, self.seed)
        return self.spark.read.parquet(f"{stage_dir}/predictions").where(
            "model_name = 'final'"
        )

    def cluster(self, prepared: DataFrame, stage_dir: str) -> DataFrame:
        locate_hotspots(
            prepared, read_table(self.spark, self.data_dir, "gazetteer"), stage_dir
        )
        return self.spark.read.parquet(f"{stage_dir}/labels").where(IS_CLUSTERED)

    def _run_stage(self, stage: str) -> None:
        if stage == "prepare":
            input_df = load_raw_reports(self.spark, self.data_dir)
        else:
            input_df = read_stored(
                self.spark, f"{self.output_dir}/prepare/prepared", PREPARED_SCHEMA
            )
        output_df = getattr(self, stage)(input_df, f"{self.output_dir}/{stage}")
        progress_row = (
            STAGES.index(stage) + 1,
            stage,
            input_df.count(),
            output_df.count(),
            self.data_dir,
            self.seed,
        )
        write_and_reload(
            create_local_dataframe(self.spark, [progress_row], _PROGRESS_SCHEMA),
            self._record_path(stage),
        )

    def _record_path(self, stage: str) -> str:
        return f"{self.output_dir}/progress/{stage}"

    def _records(self, stages: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(_PROGRESS_SCHEMA).parquet(
            *map(self._record_path, stages)
        )


def full_study_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Run the prepare, explore, classify and cluster stages, resuming any previous run in the same output folder."""
    return Study(spark, data_dir, resolve_output_folder(spark, output_dir), seed).run()
