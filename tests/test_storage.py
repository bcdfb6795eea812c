import json
import math
from types import SimpleNamespace

import pytest

from roadsignal import runtime
from roadsignal.runtime import (
    fits_broadcast,
    materialize,
    materialize_with_metrics,
    get_shared_folder,
)
from roadsignal.schema import GAZETTEER_SCHEMA
from roadsignal.sources.gazetteer import read_places, write_places
from roadsignal.sources.keyed_table import DELETED_COLUMN, KeyedTable
from roadsignal.sources.tables import create_local_dataframe, write_and_reload
from tests.compare import assert_same_rows, get_executed_plan
from tests.samples import table


def test_places_round_trip_through_json(spark, tmp_path):
    texts = [None, "", " padded\t", 'a "quoted"\nline \\', "Peña · 😀", "x" * 50_000]
    places = [
        (i, 19.1 + i * 1e-9, math.nan if i == 0 else -99.0, *[text] * 5)
        for i, text in enumerate(texts)
    ]
    write_places(
        create_local_dataframe(spark, places, GAZETTEER_SCHEMA),
        str(tmp_path / "places"),
        bytes_per_file=10_000,
    )

    json_arrays = [
        json.loads(path.read_text())
        for path in (tmp_path / "places").glob("part-*")
        if path.stat().st_size
    ]
    assert len(json_arrays) > 1 and sum(map(len, json_arrays)) == len(places)
    assert_same_rows(read_places(spark, str(tmp_path / "places")), places)


def test_generates_unique_place_ids_when_missing(spark, tmp_path):
    places = [{"lat": 19.1, "lon": -99.0}, {"lat": 19.2, "lon": -99.0}]
    (tmp_path / "places.json").write_text(json.dumps(places, indent=2))
    assert (
        len(
            {row.place_id for row in read_places(spark, str(tmp_path)).collect()}
            - {None}
        )
        == 2
    )


# Synthetic, deliberately malformed file contents.
@pytest.mark.parametrize(
    "content",
    ['[\n{"place_id": 1},\n{"place_id":', "place_id,lat\n1,19.4", '[{"lat": "north"}]'],
)
def test_rejects_invalid_json(spark, tmp_path, content):
    (tmp_path / "places.json").write_text(content)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_places(spark, str(tmp_path)).collect()


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    initial_df = table(spark, [("a", 0), ("b", 0)], "key string, value int")
    keyed_table = KeyedTable(
        spark, str(tmp_path), initial_df.schema, ["key"], max_change_sets=3
    )
    expected = {"a": 0, "b": 0}
    assert keyed_table.version() is None and keyed_table.read().isEmpty()
    keyed_table.replace(initial_df)

    for changes in (
        [("a", 1, False), ("c", None, False)],
        [("a", 2, True)],
        [("b", 3, True)],
        [("a", 4, False)],
    ):
        keyed_table.apply(
            table(spark, changes, f"key string, value int, {DELETED_COLUMN} boolean")
        )
        for key, value, deleted in changes:
            expected[key] = value
            if deleted:
                del expected[key]
        assert_same_rows(keyed_table.read(), expected.items())
    assert (tmp_path / "000000000003-snapshot").exists()


def test_keyed_table_ignores_replays_and_uncommitted_writes(spark, tmp_path):
    def create_df(value):
        return table(spark, [("a", value)], "key string, value int")

    keyed_table = KeyedTable(spark, str(tmp_path), create_df(0).schema, ["key"])
    keyed_table.apply(create_df(1), version=0)
    keyed_table.apply(create_df(2), version=0)
    uncommitted_dir = tmp_path / "000000000001-changes"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("half a file, made up for the test")
    assert keyed_table.read().collect() == [("a", 1)]
    keyed_table.apply(create_df(3), version=1)
    assert keyed_table.read().collect() == [("a", 3)]


def test_materialize_checkpoints_to_shared_folder(spark):
    checkpointed_df = materialize(spark.range(5))
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert (
        get_shared_folder(spark)
        in checkpointed_df._jdf.queryExecution()
        .logical()
        .rdd()
        .getCheckpointFile()
        .get()
    )


def test_rejects_cluster_without_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_validation_accepts_shared_mount_and_leaves_it_unchanged(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not written by the library")
    runtime._validate_shared_folder(spark, f"file://{tmp_path}")
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_broadcasts_only_tables_within_threshold(spark):
    def get_join_plan(text_length):
        lookup = materialize_with_metrics(
            spark.range(20).selectExpr("id", f"repeat('x', {text_length}) as text"),
            top="max(id)",
        )
        assert (lookup.n_rows, lookup.figures) == (20, {"top": 19})
        return get_executed_plan(spark.range(10).join(lookup.join_side(), "id", "left"))

    assert fits_broadcast(spark, 10 * 2**20) and not fits_broadcast(
        spark, 10 * 2**20 + 1
    )
    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "SortMergeJoin" in get_join_plan(1_000_000)


def test_rerun_replaces_output_and_archives_previous_files(spark, tmp_path):
    (tmp_path / "result").mkdir()
    (tmp_path / "result" / "notes.txt").write_text("not written by the library")
    write_and_reload(spark.range(3), str(tmp_path / "result"))
    write_and_reload(spark.range(2), str(tmp_path / "result"))
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
    assert len(list(tmp_path.glob("_replaced/result-*"))) == 2 and list(
        tmp_path.glob("_replaced/*/notes.txt")
    )
