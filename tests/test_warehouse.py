from decimal import Decimal
from itertools import groupby
from math import log2
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyhouse.operators.constraints import ConstraintError, enforce_constraints
from tallyhouse.sources.catalog import register_tables
from tallyhouse.sources.inputs import SchemaError, input_path, read_checked_input
from tallyhouse.sources.spec import Field, TableSpec
from tallyhouse.sources.warehouse import MERGE_FAN_IN, Warehouse
from tests.helpers import bag, write_input_file, final_plan, table

TEAMS = TableSpec(
    "teams",
    [Field("id", "int"), Field("name", "string", default="'unnamed'")],
    primary_key=["id"],
)
PLAYERS = TableSpec(
    "players",
    [
        Field("id", "int"),
        Field("team_id", "int", parent=TEAMS),
        Field("name", "string", required=True, max_length=3),
        Field("hand", "string", allowed=["left", "right"]),
        Field("badge", "string", is_uuid=True),
        Field("age", "int"),
    ],
    primary_key=["id"],
    unique=[["team_id", "name"]],
    checks={"adult": "age >= 18"},
)


def test_release_is_atomic_and_snapshots_are_immutable(spark, warehouse):
    snapshot = warehouse.publish({TEAMS: table(spark, TEAMS, [(1, "a")])})
    with warehouse.release() as release:
        release.append(TEAMS, table(spark, TEAMS, [(2, "b")]))
        release.append(PLAYERS, table(spark, PLAYERS, [{"id": 1}]))
        assert (release.read(TEAMS).count(), release.read(PLAYERS).count()) == (2, 1)
        assert (warehouse.read(TEAMS).count(), warehouse.read(PLAYERS).count()) == (
            1,
            0,
        )
    reopened = Warehouse(spark, warehouse.root)
    assert (reopened.read(TEAMS).count(), reopened.read(PLAYERS).count()) == (2, 1)
    assert (
        snapshot.read(TEAMS).collect()
        == reopened.snapshot(snapshot.number).read(TEAMS).collect()
        == [(1, "a")]
    )


def test_failed_write_aborts_entire_release(spark, warehouse):
    with pytest.raises(PySparkException), warehouse.release() as release:
        release.replace(TEAMS, table(spark, TEAMS, [(1, "a")]))
        release.replace(PLAYERS, table(spark, "id string", [("not a number",)]))
        release.record_run("load")
    assert not warehouse.snapshot().has(TEAMS)
    assert not warehouse.snapshot().has_run("load")


def test_second_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.release() as stale_release:
        stale_release.replace(TEAMS, table(spark, TEAMS, [(1, "slower")]))
        warehouse.publish({TEAMS: table(spark, TEAMS, [(1, "faster")])})
    assert warehouse.read(TEAMS).collect() == [(1, "faster")]


def test_write_applies_defaults_and_rounds_decimals_to_integers(spark, warehouse):
    snapshot = warehouse.publish(
        {
            TEAMS: table(
                spark, "id decimal(2,1)", [(Decimal("2.5"),), (Decimal("-0.5"),)]
            )
        }
    )
    assert bag(snapshot.read(TEAMS)) == bag([(3, "unnamed"), (-1, "unnamed")])


def test_patches_overlay_adopted_table_and_are_compacted(spark, warehouse, tmp_path):
    expected = {0: "kept", 1: "old"}
    source_path = input_path(write_input_file(tmp_path, TEAMS, expected.items()), TEAMS)
    original_files = sorted(Path(source_path).iterdir())
    for batch_id in range(10):
        changes = {1: f"v{batch_id}" if batch_id % 2 else None, 10 + batch_id: "new"}
        with warehouse.release(patch=True) as release:
            release.adopt(TEAMS, source_path)
            release.upsert(TEAMS, table(spark, TEAMS, changes.items()).coalesce(1))
        expected |= changes
        assert bag(warehouse.read(TEAMS)) == bag(expected.items())
    folders = {Path(file).parent for file in warehouse.read(TEAMS).inputFiles()}
    assert len(folders) <= 1 + MERGE_FAN_IN and any(
        str(folder).endswith(source_path) for folder in folders
    )
    assert sorted(Path(source_path).iterdir()) == original_files


def test_catalog_tables_reflect_each_registered_release(spark, warehouse):
    for team_id in (1, 2):
        with warehouse.release() as release:
            release.append(TEAMS, table(spark, TEAMS, [(team_id, "a")]))
        register_tables(release, "league", [TEAMS])
        assert spark.sql("SELECT count(*), max(id) FROM league.teams").first() == (
            team_id,
            team_id,
        )

    with warehouse.release(patch=True) as release:
        release.replace_where(TEAMS, "id > 1", table(spark, TEAMS, [(3, "c")]))
        for name in "xb":
            release.upsert(TEAMS, table(spark, TEAMS, [(1, name)]))
    register_tables(release, "league", [TEAMS])
    assert (
        bag(spark.table("league.teams"))
        == bag(release.read(TEAMS))
        == bag([(1, "b"), (3, "c")])
    )
    with warehouse.release() as release:
        release.compact(TEAMS)
    register_tables(release, "league", [TEAMS])
    assert bag(spark.table("league.teams")) == bag([(1, "b"), (3, "c")])


def test_sql_reads_stay_consistent_when_registration_is_interrupted(
    spark, warehouse, stop_at_each_statement
):
    def publish(team_id: int, name: str):
        players_df = table(
            spark, PLAYERS, [{"id": 1, "team_id": team_id, "name": name}]
        )
        return warehouse.publish(
            {TEAMS: table(spark, TEAMS, [(team_id, name)]), PLAYERS: players_df}
        )

    old_snapshot = publish(1, "old")
    new_snapshot = publish(2, "new")
    register_tables(old_snapshot, "club", [PLAYERS], raw=[TEAMS])
    join_query = "SELECT t.name, p.name FROM club.players AS p JOIN club_raw.teams AS t ON t.id = team_id"
    attempts = stop_at_each_statement(
        lambda: register_tables(new_snapshot, "club", [PLAYERS], raw=[TEAMS])
    )
    results = [spark.sql(join_query).collect() for _ in attempts]
    assert [rows for rows, _ in groupby(results)] == [
        [("old", "old")],
        [("new", "new")],
    ]

    plan = final_plan(spark.sql("SELECT name FROM club.players WHERE id = 1"))
    assert (
        plan.count("FileScan") == 1
        and "EqualTo(id,1)" in plan
        and "struct<id:int,name:string>" in plan
    )


def test_adopt_is_idempotent_after_append(spark, warehouse, tmp_path):
    source_path = input_path(write_input_file(tmp_path, TEAMS, [(1, "stored")]), TEAMS)
    with warehouse.release() as release:
        release.append(TEAMS, table(spark, TEAMS, [(2, "streamed")]))
    for _ in range(2):
        with warehouse.release() as release:
            release.compact(TEAMS)
            release.adopt(TEAMS, source_path)
        assert bag(warehouse.read(TEAMS)) == bag([(1, "stored"), (2, "streamed")])


def test_small_batch_compaction_bounds_folder_count_and_write_amplification(
    spark, warehouse
):
    n_batches, max_folders = 64, 0
    for batch_id in range(n_batches):
        with warehouse.release(patch=True) as release:
            release.append(TEAMS, spark.range(batch_id, batch_id + 1, numPartitions=1))
            release.upsert(
                PLAYERS, spark.range(batch_id, batch_id + 1, numPartitions=1)
            )
        max_folders = max(
            max_folders, len(release.folders(TEAMS)), len(release.patches(PLAYERS))
        )
    assert max_folders <= log2(n_batches) + MERGE_FAN_IN
    for spec in (TEAMS, PLAYERS):
        assert sorted(row.id for row in warehouse.read(spec).collect()) == list(
            range(n_batches)
        )
        all_writes_df = spark.read.schema(spec.ddl).parquet(
            f"{warehouse.root}/{spec.name}", recursiveFileLookup=True
        )
        assert max(bag(all_writes_df).values()) <= 1 + log2(n_batches)

    # The first empty batch runs the compaction left pending by the last non-empty batch.
    for _ in range(3):
        with warehouse.release(patch=True) as release:
            release.append(TEAMS, TEAMS.empty(spark))
            release.upsert(PLAYERS, PLAYERS.empty(spark))
    assert release.number <= n_batches + 1


def test_validation_counts_all_violations_and_blocks_publish(spark, warehouse):
    teams_df = table(spark, TEAMS, [(1, "a")])
    valid_rows = [
        {"id": 1, "name": "🌶🌶🌶", "team_id": 1},
        {"id": 2, "name": ""},
        {"id": 3, "name": "", "hand": "left"},
    ]
    invalid_rows = [
        {"id": 1, "name": "🌶🌶🌶", "team_id": 1},
        {"name": "long", "hand": "Left"},
        {
            "id": 5,
            "team_id": 9,
            "age": 17,
            "badge": "00000000-0000-0000-0000-000000000000\n",
        },
    ]
    warehouse.publish({TEAMS: teams_df, PLAYERS: table(spark, PLAYERS, valid_rows)})
    with pytest.raises(ConstraintError) as exc_info:
        warehouse.publish({PLAYERS: table(spark, PLAYERS, valid_rows + invalid_rows)})
    assert {
        rule: n_rows for (_, rule), n_rows in exc_info.value.violations.items()
    } == {
        "unique id": 2,
        "unique team_id, name": 2,
        "foreign key team_id": 1,
        "check id": 1,
        "check name": 1,
        "check adult": 1,
        "length of name": 1,
        "enum of hand": 1,
        "uuid of badge": 1,
    }
    assert warehouse.read(PLAYERS).count() == len(valid_rows)


def test_validation_detects_out_of_range_numbers_before_write(spark):
    df = table(spark, "id bigint, name string", [(2**31 - 1, "a"), (2**31, "b")])
    with pytest.raises(ConstraintError, match="1 rows break range of id"):
        enforce_constraints([TEAMS], lambda spec: df)


def test_input_with_mismatched_schema_is_rejected(spark, tmp_path):
    input_dir = write_input_file(
        tmp_path, TableSpec("teams", [Field("id", "string")]), [("1",)]
    )
    with pytest.raises(
        SchemaError,
        match="id should be int but is string; name should be string but is missing",
    ):
        read_checked_input(spark, input_dir, TEAMS)
