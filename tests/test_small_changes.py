"""Incremental changes to large tables: key filtering, patch writes, and incremental constraint checks."""

import re
from dataclasses import replace
from datetime import date

import pytest

from tallyhouse.operators import constraints
from tallyhouse.operators.constraints import ConstraintError
from tallyhouse.operators.key_set import KeySet
from tallyhouse.operators.updates import flatten_changes
from tallyhouse.sources.catalog import register_tables
from tallyhouse.sources.layout import BUCKET_NAMESPACE
from tallyhouse.sources.spec import Field, TableSpec, plain_fields
from tests.helpers import (
    bag,
    count_broadcast_rows,
    final_plan,
    count_shuffled_rows,
    table,
)

CLUBS = TableSpec(
    "clubs",
    plain_fields(club="bigint", name="string"),
    primary_key=["club"],
    unique=[["name"]],
)
MEMBERS = TableSpec(
    "members",
    [Field("id", "bigint"), Field("club", "bigint", required=True, parent=CLUBS)],
    primary_key=["id"],
)
TALLIES = TableSpec(
    "tallies", plain_fields(label="string", n="int"), nullable_key=["label"]
)


def league(spark, clubs: TableSpec = CLUBS, members: TableSpec = MEMBERS) -> dict:
    """Build DataFrames of 5,000 clubs and 20,000 members, keyed by table spec. The last club has no members."""
    return {
        clubs: spark.range(5000).selectExpr("id AS club", "STRING(id) AS name"),
        members: spark.range(20_000).selectExpr("id", "id % 4999 AS club"),
    }


@pytest.mark.parametrize(
    "max_bytes", [10**6, 32, 0], ids=["broadcast", "bloom filter", "plain join"]
)
def test_key_set_filter_returns_exactly_the_matching_rows(spark, max_bytes):
    rows = [
        (n, text, day)
        for n in (None, 1, 5, 9)
        for text in (None, "", "a")
        for day in (None, date(2024, 1, 1))
    ]
    input_df = table(spark, "n int, text string, day date", rows * 2)
    for keys in (rows[::5], rows[:1], []):
        filtered_df = KeySet(
            table(spark, "n bigint, text string, day date", keys * 2), max_bytes
        ).filter(input_df)
        assert bag(filtered_df) == bag(keys * 2)


def test_key_set_too_large_to_broadcast_prefilters_before_shuffle(spark, many_tasks):
    df = spark.range(200_000).selectExpr("md5(STRING(id)) AS key")
    keys = KeySet(
        spark.range(0, 200_000, 100).selectExpr("md5(STRING(id)) AS key"),
        max_bytes=10_000,
    )
    assert (
        2000 <= keys.candidates(df).count() < 4000
        and count_shuffled_rows(keys.candidates(df)) == 0
    )
    assert (
        keys.filter(df).count() == 2000 and count_shuffled_rows(keys.filter(df)) < 6000
    )


def test_key_range_is_pushed_down_to_scan(spark, warehouse, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    members_df = warehouse.publish(league(spark)).read(MEMBERS)
    plan = final_plan(KeySet(spark.range(70, 80)).filter(members_df))
    assert "GreaterThanOrEqual(id,70), LessThanOrEqual(id,79)" in plan


def test_sync_writes_only_changed_rows_and_can_reinsert_deleted_keys(spark, warehouse):
    versions = [
        {None: 1, "a": 1, "b": None},
        {None: 2, "a": 1},
        {"a": 1, "b": 3},
        {},
        {None: None},
        {"a": 2},
        {"a": 2},
    ]
    previous = {}
    for version in versions:
        with warehouse.release(patch=True) as release:
            release.sync(TALLIES, table(spark, TALLIES, version.items()))
        changed_keys = {label for label, _ in version.items() ^ previous.items()}
        assert {
            row.label for row in flatten_changes(release.changes(TALLIES)).collect()
        } == changed_keys
        assert bag(warehouse.read(TALLIES)) == bag(version.items())
        previous = version
    assert release.number == len(versions) - 1
    register_tables(release, "scores", [TALLIES])
    assert spark.table("scores.tallies").collect() == [("a", 2)]


def test_incremental_check_shuffles_only_keys_of_new_rows(
    spark, warehouse, many_tasks, monkeypatch, set_conf
):
    warehouse.publish(league(spark))
    # Disable AQE, which would replace the plan with an empty relation and lose its shuffle metrics.
    set_conf({"spark.sql.adaptive.enabled": "false"})
    results, original = [], constraints.violations
    monkeypatch.setattr(
        constraints,
        "violations",
        lambda *args: results.append(original(*args)) or results[-1],
    )
    with warehouse.release(patch=True) as release:
        release.append(MEMBERS, table(spark, MEMBERS, [(-1, 7), (-2, -5)]))
        release.upsert(CLUBS, table(spark, CLUBS, [(-5, "7"), (7, "renamed")]))
        release.check(CLUBS, MEMBERS)
    assert 0 < count_shuffled_rows(results[0]) < 20

    with warehouse.release() as release:
        release.check(CLUBS, MEMBERS)
    assert results[1] is None and release.number == 2


def test_incremental_check_detects_all_violations(spark, warehouse):
    warehouse.publish(league(spark))

    def delete_club(release, club_id: int) -> None:
        release.sync(
            CLUBS, CLUBS.empty(spark), KeySet(table(spark, "club bigint", [(club_id,)]))
        )

    cases = [
        (
            lambda release: release.append(MEMBERS, table(spark, MEMBERS, [(3, 1)])),
            {"unique id": 2},
        ),
        (
            lambda release: release.admit(
                MEMBERS, table(spark, MEMBERS, [(-1, 1), (-1, 2)])
            ),
            {"unique id": 2},
        ),
        (
            lambda release: release.upsert(MEMBERS, table(spark, MEMBERS, [(3, -9)])),
            {"foreign key club": 1},
        ),
        (
            lambda release: release.upsert(MEMBERS, table(spark, MEMBERS, [(3, None)])),
            {"check club": 1},
        ),
        (
            lambda release: release.upsert(CLUBS, table(spark, CLUBS, [(3, "4")])),
            {"unique name": 2},
        ),
        (lambda release: delete_club(release, 100), {"foreign key club": 4}),
        (
            lambda release: release.replace(
                CLUBS, release.read(CLUBS).filter("club != 100")
            ),
            {"foreign key club": 4},
        ),
        (
            lambda release: release.replace_where(
                CLUBS, "club = 100", CLUBS.empty(spark)
            ),
            {"foreign key club": 4},
        ),
    ]
    for write, expected_violations in cases:
        with pytest.raises(ConstraintError) as exc_info, warehouse.release(
            patch=True
        ) as release:
            write(release)
            release.check(CLUBS, MEMBERS)
        assert {
            rule: n_rows for (_, rule), n_rows in exc_info.value.violations.items()
        } == expected_violations

    with warehouse.release() as release:
        delete_club(release, 4999)
        release.check(CLUBS, MEMBERS)
    assert spark.read.parquet(*release.patches(CLUBS)).count() == 1
    with pytest.raises(
        ConstraintError, match="check positive"
    ), warehouse.release() as release:
        release.check(CLUBS.stricter(checks={"positive": "club > 0"}))


def test_bucketed_tables_join_without_a_shuffle(spark, warehouse, set_conf):
    clubs, members = (replace(spec, bucketed_by="club") for spec in (CLUBS, MEMBERS))
    snapshot = warehouse.publish(league(spark, clubs, members))
    # Simulate a new session with different settings and no catalog entries for the bucketed files.
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "4k",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    for external_table in spark.catalog.listTables(
        BUCKET_NAMESPACE, "clubs_*|members_*"
    ):
        spark.sql(f"DROP TABLE {BUCKET_NAMESPACE}.{external_table.name}")
    assert "Exchange" not in final_plan(snapshot.join(members, clubs))

    with warehouse.release(patch=True) as release:
        release.upsert(members, table(spark, members, [(3, 7), (-1, -5)]))
        release.upsert(clubs, table(spark, clubs, [(-5, "new"), (7, "renamed")]))
    joined_df = release.join(members, clubs)
    assert bag(joined_df) == bag(
        release.read(members).join(release.read(clubs), "club")
    )
    assert (
        re.search("SortMergeJoin|ShuffledHashJoin", final_plan(joined_df))
        and count_shuffled_rows(joined_df) < 10
    )


def test_insert_only_sync_is_read_without_broadcast_or_shuffle(spark, warehouse):
    warehouse.publish(league(spark))
    with warehouse.release(patch=True) as release:
        release.sync(MEMBERS, spark.range(30_000).selectExpr("id", "id % 4999 AS club"))
    assert release.read(MEMBERS).count() == 30_000 and "Exchange" not in final_plan(
        release.read(MEMBERS)
    )


def test_row_moved_into_sync_scope_replaces_stored_version(spark, warehouse):
    warehouse.publish(league(spark))
    with warehouse.release() as release:
        release.sync(
            MEMBERS,
            table(spark, MEMBERS, [(3, 4999)]),
            KeySet(table(spark, "club bigint", [(4999,)])),
        )
    assert bag(release.read(MEMBERS).filter("id = 3")) == bag([(3, 4999)])


def test_merging_reinserted_key_does_not_restore_deleted_row(spark, warehouse):
    versions = [
        {"a": 1},
        {},
        {"a": 2},
        {"a": 2, "b": 1},
        {"a": 2, "c": 1},
        {"a": 2, "d": 1},
    ]
    for version in versions:
        with warehouse.release(patch=True) as release:
            release.sync(TALLIES, table(spark, TALLIES, version.items()))
    register_tables(release, "returns", [TALLIES])
    assert len(release.patches(TALLIES)) == 2
    assert (
        bag(release.read(TALLIES))
        == bag(spark.table("returns.tallies"))
        == bag(versions[-1].items())
    )


def test_narrow_keys_are_not_broadcast_when_hash_table_is_large(
    spark, warehouse, many_tasks
):
    keys_df = spark.range(500_000)
    assert "SortMergeJoin" in final_plan(KeySet(keys_df).filter(spark.range(10)))
    warehouse.publish(league(spark))
    with warehouse.release(patch=True) as release:
        release.upsert(MEMBERS, keys_df.selectExpr("id", "1 AS club"))
    assert not release.can_broadcast(*release.patches(MEMBERS))
    assert release.read(MEMBERS).groupBy("club").count().collect() == [(1, 500_000)]


@pytest.mark.parametrize("n_keys", [1_000_000, 2_500_000])
def test_key_set_broadcast_size_is_bounded(spark, many_tasks, n_keys):
    filtered_df = KeySet(spark.range(0, 2 * n_keys, 2)).filter(spark.range(1000))
    assert count_broadcast_rows(filtered_df) < 200_000 and bag(filtered_df) == bag(
        spark.range(0, 1000, 2)
    )


def test_incremental_check_is_exact_when_new_rows_exceed_broadcast_limit(
    spark, warehouse
):
    warehouse.publish(league(spark))
    with pytest.raises(ConstraintError) as exc_info, warehouse.release(
        patch=True
    ) as release:
        release.append(
            MEMBERS,
            spark.range(19_999, 300_000).selectExpr(
                "id", "IF(id = 25000, -1, id % 50) AS club"
            ),
        )
        release.check(CLUBS, MEMBERS)
    assert exc_info.value.violations == {
        ("members", "unique id"): 2,
        ("members", "foreign key club"): 1,
    }
