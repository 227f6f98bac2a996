import random
import re
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations
from operator import add

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    dense_rank,
    desc,
    desc_nulls_first,
    greatest,
    lit,
    row_number,
    sign,
    when,
)

from tallyhouse.operators import scan
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.intervals import find_overlapping_pairs, join_effective_period
from tallyhouse.operators.joins import join_many_to_many, join_lookup
from tallyhouse.operators.ordering import (
    with_dense_rank,
    with_previous_row,
    with_row_number,
)
from tallyhouse.operators.ranking import (
    filter_min_max_rows,
    filter_max_rows,
    top_n_per_group,
)
from tallyhouse.operators.scan import ordered_scan
from tallyhouse.operators.series import generate_series, fill_missing_days
from tallyhouse.operators.updates import (
    first_rejection_reason,
    merge_by_key,
    upsert_by_key,
)
from tests.brute_force import components_of
from tests.helpers import bag, final_plan, largest_task_share, table, values


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


def test_join_lookup_matches_null_keys_only_when_enabled(spark):
    df = table(spark, "k int", [(1,), (2,), (None,)])
    lookup = table(spark, "k int, v string", [(1, "a"), (None, "n")])
    assert bag(join_lookup(df, lookup, ["k"])) == bag(
        [(1, "a"), (2, None), (None, None)]
    )
    assert bag(join_lookup(df, lookup, ["k"], how="inner", nulls_match=True)) == bag(
        [(1, "a"), (None, "n")]
    )


@pytest.mark.parametrize(
    "key", ["IF(id % 3 = 0, 0, id)", "IF(id % 3 = 0, 0, nullif(id, 1))"]
)
def test_join_lookup_uses_skew_join_against_own_aggregate(
    spark, many_tasks, set_conf, key
):
    set_conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "md5(STRING(id)) AS payload", f"{key} AS k"
    )
    joined = join_lookup(df, df.groupBy("k").count(), ["k"])
    assert "skew=true" in final_plan(joined)
    assert joined.filter("k = 0").agg(count("*"), F.min("count")).first() == (
        10_000,
        10_000,
    )


def test_join_many_to_many_distributes_key_skewed_on_both_sides(spark, many_tasks):
    left = [(None if i == 1 else i if i < 20 else 0, i) for i in range(120)]
    right = [(None if i == 1 else i if i < 10 else 0, i) for i in range(200)]
    joined = join_many_to_many(
        table(spark, "k int, a int", left),
        table(spark, "k int, b int", right),
        ["k"],
        4,
    )
    assert bag(joined) == bag(
        (k, a, b)
        for k, a in left
        for right_key, b in right
        if k is not None and k == right_key
    )
    assert largest_task_share(joined) < 0.4


@pytest.mark.parametrize("crowded_key", [0, 1], ids=["the hot key", "another key"])
def test_join_many_to_many_splits_left_hot_key_when_any_right_key_is_skewed(
    spark, many_tasks, set_conf, crowded_key
):
    aqe_conf = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    set_conf(
        {f"spark.sql.adaptive.{key}": size for key, size in aqe_conf.items()}
        | {"spark.sql.shuffle.partitions": "32"}
    )
    left = spark.range(60_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "id AS a"
    )
    right = spark.range(60_300).selectExpr(
        f"IF(id < 60000, id, {crowded_key}) AS k", "id AS b"
    )
    joined = join_many_to_many(left, right, ["k"])
    assert joined.count() == 60_000 + 300 * (1 if crowded_key else 20_000)
    assert largest_task_share(joined.filter("a + b >= 0")) < 0.1


@pytest.mark.parametrize(
    "ties, places", [("cut", [1, 2]), ("rank", [1, 1]), ("dense", [1, 1, 2])]
)
def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, ties, places):
    df = table(spark, "g int, v int", [(1, 9), (1, 9), (1, 5), (1, 1)])
    top = top_n_per_group(df, ["g"], [desc("v")], 2, ties)
    assert sorted(row.place for row in top.collect()) == places
    assert "Partial" in final_plan(top)


def test_min_max_filters_keep_all_ties(spark):
    df = table(
        spark,
        "name string, n int",
        [("a", 1), ("b", 1), ("c", 2), ("d", 3), ("e", 3), ("f", None)],
    )
    assert sorted(row.name for row in filter_min_max_rows(df, "n").collect()) == [
        "a",
        "b",
        "d",
        "e",
    ]
    assert sorted(row.name for row in filter_max_rows(df, "n").collect()) == ["d", "e"]


def test_row_numbers_follow_sort_order_across_partitions(spark, many_tasks):
    df = spark.range(1000).selectExpr("id", "IF(id % 3 = 0, 0, id % 17) AS k")
    numbered = with_row_number(df, "n", [desc("k"), "id"], start=5)
    assert bag(numbered) == bag(
        df.withColumn("n", row_number().over(Window.orderBy(desc("k"), "id")) + 4)
    )
    assert largest_task_share(numbered) < 0.25


def test_unordered_row_numbers_are_consecutive_across_empty_partitions(spark):
    df = spark.range(100, numPartitions=10).filter("id NOT BETWEEN 15 AND 64")
    assert sorted(values(with_row_number(df, "n").select("n"))) == list(range(1, 51))
    assert with_row_number(df.limit(0), "n").collect() == []


def test_dense_rank_matches_unpartitioned_window(spark, many_tasks):
    df = spark.range(500).selectExpr("id", "nullif(id * id % 101, 4) AS v")
    order = desc_nulls_first("v")
    expected = df.withColumn("r", dense_rank().over(Window.orderBy(order)))
    assert bag(with_dense_rank(df, "v", "r", order)) == bag(expected)


@pytest.mark.parametrize("block_rows", [1, 7, 100_000])
def test_with_previous_row_crosses_blocks_and_removes_duplicates(
    spark, many_tasks, block_rows
):
    rows = [
        (0 if i % 3 == 0 else i % 11 or None, i, None if i % 5 == 0 else f"v{i}")
        for i in range(200)
    ]
    expected, previous_by_group = [], {}
    for group, seq, value in rows:
        expected.append((group, seq, value, previous_by_group.get(group)))
        previous_by_group[group] = (seq, value)
    with_duplicates = table(
        spark, "g int, n int, v string", rows + rows[::4] + [rows[9]] * 50
    )
    assert bag(with_previous_row(with_duplicates, ["g"], ["n"], block_rows)) == bag(
        expected
    )


@pytest.mark.parametrize(
    "step, expression",
    [
        (lambda state, value: (state * 31 + value) % 1_000_003,) * 2,
        (
            lambda state, value: max(0, state + value - 6),
            lambda state, value: greatest(lit(0), state + value - 6),
        ),
        (
            lambda state, value: (
                None if state is None or state > 900 else state + value
            ),
            lambda state, value: when(state <= 900, state + value),
        ),
    ],
    ids=["never forgets", "has a floor", "turns null for good"],
)
@pytest.mark.parametrize("stretch_rows", [90, scan.SEGMENT_ROWS])
def test_scan_carries_state_across_blocks_and_segments(
    spark, many_tasks, step, expression, stretch_rows
):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", "warm", f"k{i % 40}"]), i, rng.randint(0, 9))
        for i in range(1200)
    ]
    states = defaultdict(int)
    last_seq_by_key = {key: seq for key, seq, _ in rows}
    expected = []
    for key, seq, value in rows:
        states[key] = step(states[key], value)
        expected.append((key, seq, value, states[key], last_seq_by_key[key] == seq))

    shuffled = table(spark, "key string, n int, v int", rng.sample(rows, len(rows)))
    scanned = ordered_scan(shuffled, "key", ["n"], ["v"], expression, 0, stretch_rows)
    assert bag(scanned) == bag(expected)
    assert largest_task_share(scanned) < 0.25


@pytest.fixture
def folded_rows(monkeypatch) -> list[int]:
    """Record how many rows each scan pass folds to compute the initial states of its blocks."""
    row_counts = []
    original_fold = scan._BlockScanner.fold_stretches

    def fold_spy(self, blocks):
        row_counts.append(blocks.selectExpr("sum(size(_rows))").first()[0])
        return original_fold(self, blocks)

    monkeypatch.setattr(scan._BlockScanner, "fold_stretches", fold_spy)
    return row_counts


@pytest.mark.parametrize("n_tasks", [8, 64])
def test_scan_cost_is_linear_when_state_depends_on_all_prior_rows(
    spark, set_conf, folded_rows, n_tasks
):
    set_conf({"spark.sql.shuffle.partitions": str(n_tasks)})
    n_rows = 6400
    scanned = ordered_scan(
        spark.range(n_rows).withColumn("key", lit("hot")),
        "key",
        ["id"],
        ["id"],
        add,
        0,
        400,
    )
    assert bag(scanned.select("id", "state")) == bag(
        (n, n * (n + 1) // 2) for n in range(n_rows)
    )
    assert n_rows < n_rows + sum(folded_rows) <= 7 * n_rows


def test_scan_needs_few_passes_when_state_resets(spark, folded_rows):
    df = spark.range(20_000).withColumn("key", lit("hot"))
    scanned = ordered_scan(
        df, "key", ["id"], ["id"], lambda state, n: (state + 1) * sign(n % 7), 0, 256
    )
    assert bag(scanned.select("id", "state")) == bag((n, n % 7) for n in range(20_000))
    assert len(folded_rows) == 3


def test_generate_series_stops_on_cycle(spark):
    series = generate_series(
        table(spark, "v int", [(1,)]),
        "v",
        lambda v: v * 2 % 7,
        lambda v: v > 0,
        max_steps=50,
    )
    assert series.collect() == [(0, 1), (1, 2), (2, 4)]


def test_generate_series_stops_on_condition_and_raises_beyond_max_steps(spark):
    seeds = table(
        spark, "id string, v int", [("a", 3), ("b", 3), ("c", 20), ("d", None)]
    )
    doubled = generate_series(
        seeds, "v", lambda v: v * 2, lambda v: v < 10, max_steps=2
    )
    assert bag(doubled) == bag(
        [(name, step, 3 * 2**step) for name in "ab" for step in range(3)]
        + [("c", 0, 20)]
    )
    with pytest.raises(PySparkException, match="more than 1 steps"):
        generate_series(
            seeds, "v", lambda v: v * 2, lambda v: v < 10, max_steps=1
        ).collect()


def test_missing_days_are_filled_with_zero(spark):
    days = table(
        spark,
        "g int, d date, v bigint",
        [(1, day(0), 5), (1, day(3), None), (2, day(1), 7)],
    )
    expected = [
        (1, day(0), 1, 5),
        (1, day(1), 2, 0),
        (1, day(2), 3, 0),
        (1, day(3), 4, 0),
        (2, day(1), 1, 7),
    ]
    assert bag(fill_missing_days(days, ["g"], "d", "v")) == bag(expected)


def test_overlapping_intervals_match_brute_force(spark):
    rng = random.Random(4)
    starts = [rng.choice([30, rng.randint(0, 90)]) for _ in range(900)]
    intervals = [
        (min(i % 3, 1), f"s{i}", day(s), day(s + rng.choice([0, 1, 20])))
        for i, s in enumerate(starts)
    ]
    pairs = find_overlapping_pairs(
        table(spark, "g int, name string, a date, b date", intervals),
        ["g"],
        "name",
        "a",
        "b",
    )
    candidate_pairs = [(s, t) for s, t in combinations(intervals, 2) if s[0] == t[0]]
    expected = (
        sorted([s[1], t[1]])
        for s, t in candidate_pairs
        if s[2] <= t[3] and t[2] <= s[3]
    )
    assert bag(
        map(sorted, pairs.select("earlier.name", "later.name").collect())
    ) == bag(expected)


def test_join_effective_period_matches_period_containing_row_date(spark):
    periods = [
        (1, day(5), day(5), "a"),
        (1, day(6), day(70), "b"),
        (1, day(71), None, "c"),
    ]
    expected = {
        (1, day(4)): None,
        (1, day(5)): "a",
        (1, day(40)): "b",
        (1, day(70)): "b",
        (1, day(900)): "c",
    }
    expected |= {(2, day(5)): None, (None, day(5)): None, (1, None): None}
    joined = join_effective_period(
        table(spark, "g int, d date", expected),
        table(spark, "g int, valid_from date, valid_to date, v string", periods),
        ["g"],
        "d",
    )
    assert bag(joined.select("g", "d", "v")) == bag(
        (*key, value) for key, value in expected.items()
    )


def test_connected_components_on_path_star_and_random_edges(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(150)] + [(1000, 1000 + i) for i in range(1, 200)]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(90)]
    members = defaultdict(set)
    for node, component in connected_components(
        table(spark, "source bigint, target bigint", edges * 2)
    ).collect():
        members[component].add(node)
    assert set(map(frozenset, members.values())) == components_of(edges)


def test_rejection_reason_uses_first_matching_rule(spark):
    df = table(spark, "v int", [(-5,), (5,), (50,), (None,)])
    reason = first_rejection_reason({"negative": "v < 0", "small": "v < 10"})
    assert values(df.select(reason)) == ["negative", "small", None, None]


def test_merge_and_upsert_replace_whole_rows_including_nulls(spark):
    target = table(spark, "id int, v string", [(1, "a"), (2, "b"), (3, None)])
    changes = table(spark, "id int, v string", [(2, None), (3, None), (4, None)])
    expected = [
        (1, "a", "kept"),
        (2, None, "updated"),
        (3, None, "unchanged"),
        (4, None, "inserted"),
    ]
    assert bag(merge_by_key(target, changes, ["id"])) == bag(expected)
    assert bag(upsert_by_key(target, changes, ["id"])) == bag(
        row[:2] for row in expected
    )


def test_connected_components_size_estimates_do_not_compound_across_iterations(
    spark, capsys
):
    components = connected_components(
        spark.range(200).selectExpr("id AS source", "id + 1 AS target")
    )
    components.explain("cost")
    exponents = re.findall(r"sizeInBytes=[\d.]+(?:E\+(\d+))?", capsys.readouterr().out)
    assert max(int(exponent or 0) for exponent in exponents) < 100
    assert values(components.groupBy("component").count().select("count")) == [201]
