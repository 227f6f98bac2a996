from datetime import datetime, timedelta

import pytest

from tallyhouse.plans.timelines import queries, reports
from tallyhouse.sources.inputs import DIVIDENDS
from tests.helpers import bag, table

EPOCH = datetime(1970, 1, 1)


def january(day: int) -> datetime:
    return datetime(2024, 1, day)


def test_next_or_last_dividend_handles_null_and_pre_epoch_timestamps(spark):
    cases = [
        ([january(5), january(12), january(20)], [january(12)]),
        ([january(3), january(5), None], [january(5)]),
        ([january(10), january(11)], [january(10)]),
        ([None], [EPOCH]),
        ([datetime(1960, 1, 1), None], [EPOCH]),
        ([datetime(1960, 1, 1)], [datetime(1960, 1, 1)]),
        ([EPOCH, EPOCH, None], [EPOCH, EPOCH]),
    ]
    input_df = table(
        spark,
        DIVIDENDS,
        [(client, time) for client, (times, _) in enumerate(cases) for time in times],
    )
    expected = [
        (client, time)
        for client, (_, expected_times) in enumerate(cases)
        for time in expected_times
    ]
    assert bag(reports.get_next_or_last_dividend(input_df, january(10))) == bag(
        expected
    )


def test_random_timeline_has_expected_ids_and_distribution(spark, data_dir, duck):
    [(n_rows,)] = duck.sql("SELECT count(*) FROM dividends").fetchall()
    rows = queries.random_timeline(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (row_id, row_id % 10) for row_id in range(11, n_rows + 11)
    ]
    days = [
        (row.dividend_time - queries.NOW) / timedelta(days=1)
        for row in rows
        if row.dividend_time
    ]
    ratios = [
        1 - len(days) / n_rows,
        sum(d > 0 for d in days) / len(days),
        sum(abs(d) <= 50 for d in days) / len(days),
    ]
    assert ratios == pytest.approx([0.1, 0.5, 0.75], abs=3 / n_rows**0.5)
    assert max(map(abs, days)) <= 100
    assert bag(spark.table("trial_timelines.trial_dividends")) == bag(rows)


def test_random_dividends_depend_on_seed_but_not_parallelism_or_time_zone(
    spark, set_conf
):
    baseline = bag(reports.generate_random_dividends(spark, 500, queries.NOW, seed=1))
    set_conf(
        {
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    assert (
        bag(reports.generate_random_dividends(spark, 500, queries.NOW, seed=1))
        == baseline
    )
    assert (
        bag(reports.generate_random_dividends(spark, 500, queries.NOW, seed=2))
        != baseline
    )
