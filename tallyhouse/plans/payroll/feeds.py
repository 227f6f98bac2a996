"""The three payroll change feeds. Each has a sequence number as its first column and the event time as its second."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.ordering import with_previous_row
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.inputs import (
    EMPLOYEE_CHANGES,
    PAYROLL_CALLS,
    WORK_ENTRIES,
    read_input,
)


class Feeds(NamedTuple):
    changes: DataFrame
    calls: DataFrame
    entries: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, input_folder: str) -> Feeds:
        return cls(
            *(
                read_input(spark, input_folder, spec)
                for spec in (EMPLOYEE_CHANGES, PAYROLL_CALLS, WORK_ENTRIES)
            )
        )

    def until(self, end_date: date) -> Feeds:
        """Filter each feed to messages with an event time on or before ``end_date``."""
        cutoff = f"TIMESTAMP_NTZ '{end_date + timedelta(days=1)}'"
        return Feeds(*(feed.filter(f"{feed.columns[1]} < {cutoff}") for feed in self))

    def split_late(self) -> tuple[Feeds, Feeds]:
        """Split the feeds into deduplicated on-time and late messages.

        A message is late if the previous message in sequence has a later event time.
        """
        flagged = run_concurrently(
            self.calls.sparkSession, *(partial(_with_late_flag, feed) for feed in self)
        )
        on_time, late = (
            [feed.filter(condition).drop("is_late") for feed in flagged]
            for condition in ("NOT is_late", "is_late")
        )
        return Feeds(*on_time), Feeds(*late)


def _with_late_flag(feed: DataFrame) -> DataFrame:
    sequence_col, time_col, *_ = feed.columns
    with_previous = with_previous_row(feed, [], [sequence_col])
    return materialize(
        with_previous.selectExpr(
            *feed.columns, f"(previous.{time_col} > {time_col}) IS TRUE AS is_late"
        )
    )
