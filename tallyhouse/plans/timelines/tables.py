"""Table specs for the stored timeline tables."""

from tallyhouse.sources.spec import TableSpec, plain_fields

TRIAL_DIVIDENDS = TableSpec(
    "trial_dividends",
    plain_fields(id="bigint", client_id="bigint", dividend_time="timestamp_ntz"),
    primary_key=["id"],
)
DAILY_POSTS = TableSpec(
    "daily_posts", plain_fields(dt="date", cnt="bigint", running_cnt="bigint")
)
