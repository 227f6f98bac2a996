"""Input table specs and readers.

An input folder holds each table as ``<name>.parquet``, either a file or a folder of files. A *feed* has at-least-once
delivery: its first column is a sequence number in arrival order, and rows with the same number are exact duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import configure_session
from tallyhouse.sources.spec import TableSpec, plain_fields

CAR_SALES_RAW = TableSpec(
    "car_sales_raw",
    plain_fields(
        id="bigint",
        auto="string",
        gasoline_consumption="decimal(3,1)",
        price="decimal(12,5)",
        sale_date="date",
        person="string",
        phone="string",
        discount="int",
        brand_origin="string",
    ),
    primary_key=["id"],
)
CAR_FEED_LINES = TableSpec(
    "car_feed_lines",
    plain_fields(
        line_id="bigint", file_name="string", line_no="int", line_text="string"
    ),
)

CAFE_SALES_RAW = TableSpec(
    "cafe_sales_raw",
    plain_fields(
        report_id="bigint",
        received_at="timestamp_ntz",
        report_date="date",
        cafe_name="string",
        cafe_type="string",
        avg_check="decimal(18,2)",
        manager="string",
        manager_phone="string",
        longitude="double",
        latitude="double",
    ),
)
CAFE_MENUS = TableSpec("cafe_menus", plain_fields(cafe_name="string", menu="string"))
DISTRICTS = TableSpec(
    "districts",
    plain_fields(
        district_id="bigint",
        district_name="string",
        district_geom="array<array<struct<lon:double,lat:double>>>",
    ),
    primary_key=["district_id"],
)

EMPLOYEES = TableSpec(
    "employees",
    plain_fields(id="string", name="string", rate="int"),
    primary_key=["id"],
)
PROJECTS = TableSpec(
    "projects",
    plain_fields(id="string", estimated_time="int", is_active="boolean"),
    primary_key=["id"],
)
WORK_LOGS = TableSpec(
    "work_logs",
    plain_fields(
        id="string",
        employee_id="string",
        project_id="string",
        work_date="date",
        work_hours="int",
        required_review="boolean",
        is_paid="boolean",
    ),
    primary_key=["id"],
)
WORK_ENTRIES = TableSpec(
    "work_entries",
    plain_fields(
        entry_id="bigint",
        submitted_at="timestamp_ntz",
        employee_id="string",
        project_id="string",
        work_date="date",
        work_hours="int",
    ),
)
PAYROLL_CALLS = TableSpec(
    "payroll_calls",
    plain_fields(
        call_id="bigint", called_at="timestamp_ntz", kind="string", argument="string"
    ),
)
EMPLOYEE_CHANGES = TableSpec(
    "employee_changes",
    plain_fields(
        change_id="bigint",
        changed_at="timestamp_ntz",
        employee_id="string",
        name="string",
        rate="int",
    ),
)

DIVIDENDS = TableSpec(
    "dividends", plain_fields(client_id="bigint", dividend_time="timestamp_ntz")
)
EVENTS = TableSpec(
    "events",
    plain_fields(
        event_id="bigint", ts="timestamp_ntz", user_id="bigint", event_type="string"
    ),
)
DOCUMENTS = TableSpec("documents", plain_fields(doc_id="bigint", text="string"))
CONVERSATIONS = TableSpec(
    "conversations", plain_fields(conv_id="bigint", text="string")
)


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def input_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(spec.ddl)
        .parquet(input_path(data_dir, spec))
    )


def read_checked_input(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Read an input table, raising ``SchemaError`` on a missing column or type mismatch instead of reading nulls."""
    df = configure_session(spark).read.parquet(input_path(data_dir, spec))
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column.name} should be {column.dataType.simpleString()} but is {actual_types.get(column.name, 'missing')}"
        for column in StructType.fromDDL(spec.ddl)
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{spec.name}: {'; '.join(mismatches)}")
    return df.select(spec.columns)


def stream_input(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = configure_session(spark).readStream.schema(spec.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only through a glob; the same glob also matches a folder.
    return reader.parquet(f"{data_dir}/{{{spec.name}.parquet}}")
