"""Constraints that the raw feeds must satisfy to load into the curated tables.

The audits report violations of these specs. To reject a write instead, pass the same spec to
``Release.admit``, which raises ``ConstraintError`` on a violation and writes nothing.
"""

from tallyhouse.plans.cafes import tables as cafes
from tallyhouse.plans.cars import tables as cars
from tallyhouse.sources import inputs
from tallyhouse.sources.spec import Field

MENUS = inputs.CAFE_MENUS.stricter(primary_key=["cafe_name"])
VENUE_REPORTS = inputs.CAFE_SALES_RAW.stricter(
    Field("cafe_name", "string", parent=MENUS),
    Field("cafe_type", "string", required=True, allowed=cafes.CAFE_TYPES),
    Field("manager", "string", required=True, max_length=cafes.MAX_MANAGER_LENGTH),
    Field("manager_phone", "string", required=True, max_length=cafes.MAX_PHONE_LENGTH),
    Field("longitude", "double", required=True),
    Field("latitude", "double", required=True),
    primary_key=["cafe_name", "report_date"],
    checks={"avg_check": "avg_check >= 0"},
)
CAR_SALES = inputs.CAR_SALES_RAW.stricter(
    Field("auto", "string", required=True),
    Field("price", cars.PRICE_TYPE, required=True),
    Field("sale_date", "date", required=True),
    Field("person", "string", required=True),
    Field("phone", "string", required=True, max_length=cars.PHONE_LENGTH),
    Field("brand_origin", "string", max_length=cars.MAX_ORIGIN_LENGTH),
)
CLOSING_CALLS = inputs.PAYROLL_CALLS.stricter(Field("argument", "string", is_uuid=True))

_EMPLOYEE = Field("employee_id", "string", parent=inputs.EMPLOYEES)
_PROJECT = Field("project_id", "string", parent=inputs.PROJECTS)
WORK_LOGS = inputs.WORK_LOGS.stricter(_EMPLOYEE, _PROJECT)
WORK_ENTRIES = inputs.WORK_ENTRIES.stricter(_EMPLOYEE, _PROJECT)
EMPLOYEE_CHANGES = inputs.EMPLOYEE_CHANGES.stricter(_EMPLOYEE)
