"""Tests for the car jobs using hand-computed cases. All people and phone numbers are fictional."""

import math
from datetime import date
from statistics import median

import pytest

from tallyhouse.plans.cars import pricing, tables
from tallyhouse.sources.inputs import CAR_SALES_RAW, read_input
from tallyhouse.streaming.jobs import car_files
from tests.helpers import write_input_file, table, values

DELIVERY = """id,auto,gasoline_consumption,price,sale_date,person,phone,discount,brand_origin
1,"Acme Roadster, red",7.5,9000,2022-01-10,Ann Lee,+1-555,10,USA
2,"Acme Roadster, blue",7.5,12000.005,2022-01-20,Bo Kim,+44-1,0,USA
3,"Volt Model 3, red",null,30000,2021-05-01,Cy Fox,+1-777,0,Japan
4,"Volt Model 3, red",1.0,31000,2022-05-01,Cy Fox,+1-777,0,Japan
5,"Zed One, grey",9.0,5000,2022-02-02,Di Ray,+7-1,5,null
6,"Acme Roadster, red",7.5,8000,2022-03-03,Dr. Ed Poe,+1-888,20,USA
7,"Acme Roadster, a colour with no end to its name",7.5,8000,2022-03-03,Flo Lee,+1-555,0,USA
"""


def make_sale_line(sale_id, person) -> str:
    return f"{sale_id},null,null,null,null,{person},null,null,null"


def test_predictions_are_not_capped_but_stay_finite(spark):
    model = table(spark, tables.PRICE_MODEL, [(pricing.GLOBAL_GROUPING, "", 20.0, 1.0)])
    sales = table(
        spark, CAR_SALES_RAW, [{"sale_date": date(year, 1, 1)} for year in (2020, 9999)]
    )
    baseline_price, future_price = values(
        pricing.predict(sales, model).orderBy("sale_date").select("predicted_price")
    )
    assert baseline_price == pytest.approx(math.exp(20)) and math.isfinite(future_price)
