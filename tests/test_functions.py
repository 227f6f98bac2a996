import json
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, struct

from tallyhouse.functions import geodesy, json_values
from tallyhouse.functions.checksum import (
    letters_checksum,
    register_checksums,
    text_checksum,
)
from tallyhouse.functions.comparison import compare_lists, register_comparisons
from tallyhouse.functions.ids import stable_uuid
from tallyhouse.functions.sql import sql_text
from tallyhouse.functions.text import parse_car_label, parse_person_name
from tests.brute_force import geodesic_lengths
from tests.helpers import table, values


def select_from_texts(spark, texts, *columns):
    return table(spark, "text string", [(text,) for text in texts]).select(*columns)


def round_to_cents(amount: Fraction) -> Decimal:
    cents = int(abs(amount) * 100 + Fraction(1, 2))
    return Decimal(cents if amount >= 0 else -cents).scaleb(-2)


def test_parse_person_name_splits_on_ascii_spaces_only(spark):
    cases = {
        " Ann Lee ": ("Ann", "Lee"),
        "Dr. Ed Poe": ("Dr.", "Ed"),
        "Bo  Kim": ("Bo", ""),
        "\tCy Fox": ("\tCy Fox", ""),
        "": ("", ""),
        None: (None, None),
    }
    assert select_from_texts(
        spark, cases, *parse_person_name("text").values()
    ).collect() == list(cases.values())


def test_parse_car_label_preserves_spaces(spark):
    cases = {
        "Volt Model 3, red": ("Volt", " Model 3", " red"),
        "Volt One,red, matt": ("Volt", " One", "red, matt"),
        "Volt, red": ("Volt,", None, " red"),
        "Volt One": ("Volt", None, "Volt One"),
        " ,": ("", " ", ""),
    }
    assert select_from_texts(
        spark, cases, *parse_car_label("text").values()
    ).collect() == list(cases.values())


def test_sql_text_escapes_quotes_and_backslashes(spark):
    text = "it's a \\ back\\'slash"
    assert spark.sql(f"SELECT {sql_text(text)}").first()[0] == text


def test_stable_uuid_is_deterministic_and_distinguishes_similar_keys(spark):
    keys = table(
        spark,
        "a string, b string",
        [("x", None), (None, "x"), ("x", ""), ("", "x"), (None, None)],
    )
    ids = keys.select(
        stable_uuid("one", "a", "b"), stable_uuid("other", "a", "b")
    ).collect()
    assert len({value for row in ids for value in row}) == 10
    assert set(values(keys.repartition(3).select(stable_uuid("one", "a", "b")))) == {
        row[0] for row in ids
    }


def test_json_parsing_accepts_only_complete_well_formed_documents(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = ['{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1},2', '{"a": 1}]']
    malformed += ['{"a": 1,}', "{'a': 1}", '{"a": NaN}', '{"a', ""]
    malformed += ["{1e1: 2}", '{"a": 01e1}', '{"a": 1.e1}', '{"a": 1e1e1}']
    malformed += ['{"a": ' + "[" * 1100 + "1 2" + "]" * 1100 + "}"]
    non_objects = ["[{}]", '"{}"', "null", "3"]
    objects = [
        "{}",
        ' \n{"a": 1, "a": [2]}\t',
        '{"a": ' + '[{"]": ' * 1100 + "1e1" + "}]" * 1100 + "}",
    ]
    actual = select_from_texts(
        spark,
        malformed + non_objects + objects,
        json_values.parse_document("text").isNotNull(),
        expr(json_values.is_json_object_sql("text")),
    )
    assert (
        actual.collect()
        == [(False, False)] * len(malformed)
        + [(True, False)] * len(non_objects)
        + [(True, True)] * 3
    )


def test_equivalent_json_documents_have_same_canonical_form(spark):
    groups = [
        [
            '{"b": 100, "a": {"П": 0.5}}',
            '{"a":{"\\u041f":5e-1},"b":1.00E2}',
            '{"b": 7, "a": {"П": 0.50}, "b": 100.0}',
        ],
        ['{"a": [12000000, 0.00001, "1E7"]}', '{"a": [1.2e7, 1e-5, "1E7"]}'],
        ['{"a": [12000000, 0.00001, "10000000"]}'],
        ['{"a": "100"}'],
        ['{"a": 100}'],
        ['{"a": 0}', '{"a": -0e999999999999}', '{"a": 0.00000000000000000000000}'],
        ['{"a": 1e50}', '{"a": 0.1E51}', '{"a": 1' + "0" * 50 + "}"],
        ['{"a": 1.' + "0" * 50 + "1e50}"],
        ['{"\\u0000a": "\\u00001e50"}'],
    ]
    canonical_forms = [
        set(
            values(
                select_from_texts(spark, texts, json_values.canonicalize_json("text"))
            )
        )
        for texts in groups
    ]
    assert [len(group) for group in canonical_forms] == [1] * len(groups)
    assert [json.loads(min(group)) for group in canonical_forms] == [
        json.loads(texts[0]) for texts in groups
    ]


def test_json_accessors_distinguish_numbers_from_strings(spark):
    cases = {
        "1.005": (Decimal("1.01"), None),
        "-25e-3": (Decimal("-0.03"), None),
        "1e30": (None, None),
        "1.004" + "9" * 40: (Decimal("1.00"), None),
        "1" + "0" * 1100 + "e-1099": (Decimal(10), None),
        "1e999999999": (None, None),
        "1e-999999999999": (Decimal(0), None),
        "0e99": (Decimal(0), None),
        '"\\u00001e2"': (None, "\x001e2"),
        '"12"': (None, "12"),
        '"\\u0041\\""': (None, 'A"'),
        "true": (None, None),
        "null": (None, None),
    }
    parsed = json_values.parse_document("text")
    actual = select_from_texts(
        spark,
        cases,
        json_values.as_decimal(parsed, 18, 2),
        json_values.as_string(parsed),
    )
    assert actual.collect() == list(cases.values())


@pytest.mark.parametrize(
    "call, expected",
    [
        ("compare_text('a', 'b')", "Less"),
        ("compare_text('￿', '🌶')", "Less"),
        ("compare_integer(2, 1)", "Greater"),
        ("compare_integer(3, NULL)", None),
        ("compare_decimal(1.10, 1.1)", "Equal"),
        ("compare_date(DATE '2024-02-01', DATE '2024-01-01')", "Greater"),
        (
            "compare_timestamp(TIMESTAMP_NTZ '2024-01-01 00:00:00', TIMESTAMP_NTZ '2024-01-01 00:00:00.000001')",
            "Less",
        ),
        ("compare_instant(now(), now() - INTERVAL 1 DAY)", "Greater"),
        ("compare_date_list(array(NULL), array(DATE '2024-01-01', NULL))", "Greater"),
        ("checksum_letters(array('y', NULL, 'c', 'b'))", "d"),
        ("checksum_letters(array())", "z"),
        ("checksum_texts(array('abc', 'ycb'))", "j"),
        ("checksum_texts(array())", "z"),
    ],
)
def test_registered_functions_are_callable_from_sql(spark, call, expected):
    register_comparisons(spark)
    register_checksums(spark)
    assert spark.sql(f"SELECT {call}").first()[0] == expected


def test_compare_lists_orders_nulls_last_and_prefixes_first(spark):
    first, second = date(2024, 1, 1), date(2024, 1, 2)
    ascending = [
        [],
        [first],
        [first, second],
        [first, None],
        [second],
        [None],
        [None, first],
    ]
    cases = {
        (i, j): "Less" if i < j else "Greater" if i > j else "Equal"
        for i in range(7)
        for j in range(7)
    }
    rows = [(ascending[i], ascending[j]) for i, j in cases]
    pairs = table(spark, "a array<date>, b array<date>", [*rows, ([], None)])
    assert values(pairs.select(compare_lists("a", "b"))) == [*cases.values(), None]


def test_text_checksum_is_the_same_in_dataframes_and_sql(spark):
    register_checksums(spark)
    emoji_checksum = chr(97 + (ord("🌶") - 97) % 26)
    cases = {"abc": "f", "ycb": "d", "z": "z", "za": "a", "A": "[", "": "N", None: "z"}
    cases |= {"🌶": emoji_checksum, "z" * 10**5 + "b": "b"}
    actual = select_from_texts(
        spark, cases, text_checksum("text"), expr("checksum_text(text)")
    )
    assert actual.collect() == [(checksum, checksum) for checksum in cases.values()]


def test_letters_checksum_aggregates_first_characters(spark):
    df = table(
        spark,
        "g int, word string",
        [(1, "apple"), (1, "bean"), (1, None), (2, None), (3, "")],
    )
    assert dict(df.groupBy("g").agg(letters_checksum(col("word"))).collect()) == {
        1: "c",
        2: "z",
        3: "N",
    }


def test_distances_match_published_geodesics(spark):
    # (lon1, lat1, lon2, lat2) -> distance in metres. The last four are nearly or exactly antipodal.
    cases = {
        (10.0, 20.0, 10.0, 20.0): 0.0,
        (-180.0, 5.0, 180.0, 5.0): 0.0,
        (0.0, 90.0, 120.0, 90.0): 0.0,
        (0.0, 0.0, 0.01, 0.0): 1113.1949,
        (0.0, 0.0, 0.0, 90.0): 10_001_965.7293,
        (0.0, 40.0, 137.84490004377, 41.79331020506): 10_000_000.0,
        (0.0, 0.0, 179.5, 0.5): 19_936_288.579,
        (0.0, 0.0, 179.7, 0.5): 19_944_127.421,
        (0.0, -30.0, 179.8, 29.9): 19_989_832.8276,
        (0.0, 0.0, 180.0, 0.0): 20_003_931.4586,
    }
    endpoints = table(
        spark, "a double, b double, c double, d double", [*cases, (None, 0.0, 0.0, 0.0)]
    )
    *actual, null_input_distance = values(
        endpoints.select(geodesy.distance("a", "b", "c", "d"))
    )
    assert actual == pytest.approx(list(cases.values()), abs=1e-3, rel=0)
    assert null_input_distance is None


def test_distances_and_chords_agree_with_numerical_integration(spark):
    rng = np.random.default_rng(2)
    lon = rng.uniform(-180, 180, 20_000)
    lat = rng.uniform(-90, 90, 20_000)
    offset_scale = 10 ** rng.uniform(-5, 2.5, 20_000)
    other_lon = (lon + offset_scale * rng.normal(size=20_000) + 180) % 360 - 180
    other_lat = np.clip(lat + offset_scale * rng.normal(size=20_000), -90, 90)
    other_lon[:2000], other_lat[:2000] = other_lon[:2000] % 360 - 180, -other_lat[:2000]
    endpoints = table(
        spark,
        "a double, b double, c double, d double",
        zip(lon, lat, other_lon, other_lat),
    )
    for name, coord_cols in {"first": ("a", "b"), "second": ("c", "d")}.items():
        endpoints = endpoints.withColumn(
            name, struct(*(v.alias(k) for k, v in geodesy.to_ecef(*coord_cols).items()))
        )
    chord = geodesy.chord_distance("first", "second")
    chords, actual = np.array(
        endpoints.select(chord, geodesy.distance("a", "b", "c", "d")).collect()
    ).T
    expected = geodesic_lengths(lon, lat, other_lon, other_lat)

    assert np.abs(actual - expected).max() < 1e-4
    assert np.abs(actual - expected)[chords <= geodesy.SHORT_RANGE_METRES].max() < 1e-7
    chords_by_distance = chords[np.argsort(expected)]
    assert (
        np.maximum.accumulate(chords_by_distance)
        <= geodesy.max_candidate_chord(chords_by_distance)
    ).all()
