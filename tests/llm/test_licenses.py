"""Tests for license detection. The notices and hard negatives are synthetic."""

import re
from dataclasses import replace

import numpy as np
import pytest

from tallyhouse.llm import licenses, queries
from tallyhouse.llm.license_notices import LICENSE_NAMES, NOTICES
from tallyhouse.llm.linear import softmax
from tests.helpers import bag, final_plan, values
from tests.llm.corpus import EDGE_CASE_ROWS, documents

HELD_OUT_EXAMPLES = {
    "This code is distributed under the MIT license, see the file COPYING.": "mit",
    "The library is licensed under the Apache License 2.0": "apache",
    "Licensed under the GNU General Public License, version 2.": "gpl",
    "Our fork is licensed under the GNU Lesser General Public License.": "lgpl",
    "Photo licensed under CC BY-SA 3.0.": "cc-by-sa",
    "LICENSED UNDER CC BY-NC 3.0": "cc-by-nc",
    "Copyright 2020 Example Press. All rights reserved.": "proprietary",
    "This work is licensed under a Creative Commons Attribution\n  noncommercial 3.0 license.": "cc-by-nc",
    "He lost his fishing license last spring.": "unknown",
    "The general spoke in public about the new version of the plan.": "unknown",
    "Human rights belong to all.": "unknown",
    "Apache helicopters were released from duty.": "unknown",
    "SPDX-License-Identifier: SSPL-1.0": "unknown",
    "SPDX-License-Identifier: GPL-2.0-only": "gpl",
    "This project is licensed under the terms of the Acme commercial license.": "unknown",
    "Licensed under the Elastic License, Version 2.0.": "unknown",
    "This software is not released under the MIT License.": "unknown",
    "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General "
    "Public License as published by\n# the Free Software Foundation, either version 3 of the License": "gpl",
    " * This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU Lesser "
    "General Public\n * License as published by the Free Software Foundation; either\n * version 2.1": "lgpl",
}


@pytest.fixture(scope="module")
def model(odd_docs):
    return licenses.train_license_model(odd_docs)


def test_distinguishes_known_and_unseen_notices_from_hard_negatives(spark, model):
    cases = HELD_OUT_EXAMPLES | {
        notice: family for family, notices in NOTICES.items() for notice in notices
    }
    scanned = licenses.with_licenses(
        documents(spark, [f"Kato mira.\n{text}\nNo kuta." for text in cases]), model
    )
    assert dict(zip(cases, values(scanned.select("license")))) == cases


def test_spark_expression_matches_numpy_scoring(spark, model):
    scanned = licenses.with_licenses(documents(spark, HELD_OUT_EXAMPLES), model)
    for text, notices in scanned.select("text", "notices").collect():
        tokens = [
            word if word in model.vocabulary else licenses.OOV_TOKEN
            for word in licenses.words(text)
        ]
        term_weights = [
            model.weights[term]
            for term in licenses.terms(tokens)
            if term in model.weights
        ]
        probs = softmax(np.sum([model.bias, *term_weights], axis=0))
        expected = (
            [(model.families[probs.argmax()], pytest.approx(probs.max()))]
            if probs.argmax()
            else []
        )
        assert [(notice.family, notice.probability) for notice in notices] == expected
    assert softmax(np.array(model.bias))[0] > 0.9


def test_precision_recall_and_calibration_on_unseen_notices_and_licenses(spark, model):
    grants = [
        "Our toolkit is licensed under the {} license.",
        "Both datasets are released under the {} License 2.1.",
    ]
    grants += [
        "These plugins are distributed under the {} license, version 3, see COPYING.",
        "// License: {} 2.0",
    ]
    negations = [
        "Our toolkit is not licensed under the {} license.",
        "These plugins were never distributed under {}.",
    ]
    family_by_name = {
        name: family for family, names in LICENSE_NAMES.items() for name in names
    }
    family_by_name |= dict.fromkeys(
        ["Eclipse Public", "Business Source", "Artistic", "ISC", "Server Side Public"],
        "unknown",
    )
    cases = {
        template.format(name): family
        for template in grants
        for name, family in family_by_name.items()
    }
    cases |= {
        template.format(name): "unknown"
        for template in negations
        for name in family_by_name
    }
    rows = (
        licenses.with_licenses(documents(spark, cases), model)
        .where("license != 'unknown'")
        .collect()
    )
    correct = [row.license == cases[row.text] for row in rows]
    assert np.mean(correct) >= 0.97 and sum(correct) >= 0.9 * sum(
        family != "unknown" for family in cases.values()
    )
    assert np.mean([row.probability for row in rows]) == pytest.approx(
        np.mean(correct), abs=0.1
    )


def test_selects_first_notice_on_tie(spark, model):
    saturated_model = replace(
        model,
        weights={
            term: [1000 * w for w in weights] for term, weights in model.weights.items()
        },
    )
    notices = [NOTICES["mit"][0], NOTICES["apache"][0]]
    scanned = licenses.with_licenses(
        documents(spark, map("\n".join, [notices, notices[::-1]])), saturated_model
    )
    assert scanned.select("license", "probability").collect() == [
        ("mit", 1),
        ("apache", 1),
    ]


def test_prediction_is_unconfirmed_without_template_match(spark, model):
    docs = documents(
        spark, ["Kato.\n\nLicensed under the GNU General Public License, version 2."]
    )
    [row] = licenses.with_licenses(docs, model, min_similarity=0.99).collect()
    assert [
        (notice.number, notice.family, notice.confirmed) for notice in row.notices
    ] == [(1, "gpl", False)]
    assert (row.license, row.probability) == ("unknown", None)


def test_finds_sample_notices_without_python_udfs(spark, sample_dir, sample):
    scanned = queries.document_licenses(spark, sample_dir)
    expected = [
        (
            doc_id,
            ",".join(
                sorted(
                    family
                    for family, notices in NOTICES.items()
                    if set(notices) & set(text.split("\n"))
                )
            ),
        )
        for doc_id, text in sample("documents", "text").items()
    ]
    assert bag(scanned.select("doc_id", "families")) == bag(expected) and any(
        families for _, families in expected
    )
    assert not re.search("Python|Pandas|Arrow|from_json", final_plan(scanned))


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs, model):
    rows = licenses.with_licenses(odd_docs, model).collect()
    assert [(*row[:4], row.notices, row.license) for row in rows] == [
        (*row, [], "unknown") for row in EDGE_CASE_ROWS
    ]
    trailing_notice_docs = documents(
        spark, [f"{EDGE_CASE_ROWS[6][1]}\nAll rights reserved."]
    )
    assert values(
        licenses.with_licenses(trailing_notice_docs, model).select("license")
    ) == ["proprietary"]
    assert (
        licenses.with_licenses(no_docs, licenses.train_license_model(no_docs)).collect()
        == []
    )
