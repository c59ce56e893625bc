"""Tests for the licence scanner on wording not seen in training. All notices and rights holders are fictional."""

import random
import re

import pytest

from seriescast.llm import queries
from seriescast.llm.licence_templates import TEMPLATES
from seriescast.llm.licences import BLANK_LINE, UNKNOWN, LicenceModel
from seriescast.sources.readers import load
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)

LICENCE_TEXT_VARIANTS = {
    "Our tools are RELEASED under the MIT license (see LICENSE.txt).": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file otherwise.': "Apache",
    "The plugin is licensed under the GNU General Public License v2.": "GPL",
    "The library is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "Redistribution and use in source and binary forms, with or without modification, are permitted.": "BSD",
    "Photo by A. Nobody, licensed under CC BY-SA 3.0": "CC-BY-SA",
    "Photo by A. Nobody, licensed under CC BY 2.0": "CC-BY",
    "Map data licensed under CC BY-NC-SA 2.5.": "CC-BY-NC",
    "© 2031 Nowhere Ltd. All Rights Reserved.": "All-Rights-Reserved",
    "Er kam mit dem Zug, und sie mit der Bahn.": UNKNOWN,
    "You need a license to fish here, and the rights of the public are limited.": UNKNOWN,
    "The prisoner was released under the terms of an agreement.": UNKNOWN,
    "We moved from Apache to another web server in version 2.": UNKNOWN,
    "The restaurant is licensed under the alcohol act.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        " ".join(random_words(rng, 30) + ["mit", "the", "form"]) for _ in range(200)
    ] + ["All rights reserved."] * 100
    return LicenceModel.train(
        with_conflicting_columns(
            make_documents_df(spark, enumerate(texts + EDGE_CASE_TEXTS))
        )
    )


def test_classifies_each_template_as_its_licence_family(spark, model):
    expected = [(text, family) for family, texts in TEMPLATES.items() for text in texts]
    actual = collect_by_id(
        model.scan(
            make_documents_df(
                spark, [(doc_id, text) for doc_id, (text, _) in enumerate(expected)]
            )
        )
    )
    assert [
        (text, actual[doc_id]["licence"]) for doc_id, (text, _) in enumerate(expected)
    ] == expected


@pytest.mark.parametrize("between", ["\n", " "])
def test_classifies_reworded_notices_embedded_in_text(spark, model, between):
    rng = random.Random(1)
    texts = [
        between.join(
            [" ".join(random_words(rng, 80)), notice, " ".join(random_words(rng, 80))]
        )
        for notice in LICENCE_TEXT_VARIANTS
    ]
    actual = collect_by_id(model.scan(make_documents_df(spark, enumerate(texts))))
    assert {
        notice: actual[doc_id]["licence"]
        for doc_id, notice in enumerate(LICENCE_TEXT_VARIANTS)
    } == LICENCE_TEXT_VARIANTS


def test_ignores_predictions_not_confirmed_by_a_template(spark, model):
    words = TEMPLATES["MIT"][-1].split()
    docs_df = make_documents_df(
        spark,
        [
            (
                1,
                " and so ".join(
                    " ".join(words[i : i + 2]) for i in range(0, len(words), 2)
                ),
            )
        ],
    )
    (paragraph,) = model.classify(docs_df).collect()
    assert (
        paragraph.family,
        paragraph.confirmed,
        model.scan(docs_df).first().licence,
    ) == ("MIT", False, UNKNOWN)


def test_handles_edge_case_long_and_duplicate_rows(spark, model):
    long_text = "\n".join(
        [
            *random_words(random.Random(2), 50_000),
            "All rights reserved.",
            "Released under the MIT License.",
        ]
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (20, None),
        (None, "All rights reserved."),
    ]
    actual = collect_by_id(
        model.scan(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    multi_licence_row = actual.pop(20)
    assert (multi_licence_row["licence"], multi_licence_row["families"]) == (
        "All-Rights-Reserved",
        ["All-Rights-Reserved", "MIT"],
    )
    assert [notice["paragraph"] for notice in multi_licence_row["notices"]] == [
        50_000,
        50_001,
    ]
    assert [list(row.values())[1:] for row in actual.values()] == [
        [UNKNOWN, [], []]
    ] * len(EDGE_CASE_TEXTS)


def test_supports_custom_templates_wrapped_lines_and_empty_corpus(spark):
    empty_df = make_documents_df(spark, [])
    model = LicenceModel.train(
        empty_df,
        {"Picnic": ["Shared under the Open Picnic Licence."]},
        separator=BLANK_LINE,
    )
    assert model.scan(empty_df).count() == 0
    wrapped_df = make_documents_df(
        spark, [(1, "Hello.\n\nShared under\nthe Open\nPicnic Licence")]
    )
    assert model.scan(wrapped_df).first().licence == "Picnic"


def test_licence_families_query_on_sample_data_uses_no_python_udfs(spark, given_dir):
    key_phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache": "apache license",
        "CC-BY-NC": "cc by nc",
        "GPL": "gnu general public license",
        "MIT": "mit license",
    }
    result_df = queries.licence_families(spark, given_dir)
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    expected = {
        row.doc_id: [
            family
            for family, phrase in key_phrases.items()
            if phrase in re.sub(r"\W+", " ", row.text.lower())
        ]
        for row in load(spark, given_dir, "documents").collect()
    }
    assert (
        any(expected.values())
        and {
            doc_id: row["families"] for doc_id, row in collect_by_id(result_df).items()
        }
        == expected
    )
