"""License detection tests. The notices are synthetic and worded differently from the templates."""

import re

import pytest

from orderlens.llm import licenses, queries
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import data_folder

HELD_OUT_NOTICES = [
    (
        "mit",
        "Widgetry is open source software made available under the MIT licence, see COPYING.",
    ),
    ("mit", "// SPDX-License-Identifier: MIT"),
    (
        "mit",
        " * Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software and\n"
        " * associated documentation files, to deal in the Software without restriction, including the rights to use",
    ),
    (
        "apache",
        "# Copyright 2031 Example Corp\n# Licensed under the Apache License,\n# Version 2.0",
    ),
    (
        "apache",
        "All code in this repository is released under the Apache License 2.0 unless noted.",
    ),
    ("bsd", "The toolkit is licensed under the BSD 3-Clause License."),
    ("isc", "Our parser was released under the ISC license last year."),
    (
        "gpl",
        "Frobnicator is distributed under the terms of the GNU General Public License, version 2 or later.",
    ),
    (
        "lgpl",
        "The library itself is licensed under the GNU Lesser General Public License, version 2.1.",
    ),
    ("agpl", "The server is released under the GNU Affero General Public License v3."),
    ("mpl", "These files are licensed under the Mozilla Public License 2.0."),
    ("cc-by", "Photo by A. Nonymous, licensed under CC BY 4.0"),
    (
        "cc-by-sa",
        "Content on this wiki is licensed under CC BY-SA 4.0 unless otherwise noted.",
    ),
    (
        "cc-by-nd",
        "This poem is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    ("cc-by-nc", "THE DATASET IS RELEASED UNDER THE CC BY-NC-SA 4.0 LICENSE."),
    ("public-domain", "This work is in the public domain in its country of origin."),
    ("proprietary", "© 2031 Example Press Ltd. All Rights Reserved."),
    ("proprietary", "© Beispiel GmbH – Alle Rechte vorbehalten"),
    ("unknown", "He lost his fishing license after the general election."),
    ("unknown", "Researchers at MIT released a study of Apache helicopters."),
    ("unknown", "The plugin is licensed under the Zlib License."),
    ("unknown", "We reserved all the tables on the right for the public."),
    ("unknown", "Version 2.0 of the software is free of charge."),
]

CORPUS_NOTICES = {
    "GNU General": "gpl",
    "MIT License": "mit",
    "Apache": "apache",
    "BY-NC": "cc-by-nc",
    "All rights": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train(
        documents(spark, make_edge_case_rows()), background_paragraphs=300
    )


def test_detects_held_out_notices_among_other_paragraphs(spark, model):
    rows = [
        (n, f"{generate_text(n, 80)}\n\n{notice}\n\n{generate_text(n + 1, 80)}")
        for n, (_, notice) in enumerate(HELD_OUT_NOTICES)
    ]
    result = licenses.scan(documents(spark, rows), model).orderBy("doc_id").collect()
    assert [
        (row.license, notice)
        for row, (_, notice) in zip(result, HELD_OUT_NOTICES, strict=True)
    ] == HELD_OUT_NOTICES


def test_unknown_probability_is_high_for_ordinary_text_and_low_for_notices(
    spark, model
):
    docs_df = documents(
        spark, [(1, generate_text(5, 2000)), (2, HELD_OUT_NOTICES[5][1])]
    )
    paragraphs = licenses.classify_paragraphs(docs_df, model).collect()
    assert all(
        row.unknown_probability > 0.98 and row.likeness is None
        for row in paragraphs
        if row.doc_id == 1
    )
    assert [
        (row.unknown_probability < 0.02, row.likeness)
        for row in paragraphs
        if row.doc_id == 2
    ] == [(True, 1.0)]


def test_prediction_without_template_match_is_not_reported(spark, model):
    row = licenses.scan(
        documents(spark, [(1, "Affero, AGPL 3.0 or GNU Affero: which name is right?")]),
        model,
    ).first()
    assert (row.license, row.families, row.unconfirmed) == ("unknown", [], 1)


def test_handles_edge_case_rows_multiple_licenses_and_empty_input(spark, model):
    mit_notice = "Released under the MIT License."
    multi_license_text = f"{generate_text(8, 100_000)}.\n{mit_notice}\nAll rights reserved.\n{mit_notice}"
    rows = [
        *make_edge_case_rows(),
        (50, multi_license_text),
        (50, multi_license_text),
        (51, "All rights reserved.\nAll rights reserved."),
    ]
    result = {
        row.doc_id: row
        for row in licenses.scan(documents(spark, rows), model).collect()
    }
    assert result.keys() == dict(rows).keys()
    assert result.pop(50).families == ["mit", "proprietary"]
    assert result.pop(51).paragraph_no == 0
    assert all(
        row[1:] == ("unknown", None, None, None, [], 0) for row in result.values()
    )
    assert licenses.scan(documents(spark, []), model).collect() == []


def test_trains_on_custom_templates_with_empty_corpus(spark):
    model = licenses.train(
        documents(spark, []),
        {"house": ["For members of the guild only.", "Guild members only."]},
    )
    docs_df = documents(spark, [(1, "Note: for members of the guild only!")])
    assert licenses.scan(docs_df, model).first().license == "house"


def test_report_detects_all_corpus_notices_without_python_udfs(spark):
    folder = data_folder("sf0.01")
    expected = {
        doc.doc_id: ",".join(
            sorted(
                family
                for keyword, family in CORPUS_NOTICES.items()
                if keyword in doc.text
            )
        )
        for doc in queries.read_table(spark, folder).collect()
    }
    report_df = queries.document_licenses(spark, folder)
    assert {row.doc_id: row.families for row in report_df.collect()} == expected
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )
