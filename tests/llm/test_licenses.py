"""Tests for license detection. The sentences are synthetic and are not in the classifier's training data."""

import pytest

from gaugeline.llm import licenses, queries
from tests.llm.corpora import documents, make_unique_text, load_sample_rows
from tests.support import get_data_dir, make_df, records, values

HELD_OUT_EXAMPLES = {
    "Our code is offered to everybody under the MIT licence.": "mit",
    "The toolkit is provided under the terms of the Apache License, Version 2.0, see NOTICE.": "apache",
    "Everything in this folder is covered by the BSD 3-Clause License.": "bsd",
    "The game is published under the GNU General Public License, version 3 or later.": "gpl",
    "The bindings are made available under the GNU Lesser General Public License.": "lgpl",
    "The server is licensed under the GNU Affero General Public License v3.": "agpl",
    "These files fall under the Mozilla Public License 2.0.": "mpl",
    "Photo by a reader, licensed under CC BY 4.0.": "cc-by",
    "Wiki content is shared under CC BY-SA 4.0 unless noted.": "cc-by-sa",
    "The slides are licensed under CC BY-NC 3.0.": "cc-by-nc",
    "The essay may be passed on under CC BY-ND 4.0.": "cc-by-nd",
    "The data set is released under CC0.": "public-domain",
    "Copyright 2020 Example Ltd. All rights reserved.": "proprietary",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
    'documentation files (the "Software"), to deal\nin the Software without restriction, including all rights.': "mit",
    "My driving license expired while I was at MIT.": "unknown",
    "The Apache helicopter was shown to the general public.": "unknown",
    "Ich fahre mit dem Zug.": "unknown",
    "All tables are reserved, and guests have no rights to them.": "unknown",
    "This font is licensed under the Example Type Foundry Agreement.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train_classifier(spark)


def test_classifies_held_out_and_unseen_examples(spark, model):
    assert model.held_out_accuracy > 0.95
    predictions = values(
        licenses.scan_licenses(documents(spark, HELD_OUT_EXAMPLES), model),
        "license",
        "doc_id",
    )
    assert dict(zip(HELD_OUT_EXAMPLES, predictions)) == HELD_OUT_EXAMPLES


def test_classifies_each_paragraph_independently(spark, model):
    text = f"{make_unique_text(50, 1)}.\nReleased under the MIT License.\n\n{make_unique_text(30_000, 2)}\n\nImages: all rights reserved."
    (row,) = records(licenses.scan_licenses(documents(spark, [text]), model))
    assert {
        finding["paragraph"]: finding["family"] for finding in row["license_findings"]
    } == {1: "mit", 3: "proprietary"}
    assert row["license_families"] == ["mit", "proprietary"]


def test_prediction_without_matching_template_is_unconfirmed(spark, model):
    (row,) = records(
        licenses.scan_licenses(
            documents(spark, ["Distributed under Mozilla Public terms."]), model
        )
    )
    assert [
        (finding["family"], finding["confirmed"]) for finding in row["license_findings"]
    ] == [("mpl", False)]
    assert row["license"] == "unknown"


def make_training_examples(spark, origins):
    """Build 30 training paragraphs per license family, using the origin that ``origins`` maps it to."""
    phrases = {
        "mit": "released under the MIT License",
        "zlib": "see the zlib notice",
        "unknown": "we went home",
    }
    rows = (
        {
            "text": f"{make_unique_text(3, seed)} {phrases[family]}",
            "family": family,
            "origin": origin,
        }
        for family, origin in origins.items()
        for seed in range(30)
    )
    return make_df(spark, "text string, family string, origin string", rows)


def test_trains_on_custom_examples_with_null_origins_and_single_origin_family(spark):
    held_out_origin = (
        spark.range(99)
        .selectExpr("string(id) origin")
        .where("pmod(xxhash64(origin), 5) = 0")
        .first()
        .origin
    )
    custom_model = licenses.train_classifier(
        spark,
        make_training_examples(
            spark, {"mit": None, "unknown": None, "zlib": held_out_origin}
        ),
    )
    (row,) = records(
        licenses.scan_licenses(
            documents(spark, ["Please see the zlib notice"]), custom_model
        )
    )
    assert custom_model.held_out_accuracy == 1 and [
        finding["family"] for finding in row["license_findings"]
    ] == ["zlib"]


@pytest.mark.parametrize("origins", [{}, {"mit": "one", "unknown": "other"}])
def test_rejects_examples_insufficient_for_calibration(spark, origins):
    with pytest.raises(ValueError, match="examples"):
        licenses.train_classifier(spark, make_training_examples(spark, origins))


def test_detects_licenses_named_in_sample_documents(spark):
    family_by_phrase = {
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
        "GNU General": "gpl",
        "MIT License": "mit",
    }
    family_by_phrase["All rights reserved"] = "proprietary"
    expected = [
        ",".join(
            family
            for phrase, family in family_by_phrase.items()
            if phrase in row["text"]
        )
        for row in load_sample_rows()
    ]
    assert (
        any(expected)
        and values(
            queries.license_scan(spark, get_data_dir("sf0.001")), "families", "doc_id"
        )
        == expected
    )
