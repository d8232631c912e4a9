"""Contract tests for document operators: nulls, empty and long texts, duplicates, column name conflicts, empty input."""

from collections import Counter
from functools import cache

import pytest
from pyspark.sql.functions import lit

from gaugeline.llm import licenses, mixing
from gaugeline.llm.decontamination import find_contamination
from gaugeline.llm.line_dedup import remove_boilerplate
from gaugeline.llm.personal_data import find_personal_data
from gaugeline.llm.quality import judge_documents
from gaugeline.llm.simhash import group_near_duplicates
from gaugeline.llm.substring_dedup import remove_repeats
from tests.llm.corpora import documents, make_unique_text
from tests.support import make_df, records

license_model = cache(licenses.train_classifier)


def with_benchmark(docs):
    return find_contamination(
        docs,
        make_df(
            docs.sparkSession,
            "item_id bigint, text string",
            [{"text": make_unique_text(20, 1)}],
        ),
    )


NATIVE_OPERATORS = {
    "lines": lambda docs: remove_boilerplate(docs, min_sites=2),
    "licenses": lambda docs: licenses.scan_licenses(
        docs, license_model(docs.sparkSession)
    ),
    "quality": judge_documents,
    "contamination": with_benchmark,
    "personal data": find_personal_data,
}
OPERATORS = {
    **NATIVE_OPERATORS,
    "mixing": lambda docs: mixing.plan_mix(docs, mixing.cyclic_weights([1, 2])),
    "near duplicates": group_near_duplicates,
    "repeats": remove_repeats,
}
# The email address is synthetic.
DUPLICATED_DOC = {
    "doc_id": 7,
    "text": f"{make_unique_text(40, 1)} ann@example.org\nAll rights reserved.",
}
EDGE_CASE_ROWS = [
    *(None, "", " \n\t", make_unique_text(60_000, "long")),
    {"doc_id": None, "text": make_unique_text(30, 2), "source": None},
    {"doc_id": None, "text": None, "source": None},
    *(DUPLICATED_DOC, DUPLICATED_DOC, {"doc_id": 7, "text": make_unique_text(30, 3)}),
]
INTERNAL_COLUMN_NAMES = (
    "document",
    "digest",
    "words",
    "start",
    "end",
    "count",
    "data",
    "host",
    "site",
    "rank",
    "a.b",
    "_key",
)


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_edge_case_rows_and_column_name_conflicts(spark, name):
    empty_df = OPERATORS[name](documents(spark, []))
    assert empty_df.count() == 0 and empty_df.columns[:3] == [
        "doc_id",
        "text",
        "source",
    ]

    added_cols = empty_df.columns[3:]
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        {column: lit("mine") for column in (*INTERNAL_COLUMN_NAMES, *added_cols)}
    )
    result_df = OPERATORS[name](docs)
    assert sorted(result_df.columns) == sorted(docs.columns)
    assert result_df.select(*added_cols).dtypes == empty_df.select(*added_cols).dtypes
    rows = records(result_df)
    input_rows = docs.select("doc_id", "text").collect()
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        map(tuple, input_rows)
    )
    assert {row[column] for row in rows for column in INTERNAL_COLUMN_NAMES} == {"mine"}

    def get_added_values(doc_id, text):
        return [
            [row[column] for column in added_cols]
            for row in rows
            if (row["doc_id"], row["text"]) == (doc_id, text)
        ]

    first, second = get_added_values(**DUPLICATED_DOC)
    assert first == second
    assert get_added_values(0, None)[0][:2] == get_added_values(1, "")[0][:2]


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(spark, capsys, name):
    NATIVE_OPERATORS[name](documents(spark, [DUPLICATED_DOC])).explain()
    plan = capsys.readouterr().out
    assert not [
        node
        for node in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
        if node in plan
    ]
