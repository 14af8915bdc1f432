"""Tests that corpus queries expressible in SQL return the same results as their reference SQL."""

import pytest

from creditproof.llm import queries
from creditproof.llm.statements import statement
from tests.compare import assert_no_cross_join, assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_document_rows

# Synthetic URLs, some of them malformed.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://ORG",
        "http://org/",
        "http://notorg/",
        "http://a.org:80/",
    ),
    *(
        "x://WWW.Example.ORG/en/12?a#b",
        "x://example.org/EN/1",
        "x://myexample.org/es/",
        "x://É.com/de/\nü",
    ),
    *(
        "x://a.com?next=y://b.com/de/",
        "x://a.com/de#/",
        f"x://{'a.' * 5000}com/fr/{'b' * 50_000}",
    ),
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    texts = [
        *(row[1] for row in EDGE_CASE_ROWS),
        "a\n\n \na\r\na\n \na",
        "a b c d e f g h " * 2 + "i",
        "x " * 9,
    ]
    make_documents(spark, make_document_rows(texts)).select(
        "doc_id", "text"
    ).write.parquet(f"{data_dir}/documents.parquet")
    pages_df = spark.createDataFrame(
        list(enumerate(EDGE_CASE_URLS)), "page_id bigint, url string"
    )
    pages_df.write.parquet(f"{data_dir}/pages.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query", [queries.exact_duplicates, queries.url_verdicts, queries.quality_verdicts]
)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result_df, (expected_dtypes, expected_rows) = query(spark, data_dir), run_sql(
        data_dir, statement(query.__name__)
    )
    assert result_df.dtypes == expected_dtypes
    assert_no_cross_join(result_df)
    assert_same_rows(result_df.collect(), expected_rows)
