"""Tests that ``apply_verdicts`` returns the same rows with broadcast and shuffle joins."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, nullif

from creditproof.llm.corpus import row_key, apply_verdicts
from tests.llm.corpus import make_documents, make_document_rows, physical_plan


def make_verdicts(spark):
    """Apply verdicts to five documents: null for 0, zero to two copies for 1 to 3, and no verdict for 4."""
    docs = make_documents(spark, make_document_rows(["a", "b", None, "", "a"]))
    verdicts = docs.filter("doc_id < 4").select("doc_id", row_key())
    return apply_verdicts(docs, verdicts, nullif("doc_id", lit(0)) - 1)


def test_small_change_set_avoids_shuffle(spark):
    result = make_verdicts(spark)
    assert "Exchange hashpartitioning" not in physical_plan(result)
    assert sorted(row.doc_id for row in result.collect()) == [2, 3, 3, 4]


@pytest.mark.usefixtures("without_broadcasts")
def test_large_change_set_is_not_broadcast(spark):
    result = make_verdicts(spark)
    assert "Broadcast" not in physical_plan(result)
    assert sorted(row.doc_id for row in result.collect()) == [2, 3, 3, 4]


@pytest.mark.usefixtures("without_broadcasts")
def test_preserves_duplicate_rows_with_one_shuffle_per_join_side(odd_docs):
    result = apply_verdicts(odd_docs, odd_docs.select(row_key()), lit(True))
    assert physical_plan(result).count("Exchange hashpartitioning") == 2
    assert Counter(result.collect()) == Counter(odd_docs.collect())
