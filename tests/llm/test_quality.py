"""Tests that quality rules are ordered by rejections per unit cost, short-circuit, and separate low-quality text from prose."""

import hashlib

from creditproof.llm import queries
from creditproof.llm.quality import RULES, TextStats, apply_quality_rules, order_rules
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_document_rows,
    random_text,
    split_words,
)

# One synthetic text per rule that the rule should reject.
LOW_QUALITY_TEXTS = {
    "too_short": random_text(1, 19),
    "repeated_passages": f"{random_text(1, 20)} {random_text(2, 10)} {random_text(1, 20)}",
    "repeated_lines": "".join(
        f"{random_text(i, 2)}\nshare this page now\n" for i in range(20)
    ),
    "one_word_dominates": " buy ".join(random_text(1).split()),
    "echoed_words": " ".join(
        word for word in random_text(1, 20).split() for _ in range(5)
    ),
    "symbols": random_text(1).replace(" ", "### ", 10),
    "shouting": random_text(1).upper(),
    "mostly_digits": random_text(1, letters="0123456789a"),
    "odd_word_length": random_text(1, 400).replace(" ", "", 370),
}


def test_each_rule_rejects_low_quality_text_and_accepts_prose():
    for name, should_reject in RULES.items():
        assert should_reject(
            TextStats(LOW_QUALITY_TEXTS[name].encode())
        ) and not should_reject(TextStats(random_text(1).encode())), name


def test_rejects_consecutively_repeated_words(spark):
    # Synthetic repetitive texts, plus prose with one doubled word that should pass.
    texts = [
        " ".join(word for word in random_text(1, 20).split() for _ in range(n_repeats))
        for n_repeats in range(5, 9)
    ]
    result_df = apply_quality_rules(
        make_documents(
            spark, make_document_rows([*texts, f"{random_text(1)} that that"])
        )
    ).orderBy("doc_id")
    assert [row.rejected_by for row in result_df.collect()] == ["echoed_words"] * 4 + [
        None
    ]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def add_cpu_cost(iterations, predicate):
        return lambda stats: hashlib.pbkdf2_hmac(
            "sha256", b"", b"", iterations
        ) and predicate(int(stats.content))

    rules = {
        "useless": add_cpu_cost(100, lambda number: False),
        "slow": add_cpu_cost(10_000, lambda number: number >= 20),
        "redundant": add_cpu_cost(1_000, lambda number: number < 10),
        "bargain": add_cpu_cost(100, lambda number: number < 50),
    }
    numeric_docs = make_documents(spark, make_document_rows(map(str, range(100))))
    assert order_rules(numeric_docs, rules) == [
        "bargain",
        "slow",
        "useless",
        "redundant",
    ]


def test_rules_short_circuit_on_first_rejection(spark, monkeypatch):
    monkeypatch.setattr(
        "creditproof.llm.quality.order_rules", lambda docs, rules, *_: list(rules)
    )
    rules = {
        "empty": lambda stats: not stats.n_words,
        "long_words": lambda stats: stats.word_chars / stats.n_words > 3,
    }
    result_df = apply_quality_rules(
        make_documents(spark, make_document_rows(["", "abcd", "abc"])), rules
    ).drop("row_key")
    assert_same_rows(
        result_df.collect(),
        [(0, False, "empty"), (1, False, "long_words"), (2, True, None)],
    )


def test_verdicts_match_quality_labels(spark, large_dir):
    verdicts = dict(
        queries.quality_verdicts(spark, large_dir).select("doc_id", "kept").collect()
    )
    sql = "SELECT quality, list(doc_id) FROM labels JOIN documents USING (doc_id) WHERE n_chars > 200 GROUP BY ALL"
    for label, doc_ids in run_sql(large_dir, sql)[1]:
        assert sum(verdicts[doc_id] == label for doc_id in doc_ids) > 0.97 * len(
            doc_ids
        )


def test_edge_case_results_are_independent_of_sample_size(odd_docs):
    expected = [
        (doc_id, len(split_words(text)), len(split_words(text)) >= 20)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    for sample_size in (0, 100):
        result_df = apply_quality_rules(
            odd_docs, measures=["n_words"], sample_size=sample_size
        )
        assert_same_rows(
            result_df.select("doc_id", "n_words", "kept").collect(), expected
        )


def test_empty_input(no_docs):
    assert apply_quality_rules(no_docs).collect() == []
