"""Tests for PII detection by format (checked against reference regexes) and by context. All identifiers are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from creditproof.llm import queries
from creditproof.llm.pii import detect_pii
from creditproof.sources import workspace
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_document_rows,
    random_text,
    sample_rows,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        13 <= len(luhn_terms) <= 19
        and sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_format_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_non_format_pii(spark, texts, **options):
    detections = detect_pii(
        make_documents(spark, make_document_rows(texts)), **options
    ).collect()
    return sorted(
        (s.kind, texts[row.doc_id][s.start : s.end])
        for row in detections
        for s in row.spans
        if not s.by_format
    )


@pytest.fixture
def largest_scratch_column(monkeypatch, tmp_path):
    """Return a function that reports the max value count of any intermediate table column, including array elements."""

    def get_max_value_count():
        value_counts = Counter()
        for path in tmp_path.glob("scratch-*/*.parquet"):
            for row_group in pq.read_metadata(path).to_dict()["row_groups"]:
                value_counts.update(
                    {
                        (path.parent, chunk["path_in_schema"]): chunk["num_values"]
                        for chunk in row_group["columns"]
                    }
                )
        return max(value_counts.values())

    original_shared_folder = workspace.shared_folder
    monkeypatch.setattr(
        workspace,
        "shared_folder",
        lambda spark: original_shared_folder(spark) and str(tmp_path),
    )
    return get_max_value_count


def test_sample_corpus_matches_reference_regexes(spark, sample_dir):
    detections = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text, *_ in sample_rows(sample_dir):
        spans, row = [
            ":".join(map(str, span)) for span in find_format_spans(text)
        ], detections.pop(doc_id)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_FORMATS
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", text) or not row.spans
    assert not detections


def test_edge_case_rows_and_fuzzed_formats(spark):
    rng = random.Random(4)
    fragments = [*"@@..-+ ()\n1a\U0001f600é", "255", "256", "007"]
    fragments += ["1.2.3.4", "a@b.c", "4111 1111-1111 1111", "+1 555 0100 22"]
    rows = EDGE_CASE_ROWS + make_document_rows(
        "".join(rng.choices(fragments, k=25)) for _ in range(400)
    )
    rows += [rows[-1], (None, "a@b.c+d@e.f", None, None)]
    detections = detect_pii(make_documents(spark, rows)).collect()
    format_spans = [
        (row.doc_id, [span[:3] for span in row.spans if span.by_format])
        for row in detections
    ]
    assert_same_rows(
        format_spans, [(doc_id, find_format_spans(text)) for doc_id, text, *_ in rows]
    )


def test_matching_does_not_hang_or_overflow_on_long_repetitive_text(spark):
    runs = ["a" * 300_000, "1" * 300_000, "1 " * 150_000, "x@y" + ".z" * 150_000]
    detections = sorted(
        detect_pii(
            make_documents(spark, make_document_rows(f"{run} a@b.c" for run in runs))
        ).collect()
    )
    assert [row.spans[-1][:3] for row in detections] == [
        ("email", len(run) + 1, len(run) + 6) for run in runs
    ]


def test_bootstrapping_discovers_new_identifiers_and_contexts(spark):
    local_numbers = [f"(020) 555-01{i:02}" for i in range(90)]
    texts = [
        *(f"Please ring: +44 20 5550 {i:04} today." for i in range(400)),
        *(f"PLEASE RING {number}, or use my fax {number}." for number in local_numbers),
        "Try the fax 555.0199 instead of 555.0199!",
        "The invoice 2024-0001 is due.",
        "Mail to a@example.org or to version1.2.",
    ]
    first_generation = [("phone", number) for number in local_numbers] * 2
    assert find_non_format_pii(spark, texts, generations=1) == sorted(first_generation)
    assert find_non_format_pii(spark, texts) == sorted(
        first_generation + [("phone", "555.0199")] * 2
    )


def test_new_identifiers_may_outnumber_seeds_unless_seeds_are_rare_in_context(spark):
    local_numbers = [f"(020) 555-{i:04}" for i in range(1_000)]
    texts = [
        f"Please ring {number}."
        for number in [*(f"+44 20 5550 {i:04}" for i in range(400)), *local_numbers]
    ]
    texts += [f"Order +44 20 5550 {i:04}." for i in range(20)] + [
        f"Order 2024-{i:04}." for i in range(1_000)
    ]
    assert find_non_format_pii(spark, texts) == [
        ("phone", number) for number in local_numbers
    ]


def test_bootstrapping_runs_until_convergence(spark):
    ids_by_step = [[f"id{step}-{i:04}" for i in range(300)] for step in range(6)]
    texts = [
        f"{word} {value}"
        for step, word in enumerate("abcde")
        for value in ids_by_step[step] + ids_by_step[step + 1]
    ]
    seeds_df = spark.createDataFrame(
        [("id", value) for value in ids_by_step[0]], ["kind", "value"]
    )
    assert set(find_non_format_pii(spark, texts, seeds=seeds_df)) == {
        ("id", value) for values in ids_by_step for value in values
    }


def test_custom_seeds_and_secret_assignments(spark):
    texts = [*(f"Patient no. P-{i:05}." for i in range(31)), 'password = "made0up1"']
    seeds_df = spark.createDataFrame(
        [("patient", f"P-{i:05}") for i in range(29)], ["kind", "value"]
    )
    expected = [*(("patient", f"P-{i:05}") for i in range(31)), ("secret", "made0up1")]
    assert find_non_format_pii(spark, texts, seeds=seeds_df) == expected


def test_seeds_and_secret_assignments_allow_arbitrary_characters(spark):
    texts = [
        'password = "correcthorse"',
        "Try correcthorse, not correcthorses.",
        "secret: 'a b$c'",
        "(token=xyz).",
    ]
    texts += ["Ask Zoë Lee, or kim at kim@example.org."]
    seeds_df = spark.createDataFrame(
        [("name", "Zoë Lee"), ("handle", "kim")], ["kind", "value"]
    )
    secrets = [
        ("secret", value) for value in ("a b$c", "correcthorse", "correcthorse", "xyz")
    ]
    assert find_non_format_pii(spark, texts, seeds=seeds_df) == [
        ("handle", "kim"),
        ("name", "Zoë Lee"),
        *secrets,
    ]


def test_trusted_patterns_match_plain_tokens_but_not_common_words(spark):
    names = [f"K{vowel}{consonant}" for vowel in "aeiou" for consonant in "bcdfghjk"]
    texts = [
        *(f"Dear {name}," for name in names),
        "Dear all,",
        "That is all.",
        "We all agree.",
    ]
    seeds_df = spark.createDataFrame(
        [("name", name) for name in names[:20]], ["kind", "value"]
    )
    assert find_non_format_pii(spark, texts, seeds=seeds_df) == [
        ("name", name) for name in names
    ]


def test_secrets_with_shared_substrings_do_not_cause_candidate_explosion(
    spark, largest_scratch_column
):
    secrets = [
        prefix + "c".join(f"{i:03}")
        for prefix in ("ab", "madeup-testing-key-")
        for i in range(150)
    ]
    texts = [text for secret in secrets for text in (f"token={secret}", f"({secret})")]
    assert find_non_format_pii(spark, texts) == sorted(
        [("secret", secret) for secret in secrets] * 2
    )
    assert largest_scratch_column() <= 2 * len(texts)


def test_tokens_outside_trusted_patterns_are_not_materialized(
    spark, largest_scratch_column
):
    names = [f"K{vowel}{consonant}" for vowel in "aeiou" for consonant in "bcdfghjk"]
    texts = [
        f"\U0001f600 {random_text(i, 500)}. Dear {name}, {random_text(100 + i)}"
        for i, name in enumerate(names)
    ]
    seeds_df = spark.createDataFrame(
        [("name", name) for name in names[:20]], ["kind", "value"]
    )
    assert find_non_format_pii(spark, texts, seeds=seeds_df) == [
        ("name", name) for name in names
    ]
    assert largest_scratch_column() <= 4 * len(texts)


@pytest.mark.usefixtures("without_broadcasts")
def test_detects_all_values_without_broadcasting(spark):
    secrets = ["xyz", "***", "two words", r"a\Eb", "ΟΔΟΣ", "one of the made-up phrases"]
    texts = [
        text
        for secret in secrets
        for text in (f'password = "{secret}"', f"{secret}:it is")
    ]
    texts += ["xyzzy ** two, words", "one of the made-up phrase"]
    assert find_non_format_pii(spark, texts) == sorted(
        [("secret", secret) for secret in secrets] * 2
    )


def test_empty_input(no_docs):
    assert detect_pii(no_docs).collect() == []
