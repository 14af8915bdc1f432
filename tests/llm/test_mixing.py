"""Tests that source mixing is deterministic and meets its targets using exponentially tilted sampling rates."""

from collections import Counter

import numpy as np
import pytest

from creditproof.llm import mixing, queries
from creditproof.llm.corpus import read_corpus
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sample_rows, split_words


def brute_force_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped:
            return sizes, targets | {
                source: weight * scale for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(mixed_rows, input_rows):
    sizes, targets = brute_force_targets(input_rows)
    assert_same_rows(
        [row[:2] for row in mixed_rows],
        [(row[0], len(split_words(row[1]))) for row in input_rows],
    )
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 3
        for row in mixed_rows
    )
    for source, target in targets.items():
        source_rows = [row for row in mixed_rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6 * target
        )


def mix_with_cyclic_weights(docs, **options):
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, (1, 2, 3)), **options)


def test_sample_corpus_meets_targets_regardless_of_partitioning(spark, sample_dir):
    mixed_rows = queries.source_mix(spark, sample_dir).collect()
    assert_meets_targets(mixed_rows, sample_rows(sample_dir))
    repartitioned_mix_df = mix_with_cyclic_weights(
        read_corpus(spark, sample_dir).repartition(5)
    )
    assert_same_rows(repartitioned_mix_df.drop("rate", "row_key").collect(), mixed_rows)


def test_sample_corpus_target_errors_are_within_tolerance(spark, sample_dir):
    by_source = queries.source_mix(spark, sample_dir).toPandas().groupby("source")
    relative_errors = (by_source.taken.sum() / by_source.target.first() - 1).abs()
    assert relative_errors.max() < 0.03
    assert relative_errors.quantile(0.9) < 0.005


def test_edge_case_rows(odd_docs):
    assert_meets_targets(mix_with_cyclic_weights(odd_docs).collect(), EDGE_CASE_ROWS)


def test_empty_input_or_zero_word_count(spark, no_docs):
    assert mix_with_cyclic_weights(no_docs).collect() == []
    assert [
        row[:6]
        for row in mix_with_cyclic_weights(
            make_documents(spark, EDGE_CASE_ROWS[:1])
        ).collect()
    ] == [(1, 0, 0, 0.0, 0, 0)]


@pytest.mark.usefixtures("without_broadcasts")
def test_rates_are_exponential_in_document_size_and_satisfy_constraints(spark):
    sources = (
        ["hot"] * 600 + ["mild"] * 200 + ["nearly full"] * 100 + ["unwanted"] * 100
    )
    docs = make_documents(
        spark,
        [(i, "w " * (1 + i % 50), None, source) for i, source in enumerate(sources)],
    )
    weight_rows = [("hot", 255), ("mild", 450), ("nearly full", 295), ("absent", 9)]
    weights_df = spark.createDataFrame(weight_rows, ["source", "weight"])
    mixed_pdf = mixing.mix(docs, weights_df).drop("row_key").toPandas()
    assert mixed_pdf[mixed_pdf.source == "unwanted"].taken.sum() == 0
    for _, group in mixed_pdf[mixed_pdf.source != "unwanted"].groupby("source"):
        uncapped = group[group.rate < 3]
        assert np.ptp(np.log(uncapped.rate) / uncapped["size"]) < 1e-12
        assert group.rate @ group["size"] == pytest.approx(
            group.target.iloc[0], rel=1e-5
        )
        assert group.taken.sum() == pytest.approx(group.target.iloc[0], abs=25)
        assert (group.copies - group.rate).abs().max() < 1


@pytest.mark.usefixtures("without_coalescing")
def test_weights_cycle_in_code_point_order_across_partitions(spark):
    sources = ["", "Z", *(f"s{i:03}" for i in range(200)), "\uff5e", "\U0001f600", None]
    weights_df = mixing.assign_cyclic_weights(
        make_documents(spark, [(0, "", None, source) for source in sources * 2]),
        (1, 2, 3),
    )
    assert dict(weights_df.collect()) == {
        source: 1 + i % 3 for i, source in enumerate(sources)
    }


def test_raises_when_fit_does_not_converge(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(mixing, "_MOST_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError):
        queries.source_mix(spark, sample_dir)
