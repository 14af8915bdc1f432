"""Tests that each pipeline stage consumes the previous stage's output and handles edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from creditproof.llm.corpus import read_corpus
from creditproof.llm.simhash import fingerprint
from tests.llm.corpus import EDGE_CASE_ROWS, split_words

# Expected output doc IDs per stage for the edge-case rows. Mixing upsamples the three small sources 3x.
EDGE_CASE_RESULTS = {
    "language_id": [4, 5, 5, 5, None, 7],
    "exact_dedup": [1, 3, 4, 5, 5, 7, 8],
    "simhash_near_dedup": [1, 4, 5, 5, 7, 8],
    "mixing": [4, 5, None, 8] * 3 + [5, 5, 7],
    "packing": [row[0] for row in EDGE_CASE_ROWS],
}


def test_run_applies_each_stage_and_resumes(spark, sample_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    input_df = read_corpus(spark, sample_dir)
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    raw, language_filtered, exact_deduped, near_deduped, mixed = (
        df.collect() for df in (input_df, *stage_dfs)
    )

    assert (
        set(raw)
        >= set(language_filtered)
        > set(exact_deduped)
        > set(near_deduped)
        > set(mixed)
    )
    assert all(
        len(split_words(row.text)) < 20 for row in set(raw) - set(language_filtered)
    )
    assert {row.text for row in exact_deduped} == {
        row.text for row in language_filtered
    }
    fingerprints = [fingerprint(row.text.encode()) % 2**64 for row in near_deduped]
    assert all(
        (a ^ b).bit_count() > 4
        for i, a in enumerate(fingerprints)
        for b in fingerprints[:i]
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(words_before, rel=0.03)
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )

    output_files = set(tmp_path.rglob("*"))
    assert corpus_pipeline.run(spark, sample_dir, str(tmp_path)).count() == len(pieces)
    assert set(tmp_path.rglob("*")) == output_files


def test_interrupted_run_resumes_and_rejects_changed_input(
    spark, odd_docs, tmp_path, monkeypatch
):
    calls = []
    partial_file = tmp_path / "out/second.parquet/part-0"

    def flaky_stage(spark, docs, sf_dir):
        calls.append(docs)
        if len(calls) == 2:
            partial_file.parent.mkdir()
            partial_file.write_text("half a file, made up for the test")
            raise InterruptedError
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    writer = odd_docs.select("doc_id", "text").write.mode("append")
    writer.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == len(
        EDGE_CASE_ROWS
    )
    assert len(calls) == 3
    assert partial_file.exists()

    writer.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(FileExistsError, match="other input"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")


def test_run_on_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_on_edge_case_rows(spark, odd_docs, name, stage):
    result_df = stage(spark, odd_docs, "")
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == odd_docs.dtypes
    rows = result_df.collect()
    assert name == "packing" or set(rows) <= set(odd_docs.collect())
    assert Counter(row.doc_id for row in rows) == Counter(EDGE_CASE_RESULTS[name])


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_on_empty_input(spark, no_docs, stage):
    assert stage(spark, no_docs, "").collect() == []
