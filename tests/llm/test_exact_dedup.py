"""Tests that the digest index deduplicates across batches and sessions without being shuffled."""

import pytest
from pyspark.sql.functions import col, collect_list, spark_partition_id

from creditproof.llm.exact_dedup import DigestIndex
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, physical_plan


def add_and_collect(index, docs):
    return index.add(docs).select("doc_id", "keep_id", "group_size", "kept").collect()


def make_batch(spark, texts_by_id):
    return make_documents(
        spark, [(doc_id, text, None, None) for doc_id, text in texts_by_id.items()]
    )


def test_deduplicates_against_earlier_batches_idempotently(spark, tmp_path):
    folder = f"{tmp_path}/it's an index"
    second_batch = make_batch(spark, {1: "a\nb", 2: "new", 3: "new", 4: "a b "})
    first_rows = add_and_collect(
        DigestIndex(spark, folder, n_buckets=3),
        make_batch(spark, {20: "a \t b", 10: "a b"}),
    )
    assert_same_rows(first_rows, [(10, 10, 2, True), (20, 10, 2, False)])
    for _ in range(2):
        reopened = DigestIndex(spark.newSession(), f"{folder}/", n_buckets=50)
        expected = [
            (1, 10, 1, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
            (4, 4, 1, True),
        ]
        assert_same_rows(add_and_collect(reopened, second_batch), expected)
        assert (reopened.n_buckets, reopened.entries().count()) == (3, 3)


def test_index_is_sorted_and_not_shuffled_in_sort_merge_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), n_buckets=8)
    digests = (
        index.add(make_batch(spark, {i: str(i) for i in range(200)}))
        .select("digest")
        .checkpoint()
    )
    plan = physical_plan(index.unseen(digests))
    assert (
        "SortMergeJoin" in plan and "LeftAnti" in plan and plan.count("Exchange") == 1
    )
    files = (
        index.entries()
        .groupBy(col("_metadata.file_name"))
        .agg(collect_list("digest"))
        .collect()
    )
    assert len(files) == 8 and all(
        file_digests == sorted(file_digests) for _, file_digests in files
    )


def test_compaction_leaves_one_file_per_bucket(spark, tmp_path):
    index = DigestIndex(spark, f"{tmp_path}/grown", n_buckets=2)
    for start_id in (0, 50):
        index.add(
            make_batch(spark, {i: str(i) for i in range(start_id, start_id + 50)})
        )
    compacted = index.compact_into(f"{tmp_path}/compacted", n_buckets=3)
    assert (
        len(index.entries().inputFiles()),
        len(compacted.entries().inputFiles()),
    ) == (4, 3)
    assert_same_rows(compacted.entries().collect(), index.entries().collect())


def test_handles_edge_case_rows(spark, odd_docs, tmp_path):
    empty_texts = [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False)]
    duplicates = [
        (4, 4, 2, True),
        (None, 4, 2, False),
        (5, 5, 2, True),
        (5, 5, 2, False),
    ]
    uniques = [(doc_id, doc_id, 1, True) for doc_id in (3, 5, 7, 8)]
    assert_same_rows(
        add_and_collect(DigestIndex(spark, str(tmp_path)), odd_docs),
        empty_texts + duplicates + uniques,
    )


def test_handles_empty_input(spark, no_docs, tmp_path):
    assert add_and_collect(DigestIndex(spark, str(tmp_path)), no_docs) == []


@pytest.mark.usefixtures("without_broadcasts", "without_coalescing")
def test_skewed_digest_is_distributed_across_tasks(spark, tmp_path):
    docs = spark.range(0, 12_000, 1, 8).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    result = (
        DigestIndex(spark, str(tmp_path), n_buckets=4)
        .add(docs)
        .withColumn("task", spark_partition_id())
    )
    result = result.select("task", "kept", "group_size").toPandas()
    assert (result.kept.sum(), result.group_size.max()) == (8_001, 4_000)
    assert result.task.value_counts().max() < 2_000
