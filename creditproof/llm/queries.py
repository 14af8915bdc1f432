"""Predefined corpus queries over a directory of the standard tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    format_string,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from creditproof.llm.chat import format_chats, link_replies
from creditproof.llm.corpus import read_corpus
from creditproof.llm.exact_dedup import DigestIndex
from creditproof.llm.language import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
    train_text_model,
)
from creditproof.llm.mixing import assign_cyclic_weights, mix
from creditproof.llm.packing import pack_documents
from creditproof.llm.pii import PII_PATTERNS, detect_pii
from creditproof.llm.quality import MAX_REPEAT_PERCENT, MIN_WORDS, apply_quality_rules
from creditproof.llm.simhash import find_near_duplicates
from creditproof.llm.suffix_dedup import remove_duplicate_substrings
from creditproof.llm.url_filter import compile_rules, filter_urls
from creditproof.sources.workspace import resolve_output_dir

# Default URL filter rules, keyed by host and path prefix.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical copy of its text. Creates a new digest index if ``index_dir`` is omitted."""
    results = DigestIndex(spark, resolve_output_dir(spark, index_dir)).add(
        read_corpus(spark, data_dir)
    )
    return results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the default rules allow or block each page's URL."""
    rules = spark.createDataFrame(
        list(URL_RULES.items()), "rule string, verdict string"
    )
    return filter_urls(read_corpus(spark, data_dir, "pages"), compile_rules(rules))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when mixing with the default source weights."""
    docs = read_corpus(spark, data_dir)
    return mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).drop(
        "rate", "row_key"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = apply_quality_rules(read_corpus(spark, data_dir), measures=measures)
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return results.select("doc_id", *measures, base_failed.alias("base_failed"), "kept")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    return piece_checksums(pack_documents(read_corpus(spark, data_dir)))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token ids with their CRC-32 checksum."""
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and raw page using a model trained on the document labels.

    Each row has either a ``doc_id`` or a ``page_id``.
    """
    docs = read_corpus(spark, data_dir)
    model = train_text_model(docs)
    page_languages = identify_languages(
        extract_page_evidence(read_corpus(spark, data_dir, "pages")), model
    )
    combined = identify_languages(extract_document_evidence(docs), model).unionByName(
        page_languages.withColumnRenamed("doc_id", "page_id"), allowMissingColumns=True
    )
    return combined.select("doc_id", "page_id", "language", "confidence", "kept")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest document id in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_corpus(spark, data_dir))
    return clusters.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML in reply order, with quoted text removed."""
    return format_chats(link_replies(read_corpus(spark, data_dir, "conversations")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count covered by duplicate 200-byte substrings and a digest of the remainder."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strict-format PII spans, plus all spans as ``kind:start:end``."""
    strict_spans = F.filter("spans", lambda span: span["by_format"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans,
            lambda span: format_string(
                "%s:%d:%d", span["kind"], span["start"], span["end"]
            ),
        )
        return array_join(formatted, ",")

    return detect_pii(read_corpus(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PII_PATTERNS),
        sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
