"""Candidate generation for multi-phrase search using anchor n-grams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    collect_set,
    concat_ws,
    explode,
    inline_outer,
    length,
    lit,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
    zeroifnull,
)

from creditproof.llm.corpus import row_key
from creditproof.operators.joins import lookup_join, sparse_join
from creditproof.sources.workspace import write_temp_table

_ANCHOR_UNITS = 3


def find_candidate_documents(
    docs: DataFrame, phrases: DataFrame, tokenize: Callable[[Column], Column]
) -> DataFrame:
    """Return ``(row_key, phrase)`` pairs, possibly with duplicates, where a document contains the phrase's anchor.

    ``phrases`` must be distinct. ``tokenize`` splits a text or phrase into an array of tokens, such as words. An
    anchor is one of the phrase's trigrams, or the whole phrase if shorter, so every document containing the phrase's
    token sequence is returned. The texts are scanned once and not shuffled.
    """
    if phrases.isEmpty():
        return docs.select(row_key(), lit("").alias("phrase")).limit(0)
    anchors = write_temp_table(
        _select_anchors(
            phrases.select("phrase", tokenize(col("phrase")).alias("units"))
        )
    )
    widths = sorted(anchors.agg(collect_set("width")).first()[0])
    token_cols = [f"unit_{index}" for index in range(max(*widths, 1))]
    shifted = [
        F.slice("units", index + 1, size("units")).alias(name)
        for index, name in enumerate(token_cols)
    ]
    tokenized_docs = docs.filter(col("text").isNotNull()).select(
        row_key(), tokenize(col("text")).alias("units")
    )
    token_windows = tokenized_docs.select("row_key", inline_outer(arrays_zip(*shifted)))
    ngram_exprs = [concat_ws(" ", *token_cols[:width]) for width in widths]
    doc_ngrams = token_windows.select(
        "row_key", explode(array(*ngram_exprs)).alias("anchor")
    )
    return sparse_join(doc_ngrams, anchors.drop("width"), "anchor").select(
        "row_key", "phrase"
    )


def _select_anchors(phrases: DataFrame) -> DataFrame:
    """Select each phrase's ``anchor`` and its ``width``.

    Long phrases use the n-gram shared by the fewest long phrases, preferring the longest on ties.
    """
    n_tokens = size("units")
    short_phrases = phrases.filter(n_tokens <= _ANCHOR_UNITS)
    long_phrases = phrases.filter(n_tokens > _ANCHOR_UNITS)
    short_phrases = short_phrases.select(
        "phrase", array_join("units", " ").alias("anchor"), n_tokens.alias("width")
    )
    if long_phrases.isEmpty():
        return short_phrases
    # Use a digest as the join key to avoid copying a long phrase into each of its n-gram rows.
    long_phrases = long_phrases.withColumn("digest", unhex(sha2("phrase", 256)))
    starts = sequence(lit(1), n_tokens - _ANCHOR_UNITS + 1)
    ngrams = transform(
        starts, lambda start: array_join(F.slice("units", start, _ANCHOR_UNITS), " ")
    )
    candidates = write_temp_table(
        long_phrases.select("digest", explode(array_distinct(ngrams)).alias("anchor"))
    )
    shared_counts = write_temp_table(
        candidates.groupBy("anchor").count().filter("count > 1")
    )
    sort_key = struct(zeroifnull("count"), -length("anchor"), "anchor")
    best_anchors = (
        lookup_join(candidates, shared_counts, ["anchor"], "left")
        .groupBy("digest")
        .agg(F.min(sort_key)["anchor"].alias("anchor"))
    )
    return short_phrases.union(
        long_phrases.join(best_anchors, "digest").select(
            "phrase", "anchor", lit(_ANCHOR_UNITS)
        )
    )
