"""Language identification by Bayesian fusion of text, declared language, domain suffix and host-level priors."""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    substring_index,
    trim,
    when,
    zip_with,
)

from creditproof.llm.corpus import (
    hash_sample,
    map_text,
    row_key,
    url_host,
    text_or_empty,
)
from creditproof.operators.joins import lookup_join
from creditproof.sources.workspace import materialize

UNKNOWN = "und"

# Country-code TLDs commonly associated with each language.
DOMAIN_SUFFIXES = {
    "de": ("at", "ch", "de", "li"),
    "en": ("au", "ca", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("be", "ca", "ch", "fr", "lu"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("be", "nl"),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Likelihood ratios in favour of a language that matches the declared language or the domain suffix.
_DECLARED_ODDS = 30.0
_SUFFIX_ODDS = 8.0

_FEATURE_BITS = 16
_NGRAM_BYTES = 3
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_BACKGROUND_SHARE = 0.1
_MAX_LANGUAGES = 256
_NGRAMS_PER_LOOKUP = 50_000
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_MARKUP_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model over hashed byte trigrams.

    ``weights[language, feature]`` is a log-likelihood ratio against a uniform background distribution. The last
    language, ``UNKNOWN``, represents that background and scores highest on scripts not seen in training.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def log_likelihoods(self, text: bytes) -> np.ndarray | None:
        """Return the log-likelihood ratio of the full text for each language, or None if it has no letters."""
        features = _extract_features(text)
        chunks = (
            features[start : start + _NGRAMS_PER_LOOKUP]
            for start in range(0, len(features), _NGRAMS_PER_LOOKUP)
        )
        total = sum(
            self.weights.take(chunk, axis=1).sum(axis=1, dtype=np.float64)
            for chunk in chunks
        )
        # Trigrams overlap, so each byte has been counted three times.
        return total / _NGRAM_BYTES if len(features) else None


def train_text_model(labelled_docs: DataFrame, sample_size: int = 10_000) -> TextModel:
    """Train a language classifier on a sample of about ``sample_size`` distinct labelled ``(text, lang)`` rows.

    Rows with no label or no letters are ignored; if none remain, the model classifies every text as unknown.
    Raises ``ValueError`` for more than 256 labels, which limits the model to 64 MB.
    """
    rows = labelled_docs.select(
        lower(trim("lang")).alias("lang"), text_or_empty().cast("binary").alias("text")
    )
    sample = materialize(
        hash_sample(rows.filter(~col("lang").isin("", UNKNOWN)), sample_size)
    )
    if sample.select("lang").distinct().count() > _MAX_LANGUAGES:
        raise ValueError(f"There are more than {_MAX_LANGUAGES} language labels")
    partial_counts = sample.mapInArrow(
        _count_features, "lang string, feature bigint, n bigint"
    )
    feature_counts = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    languages, language_indices = np.unique(
        feature_counts["lang"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(languages) + 1, 2**_FEATURE_BITS), np.float32)
    counts[language_indices, feature_counts["feature"].to_numpy()] = feature_counts[
        "n"
    ].to_numpy()
    counts[-1] = 1
    likelihood_ratios = counts / counts.mean(axis=1, keepdims=True)
    return TextModel(
        (*languages, UNKNOWN),
        np.log((1 - _BACKGROUND_SHARE) * likelihood_ratios + _BACKGROUND_SHARE),
    )


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Prepare raw ``(page_id, url, html)`` for :func:`identify_languages`, stripping markup, menus and footers."""
    return pages.select(
        col("page_id").alias("doc_id"),
        regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        regexp_extract("html", _HTML_LANG_PATTERN, 1).alias("declared"),
        regexp_replace(url_host(col("url")), r"^.*@|:[0-9]*$", "").alias("host"),
    )


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Prepare plain ``(doc_id, text, source)`` for :func:`identify_languages`, using the source as the host."""
    return docs.select(
        "doc_id",
        "text",
        lit(None).cast("string").alias("declared"),
        col("source").alias("host"),
    )


def identify_languages(
    evidence: DataFrame,
    model: TextModel,
    accepted: Sequence[str] | None = None,
    min_confidence: float = 0.65,
    smoothing: float = 5.0,
) -> DataFrame:
    """Predict the most probable language for each ``(doc_id, text, declared, host)`` row.

    The likelihoods of the text, declared language and domain suffix are multiplied by a hierarchical prior: the
    language distribution of the host's other documents, plus ``smoothing`` pseudo-counts from the rest of its
    domain, which is in turn smoothed towards its suffix and the corpus. Returns ``doc_id``, ``language``,
    ``confidence``, ``kept`` and ``row_key``. ``kept`` is true if the language is in ``accepted`` (by default any
    known language) and the confidence is at least ``min_confidence``.

    Text that is null, empty or has no letters yields ``und`` with zero confidence; long texts are not truncated.
    A null declared language is ignored, and null hosts are grouped as one host. Ties are broken alphabetically.
    Rows with null or duplicate ids are classified normally, empty input returns no rows, and other columns
    are ignored.
    """
    host = lower(coalesce("host", lit("")))
    scored = evidence.select(
        "doc_id",
        row_key(),
        lower(nullif("declared", lit(""))).alias("declared"),
        when(host.contains("."), substring_index(host, ".", -1))
        .otherwise("")
        .alias("suffix"),
        substring_index(host, ".", -2).alias("domain"),
        host.alias("host"),
        map_text(model.log_likelihoods, "array<double>").alias("scores"),
    )
    scored = scored.withColumn(
        "scores",
        zip_with("scores", _metadata_scores(model.languages), lambda a, b: a + b),
    )
    rows = materialize(scored.withColumn("own", _softmax("scores")))

    with_priors = lookup_join(
        rows,
        _compute_host_priors(rows, len(model.languages), smoothing),
        ["host"],
        "left",
    )
    prior = _smooth_leave_one_out(
        col("host_counts"), col("own"), col("prior"), smoothing
    )
    posteriors = with_priors.withColumn(
        "scores", zip_with("scores", prior, lambda score, prob: score + log(prob))
    )
    top_language = element_at(
        lit(list(model.languages)),
        array_position("scores", array_max("scores")).cast("int"),
    )
    language = coalesce(top_language, lit(UNKNOWN))
    confidence = coalesce(array_max(_softmax("scores")), lit(0.0))
    predictions = posteriors.select(
        "doc_id", language.alias("language"), confidence.alias("confidence"), "row_key"
    )
    is_accepted = col("language").isin(
        list(model.languages[:-1] if accepted is None else accepted)
    )
    passes_filter = is_accepted & (col("confidence") >= min_confidence)
    return predictions.select(
        "doc_id", "language", "confidence", passes_filter.alias("kept"), "row_key"
    )


def _extract_features(text: bytes) -> np.ndarray:
    """Return hashed byte trigrams, deduplicating words first so that repetition does not inflate the scores."""
    words = dict.fromkeys(
        text.decode(errors="replace").lower().encode().translate(_LETTERS_ONLY).split()
    )
    letters = np.frombuffer(b" ".join((b"", *words, b"")), np.uint8).astype(np.uint32)
    return (
        letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    ) * _GOLDEN_RATIO >> 32 - _FEATURE_BITS


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(2**_FEATURE_BITS, np.int64))
    for batch in batches:
        for language, text in zip(batch["lang"], batch["text"]):
            np.add.at(counts[language.as_py()], _extract_features(text.as_py()), 1)
    for language, feature_counts in counts.items():
        indices = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(indices)),
                "feature": indices,
                "n": feature_counts[indices],
            }
        )


def _metadata_scores(languages: Sequence[str]) -> Column:
    """Return per-language log-likelihoods of ``declared`` and ``suffix``. Untrained languages map to ``UNKNOWN``."""
    declared = when(~col("declared").isin(*languages), UNKNOWN).otherwise(
        col("declared")
    )
    return array(
        *(
            when(declared == language, math.log(_DECLARED_ODDS)).otherwise(0.0)
            + when(
                col("suffix").isin(*DOMAIN_SUFFIXES.get(language, ())),
                math.log(_SUFFIX_ODDS),
            ).otherwise(0.0)
            for language in languages
        )
    )


def _compute_host_priors(
    rows: DataFrame, n_languages: int, smoothing: float
) -> DataFrame:
    """Compute each host's expected document count per language and its ``prior``, estimated from the other hosts."""

    def sum_elementwise(column: str) -> Column:
        return array(
            *(
                coalesce(F.sum(col(column)[index]), lit(0.0))
                for index in range(n_languages)
            )
        )

    hosts = materialize(
        rows.groupBy("suffix", "domain", "host").agg(
            sum_elementwise("own").alias("host_counts")
        )
    )
    domains = materialize(
        hosts.groupBy("suffix", "domain").agg(
            sum_elementwise("host_counts").alias("domain_counts")
        )
    )
    suffixes = domains.groupBy("suffix").agg(
        sum_elementwise("domain_counts").alias("suffix_counts")
    )
    corpus_counts = lit(domains.agg(sum_elementwise("domain_counts")).first()[0])

    uniform = lit([1 / n_languages] * n_languages)
    priors = suffixes.withColumn(
        "prior",
        _smooth_leave_one_out(corpus_counts, col("suffix_counts"), uniform, smoothing),
    )
    for parent, child, child_counts in (
        ("suffix", "domain", domains),
        ("domain", "host", hosts),
    ):
        prior = _smooth_leave_one_out(
            col(f"{parent}_counts"), col(f"{child}_counts"), col("prior"), smoothing
        )
        with_parent_prior = lookup_join(child_counts, materialize(priors), [parent])
        priors = with_parent_prior.select(
            child, f"{child}_counts", prior.alias("prior")
        )
    return priors


def _smooth_leave_one_out(
    counts: Column, held_out_counts: Column, prior: Column, smoothing: float
) -> Column:
    """Return the Dirichlet posterior mean of ``counts``, excluding ``held_out_counts`` to avoid double counting."""
    remaining_counts = zip_with(
        counts,
        held_out_counts,
        lambda total, held_out: greatest(total - held_out, lit(0.0)),
    )
    return _normalize(
        zip_with(remaining_counts, prior, lambda count, prob: count + smoothing * prob)
    )


def _softmax(scores: str) -> Column:
    return _normalize(
        _combine_with_scalar(
            col(scores),
            array_max(scores),
            lambda score, max_score: exp(score - max_score),
        )
    )


def _normalize(values: Column) -> Column:
    return _combine_with_scalar(
        values,
        aggregate(values, lit(0.0), lambda total, value: total + value),
        operator.truediv,
    )


def _combine_with_scalar(
    values: Column, scalar: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with ``scalar``, evaluating it once; inside a lambda it would be evaluated per element."""
    return zip_with(
        values,
        array_repeat(scalar, size(values)),
        lambda value, other: combine(value, other),
    )
