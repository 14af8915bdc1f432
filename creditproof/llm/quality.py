"""Document quality rules, evaluated in order of cost-effectiveness and short-circuiting on the first failure."""

from __future__ import annotations

import operator
import string
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from creditproof.llm.corpus import hash_sample, map_text, row_key
from creditproof.sources.workspace import materialize

_WINDOW_WORDS = 8
_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_BYTES = string.whitespace.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextStats:
    """Lazily computed statistics for a UTF-8 text."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    def count(self, characters: bytes) -> int:
        """Count the bytes in the text that appear in ``characters``."""
        return len(self.content) - len(self.content.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.content.split()

    @cached_property
    def lines(self) -> Counter[bytes]:
        """The occurrence count of each non-blank line."""
        return Counter(line for line in self.content.split(b"\n") if line.strip())

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self.content) - self.count(_WHITESPACE_BYTES + _CONTINUATION_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        """The number of symbols typical of markup and spam."""
        return self.count(_SYMBOLS)

    @property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return self.lines.total() - len(self.lines)

    @property
    def dup_line_bytes(self) -> int:
        """The total bytes in non-blank lines that duplicate an earlier line."""
        return sum(len(line) * (count - 1) for line, count in self.lines.items())

    @property
    def n_echoed_words(self) -> int:
        """The number of words identical to the preceding word."""
        return sum(map(operator.eq, self.words, self.words[1:]))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by duplicate 8-grams, including their first occurrences."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(_WINDOW_WORDS))))
        ngram_counts = Counter(ngrams)
        n_covered = end = 0
        if len(ngram_counts) < len(ngrams):
            for start, ngram in enumerate(ngrams):
                if ngram_counts[ngram] > 1:
                    n_covered += start + _WINDOW_WORDS - max(start, end)
                    end = start + _WINDOW_WORDS
        return n_covered


Rule = Callable[[TextStats], bool]

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Each rule returns True if the text should be rejected.
RULES: Mapping[str, Rule] = {
    "too_short": lambda stats: stats.n_words < MIN_WORDS,
    "repeated_passages": lambda stats: 100 * stats.n_repeat_words
    > MAX_REPEAT_PERCENT * stats.n_words,
    "repeated_lines": lambda stats: stats.dup_line_bytes > 0.3 * len(stats.content),
    "one_word_dominates": lambda stats: max(Counter(stats.words).values(), default=0)
    > 0.4 * stats.n_words,
    "echoed_words": lambda stats: 100 * stats.n_echoed_words
    > MAX_REPEAT_PERCENT * stats.n_words,
    "symbols": lambda stats: stats.n_symbols > 0.1 * stats.n_words,
    "shouting": lambda stats: stats.count(string.ascii_uppercase.encode())
    > 0.4 * stats.word_chars,
    "mostly_digits": lambda stats: stats.count(string.digits.encode())
    > 0.5 * stats.word_chars,
    "odd_word_length": lambda stats: not 2 * stats.n_words
    <= stats.word_chars
    <= 15 * stats.n_words,
}


def order_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    measures: Sequence[str] = (),
    sample_size: int = 2_000,
) -> list[str]:
    """Return rule names ordered by rejections per second, profiled on about ``sample_size`` sampled documents.

    Each rule is scored only on rejections of documents that pass all earlier rules, so redundant rules rank lower.
    The ``measures`` are computed for every document regardless, so they are excluded from a rule's cost.
    """
    rule_names = list(rules)
    predicates = list(rules.values())

    def profile_rules(content: bytes) -> tuple[list[bool], list[int]]:
        rejections = []
        costs = []
        precomputed = TextStats(content)
        for name in measures:
            getattr(precomputed, name)
        for predicate in predicates:
            stats = TextStats(content)
            vars(stats).update(vars(precomputed))
            start_ns = time.thread_time_ns()
            rejections.append(bool(predicate(stats)))
            costs.append(time.thread_time_ns() - start_ns)
        return rejections, costs

    sample = materialize(hash_sample(docs.select("doc_id", "text"), sample_size))
    profiles = sample.select(
        map_text(profile_rules, "rejects array<boolean>, costs array<bigint>").alias(
            "trial"
        )
    )
    total_costs = array(
        *(F.sum(col("trial.costs")[index]) for index in range(len(rule_names)))
    )
    outcomes = (
        profiles.groupBy("trial.rejects")
        .agg(F.count("*").alias("n"), total_costs.alias("costs"))
        .collect()
    )

    costs = [
        1 + sum(outcome.costs[index] for outcome in outcomes)
        for index in range(len(rule_names))
    ]
    remaining = sorted(range(len(rule_names)), key=costs.__getitem__)
    ordered_names = []
    while remaining:
        best_index = max(
            remaining,
            key=lambda index: sum(row.n for row in outcomes if row.rejects[index])
            / costs[index],
        )
        outcomes = [outcome for outcome in outcomes if not outcome.rejects[best_index]]
        remaining.remove(best_index)
        ordered_names.append(rule_names[best_index])
    return ordered_names


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    measures: Sequence[str] = (),
    sample_size: int = 2_000,
) -> DataFrame:
    """Apply ``rules`` to each ``(doc_id, text)`` row, ordered by :func:`order_rules`, without shuffling the corpus.

    Returns ``doc_id``, the :class:`TextStats` counts named in ``measures``, ``kept``, ``rejected_by`` and ``row_key``.
    Sampling affects only performance and which failing rule is reported, never which documents are kept.

    Null text is treated as empty, which the default rules reject as too short. Long texts are not truncated. Rows with
    null or duplicate ids are processed normally. Empty input returns no rows, and extra columns are ignored.
    """
    ordered_rules = [
        (name, rules[name]) for name in order_rules(docs, rules, measures, sample_size)
    ]

    def evaluate_rules(content: bytes) -> tuple:
        stats = TextStats(content)
        rejected_by = next(
            (name for name, should_reject in ordered_rules if should_reject(stats)),
            None,
        )
        return (
            *(getattr(stats, name) for name in measures),
            rejected_by is None,
            rejected_by,
        )

    fields = [
        *(f"{name} bigint" for name in measures),
        "kept boolean",
        "rejected_by string",
    ]
    results = docs.select(
        "doc_id",
        map_text(evaluate_rules, ", ".join(fields)).alias("verdict"),
        row_key(),
    )
    return results.select("doc_id", "verdict.*", "row_key")
