"""PII detection using strict regex formats, extended by bootstrapping from the context patterns of their matches."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    array_position,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    every,
    explode,
    explode_outer,
    flatten,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from creditproof.llm.corpus import row_key
from creditproof.llm.phrases import find_candidate_documents
from creditproof.operators.joins import lookup_join, sparse_join
from creditproof.sources.workspace import write_temp_table

# Strict PII formats. Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_CANDIDATE = "candidate"
# Candidate identifiers: groups of digits, or a token containing a digit or an at sign.
_CANDIDATE_PATTERN = r"(?<![\w.+@/-])(?:[(+]?[0-9][\x20().0-9-]*[0-9](?![\w@]|[./-]\w)|(?=[A-Za-z_.+/-]*+[0-9@])[\w.+@/-]*\w)"
_MIN_CANDIDATE_LENGTH = 6
_SECRET_NAME_PATTERN = r"""(?i)(?:token|secret|password|api[_ -]?key)["']?\s*[:=]"""
_SECRET_PREFIX_PATTERN = _SECRET_NAME_PATTERN + r"""\s*["']?\z"""
# Captures the full quoted string, or else the next token on the line without its trailing punctuation.
_SECRET_VALUE_PATTERN = (
    _SECRET_NAME_PATTERN
    + r"""[=>]*+(?:\s*+["']|[ \t]*+)((?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|[^\s"']*[^\s"'.,;:)\]}])"""
)
_TOKEN_PATTERN = r"[\w\p{L}@](?:[\w\p{L}\p{M}.+@/-]*[\w\p{L}\p{M}])?"
_GAP_AND_TOKEN_PATTERN = rf"\G[^\w\p{{L}}@]*+({_TOKEN_PATTERN})"
# A value never starts or ends mid-word, so any text containing it has the same contiguous sequence of units.
_UNIT_PATTERN = r"[\w\p{L}]++|\S"
_LETTERS_PATTERN = r"\p{L}+"
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT_CHARS = 64
_WILSON_Z = 3.0
_SPAN_KEY = ["row_key", "start", "end"]


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.5,
    generations: int | None = None,
) -> DataFrame:
    """Detect PII spans in each ``(doc_id, text)`` row.

    Valid matches of ``PII_PATTERNS`` are always reported. They seed :func:`bootstrap_labels`, together with values
    assigned to a key such as ``password`` (kind ``secret``) and any ``(kind, value)`` rows in ``seeds``. Every
    occurrence of an accepted identifier is reported unless it overlaps a strict-format match. Seeds and assigned
    values may contain any characters. A plain token (one that is short or has no digit or ``@``) is also accepted
    if a trusted pattern covers at least half of its mentions, a threshold that excludes ordinary words. Kinds in
    ``PII_PATTERNS`` are never propagated to plain tokens.

    Returns one row per input row:
    ``doc_id``, ``row_key`` and ``spans``. Each span has ``kind``, ``start`` and exclusive ``end`` in code points,
    ``by_format`` and ``confidence``. Spans are sorted by kind (``PII_PATTERNS`` kinds first), then by start.

    Null and empty texts have no spans, and long texts are not truncated. Rows with null or duplicate ids are
    processed normally; duplicate rows add no evidence. Empty input returns no rows, and extra columns are ignored.
    """
    mentions = write_temp_table(_extract_mentions(docs))
    seed_values = _extract_assigned_secrets(docs)
    seed_values = (
        seed_values
        if seeds is None
        else seed_values.unionByName(seeds.select("kind", "value"))
    )
    seed_values = write_temp_table(
        seed_values.dropna().filter(trim("value") != "").distinct()
    )
    mentions, accepted = _bootstrap_corpus(
        docs, mentions, seed_values, min_confidence, generations
    )

    discovered = lookup_join(
        mentions.filter(~col("by_format")).drop("kind"), accepted, ["value"]
    )
    spans = (
        mentions.filter("by_format")
        .withColumn("confidence", lit(1.0))
        .unionByName(discovered)
    )
    kind_rank = array_position(
        array_append(lit(list(PII_PATTERNS)), col("kind")), col("kind")
    )
    ranked_span = struct(
        kind_rank,
        struct("kind", "start", "end", "by_format", "confidence").alias("span"),
    )
    spans_by_row = spans.groupBy("row_key").agg(
        sort_array(collect_list(ranked_span))["span"].alias("spans")
    )
    docs_with_spans = docs.select("doc_id", row_key()).join(
        spans_by_row, "row_key", "left"
    )
    return docs_with_spans.select(
        "doc_id", "row_key", coalesce("spans", array()).alias("spans")
    )


def bootstrap_labels(
    edges: DataFrame,
    seeds: DataFrame,
    min_confidence: float,
    generations: int | None = None,
) -> DataFrame:
    """Propagate ``(kind, value)`` seed labels over a ``(pattern, value)`` graph, assigning each a ``confidence``.

    A pattern's confidence is the Wilson lower bound on the fraction of its labeled values that have a given kind,
    with each value weighted by its own confidence. Unlabeled values are not negatives: they reduce confidence only
    when they outnumber the hits enough that RlogF, ``hits / values * log2(hits)``, falls below one. Patterns that
    reach ``min_confidence`` propagate their confidence to all their values, which may then support other patterns.
    Iteration stops when no new value is added, or after ``generations`` iterations if set. Seeds keep their kind,
    and ties resolve to the kind that sorts last alphabetically.
    """
    edges = edges.select(
        "pattern", "value", lit(False).alias("plain"), lit(True).alias("typical")
    )
    return _propagate_labels(edges.distinct(), seeds, min_confidence, generations)[0]


def _propagate_labels(
    edges: DataFrame, seeds: DataFrame, min_confidence: float, generations: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return accepted values and patterns trusted in any iteration. Labels propagate only along ``typical`` edges."""
    edges = write_temp_table(edges)
    patterns = edges.select("pattern").limit(0)
    degrees = write_temp_table(
        edges.groupBy("pattern").agg(count("*").alias("n_values"))
    )
    accepted = write_temp_table(
        _select_best_kinds(seeds.withColumn("confidence", lit(1.0)))
    )
    n_accepted = accepted.count()
    for _ in itertools.count() if generations is None else range(generations):
        scored = _score_patterns(lookup_join(edges, accepted, ["value"]), degrees)
        trusted = write_temp_table(scored.filter(col("confidence") >= min_confidence))
        patterns = patterns.union(trusted.select("pattern"))
        candidates = lookup_join(edges.filter("typical"), trusted, ["pattern"])
        candidates = candidates.filter(
            ~(col("plain") & col("kind").isin(*PII_PATTERNS))
        ).select(*accepted.columns)
        accepted = write_temp_table(
            _select_best_kinds(accepted.unionByName(candidates))
        )
        n_previous = n_accepted
        if (n_accepted := accepted.count()) == n_previous:
            break
    return accepted, patterns


def _bootstrap_corpus(
    docs: DataFrame,
    mentions: DataFrame,
    seed_values: DataFrame,
    min_confidence: float,
    generations: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Bootstrap labels over the corpus and return the relevant mentions and accepted values.

    There are too many plain tokens to materialize, so only those matching accepted values or trusted patterns are
    fetched. They can raise or lower confidence, so propagation restarts from the seeds until no new mentions appear.
    """
    all_seeds = mentions.select("kind", "value").dropna().unionByName(seed_values)
    mentions = mentions.withColumn("plain", lit(False))
    searched_terms = None
    while True:
        accepted, patterns = _propagate_labels(
            _build_edges(mentions), all_seeds, min_confidence, generations
        )
        values = (
            mentions.filter("plain")
            .select("value")
            .distinct()
            .join(accepted, "value", "semi")
        )
        terms = (
            values.union(seed_values.select("value"))
            .unionByName(patterns, allowMissingColumns=True)
            .distinct()
        )
        new_terms = write_temp_table(
            terms if searched_terms is None else terms.subtract(searched_terms)
        )
        searched_terms = terms
        if (
            new_terms.isEmpty()
            or (
                new_mentions := write_temp_table(
                    _find_additional_mentions(docs, new_terms, mentions)
                )
            ).isEmpty()
        ):
            return mentions.drop("plain"), accepted
        mentions = mentions.unionByName(new_mentions)


def _build_edges(mentions: DataFrame) -> DataFrame:
    """Build ``(pattern, value)`` edges, marked ``typical`` unless a ``plain`` value mostly occurs in other contexts."""
    exploded = mentions.select("value", "plain", explode("patterns").alias("pattern"))
    edges = exploded.groupBy("pattern", "value").agg(
        every("plain").alias("plain"), count("*").alias("n")
    )
    value_counts = write_temp_table(mentions.filter("plain").groupBy("value").count())
    is_typical = (~col("plain") | (2 * col("n") >= col("count"))).alias("typical")
    return lookup_join(edges, value_counts, ["value"], "left").select(
        "pattern", "value", "plain", is_typical
    )


def _extract_assigned_secrets(docs: DataFrame) -> DataFrame:
    candidate_docs = docs.filter(col("text").contains("=") | col("text").contains(":"))
    values = explode(regexp_extract_all("text", lit(_SECRET_VALUE_PATTERN), 1))
    return candidate_docs.select(lit("secret").alias("kind"), values.alias("value"))


def _find_additional_mentions(
    docs: DataFrame, search_terms: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Find spans matching a ``value`` or context ``pattern`` in ``search_terms`` that are not yet in ``mentions``."""
    occurrences = write_temp_table(
        _find_value_occurrences(docs, search_terms.select("value").dropna())
    )
    tokens = write_temp_table(
        _find_tokens_in_patterns(docs, search_terms.select("pattern").dropna())
    )
    candidates = occurrences.withColumn("token", lit(False)).unionByName(
        tokens.withColumn("token", lit(True))
    )
    candidates = candidates.withColumns({"by_format": lit(False), "plain": lit(True)})
    is_token = col("token")
    is_new = every(is_token.isNotNull()).over(Window.partitionBy(*_SPAN_KEY))
    has_overlap = when(is_token, _overlaps(~is_token.eqNullSafe(True))).otherwise(
        _overlaps(col("by_format"))
    )
    combined = mentions.unionByName(candidates, allowMissingColumns=True).repartition(
        "row_key"
    )
    return (
        combined.withColumn("added", is_new & ~has_overlap)
        .filter("added")
        .select(*mentions.columns)
    )


def _find_value_occurrences(docs: DataFrame, values: DataFrame) -> DataFrame:
    """Find whole-word occurrences of each ``value``, searching only prefiltered candidate documents."""
    candidate_docs = find_candidate_documents(
        docs,
        values.toDF("phrase"),
        lambda text: regexp_extract_all(text, lit(_UNIT_PATTERN), 0),
    )
    values_by_row = write_temp_table(
        candidate_docs.groupBy("row_key").agg(collect_set("phrase").alias("values"))
    )
    text_value_pairs = _join_texts(docs, values_by_row).select(
        "row_key", "text", explode("values").alias("finder")
    )
    escaped = replace("finder", lit(r"\E"), lit(r"\E\\E\Q"))
    value_regex = concat(lit(r"(?<![\w\p{L}])\Q"), escaped, lit(r"\E(?![\w\p{L}])"))
    match_arrays = text_value_pairs.withColumns(
        {
            "value": regexp_extract_all("text", value_regex, 0),
            "gap": split("text", value_regex),
        }
    )
    return _with_context_patterns(_explode_match_spans(match_arrays)).select(
        *_SPAN_KEY, "value", "patterns"
    )


def _find_tokens_in_patterns(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Find tokens whose context matches any ``pattern``. Other tokens are filtered out in the tokenizing task."""

    def extract_words(text: Column) -> Column:
        # Normalize sigma: its lowercase form depends on the following text, which a context may have truncated.
        return regexp_extract_all(
            replace(lower(text), lit("ς"), lit("σ")), lit(_LETTERS_PATTERN), 0
        )

    sides = transform(
        split("pattern", " ?_ ?"), lambda side: struct(length(side), side.alias("side"))
    )
    phrases = patterns.select(array_max(sides)["side"].alias("phrase")).distinct()
    candidate_keys = write_temp_table(
        find_candidate_documents(docs, phrases, extract_words)
        .select("row_key")
        .distinct()
    )
    # explode_outer avoids an inferred filter, into which the optimizer would duplicate the pattern expressions.
    tokens = _tokenize(_join_texts(docs, candidate_keys)).withColumn(
        "pattern", explode_outer("patterns")
    )
    return sparse_join(tokens, patterns, "pattern").drop("pattern").distinct()


def _join_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    return sparse_join(
        docs.select(row_key(), "text"), candidates, "row_key", store=False
    )


def _tokenize(texts: DataFrame) -> DataFrame:
    """Return every token with its span and context patterns, computed per row without a shuffle."""
    pieces, values = (
        regexp_extract_all("text", lit(_GAP_AND_TOKEN_PATTERN), group)
        for group in (0, 1)
    )
    tokenized = texts.select("row_key", pieces.alias("pieces"), values.alias("value"))
    # Count each piece's length down to 1 to find its end offset; a running sum would copy its array at every step.
    countdown = flatten(
        transform("pieces", lambda piece: sequence(length(piece), lit(1)))
    )
    end_offsets = array_compact(
        transform(
            countdown, lambda n_remaining, index: when(n_remaining == 1, index + 1)
        )
    )
    # Gaps between tokens contain no words, so build the context from neighboring tokens.
    padded = concat(lit(["", ""]), "pieces")
    offsets = {"far_left": -2, "near_left": -1, "near_right": 1, "far_right": 2}
    neighbors = [
        F.slice(padded, 3 + offset, size("pieces")).alias(name)
        for name, offset in offsets.items()
    ]
    tokens = tokenized.select(
        "row_key", inline(arrays_zip("value", end_offsets.alias("end"), *neighbors))
    ).select(
        "row_key",
        (col("end") - length("value")).cast("bigint").alias("start"),
        col("end").cast("bigint"),
        "value",
        concat_ws("", "far_left", "near_left").alias("before"),
        concat_ws("", "near_right", "far_right").alias("after"),
    )
    return _with_context_patterns(tokens).select(*_SPAN_KEY, "value", "patterns")


def _score_patterns(labeled_edges: DataFrame, degrees: DataFrame) -> DataFrame:
    support = labeled_edges.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("hits"), count("*").alias("n")
    )
    hits = col("hits")
    n_labeled = F.sum("n").over(Window.partitionBy("pattern"))
    confidence = _wilson_lower_bound(hits, n_labeled) * least(
        hits / col("n_values") * log2(hits), lit(1.0)
    )
    return support.join(degrees, "pattern").select(
        "pattern", "kind", confidence.alias("confidence")
    )


def _select_best_kinds(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy("value")
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select("value", "best.*")
    )


def _wilson_lower_bound(hits: Column, trials: Column) -> Column:
    margin = _WILSON_Z * sqrt(hits * (trials - hits) / trials + _WILSON_Z**2 / 4)
    return (hits + _WILSON_Z**2 / 2 - margin) / (trials + _WILSON_Z**2)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract valid strict-format matches and candidates that do not overlap them, with their context patterns."""
    finder = col("finder")
    by_format = col("by_format")
    matches = (
        _find_regex_matches(docs)
        .filter(_is_valid_match(finder, col("value")))
        .withColumn("by_format", finder != _CANDIDATE)
    )
    mentions = matches.withColumn("overlaps", _overlaps(by_format)).filter(
        "by_format OR NOT overlaps"
    )
    kind = (
        when(by_format, finder)
        .when(col("before").rlike(_SECRET_PREFIX_PATTERN), "secret")
        .alias("kind")
    )
    return _with_context_patterns(mentions).select(
        "row_key", "start", "end", "value", "by_format", kind, "patterns"
    )


def _overlaps(has_priority: Column) -> Column:
    """Check whether a span overlaps any span in the same document for which ``has_priority`` is true."""
    doc_window = Window.partitionBy("row_key")
    # A match overlaps a candidate if it starts no later and ends after the candidate's start, or starts inside it.
    max_previous_end = F.max(when(has_priority, col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(when(has_priority, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    return coalesce(
        (max_previous_end > col("start")) | (next_start < col("end")), lit(False)
    )


def _find_regex_matches(docs: DataFrame) -> DataFrame:
    """Find all leftmost, non-overlapping matches of each regex, deriving offsets from the text between matches."""

    def build_match_struct(finder: str, pattern: str) -> Column:
        text = (
            when(col("text").contains("@"), col("text"))
            if finder == "email"
            else col("text")
        )
        values = regexp_extract_all(text, lit(pattern), 0)
        return struct(
            lit(finder).alias("finder"),
            values.alias("value"),
            split(text, pattern).alias("gap"),
        )

    match_structs = [
        build_match_struct(*item)
        for item in (PII_PATTERNS | {_CANDIDATE: _CANDIDATE_PATTERN}).items()
    ]
    candidate_docs = docs.filter(col("text").rlike("[0-9@]")).select(row_key(), "text")
    return _explode_match_spans(
        candidate_docs.select("row_key", inline(array(*match_structs)))
    )


def _explode_match_spans(match_arrays: DataFrame) -> DataFrame:
    """Explode each finder's arrays of matches (``value``) and surrounding text (``gap``) into one row per match."""
    match_arrays = match_arrays.filter(size("value") > 0).withColumn(
        "next_gap", F.slice("gap", 2, size("value"))
    )
    exploded = match_arrays.select(
        "row_key", "finder", posexplode(arrays_zip("value", "gap", "next_gap"))
    )
    matches = exploded.filter("col.value IS NOT NULL").select(
        "row_key",
        "finder",
        "pos",
        "col.value",
        (length("col.gap") + length("col.value")).alias("advance"),
        F.right("col.gap", lit(_CONTEXT_CHARS)).alias("before"),
        F.left("col.next_gap", lit(_CONTEXT_CHARS)).alias("after"),
    )
    end = F.sum("advance").over(Window.partitionBy("row_key", "finder").orderBy("pos"))
    spans = matches.distinct().repartition("row_key").withColumn("end", end)
    return spans.withColumn("start", col("end") - length("value"))


def _is_valid_match(finder: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    return (
        when(
            finder == "ip",
            value.rlike(rf"^(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$"),
        )
        .when(
            finder == "card",
            length(digits).between(13, 19) & call_function("luhn_check", digits),
        )
        .when(finder == "phone", length(digits).between(9, 15))
        .when(finder == _CANDIDATE, length(value) >= _MIN_CANDIDATE_LENGTH)
        .otherwise(True)
    )


def _with_context_patterns(matches: DataFrame) -> DataFrame:
    """Add up to four context patterns per mention, such as ``call me _``, ignoring case and punctuation."""
    left, right = (
        regexp_extract_all(lower(side), lit(_LETTERS_PATTERN), 0)
        for side in ("before", "after")
    )
    far_left, near_left = (try_element_at("left", lit(index)) for index in (-2, -1))
    near_right, far_right = (try_element_at("right", lit(index)) for index in (1, 2))
    space = lit(" ")
    patterns = array(
        concat(near_left, lit(" _")),
        concat(far_left, space, near_left, lit(" _")),
        concat(near_left, lit(" _ "), near_right),
        concat(lit("_ "), near_right, space, far_right),
    )
    return matches.withColumns({"left": left, "right": right}).withColumn(
        "patterns", array_compact(patterns)
    )
