"""Reconstruct reply trees from quoted message threads and format them as ordered chats with quotes removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    floor,
    get,
    inline,
    instr,
    length,
    lit,
    lower,
    ltrim,
    max_by,
    min_by,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from creditproof.llm.corpus import MAX_ID, text_or_empty
from creditproof.operators.joins import lookup_join, salted_join, salts_needed
from creditproof.operators.ranges import sum_before
from creditproof.operators.rows import latest_per_key
from creditproof.sources.workspace import write_temp_table

_QUOTE_MARKS = "> \t"
_SENTENCE_END = r"[.!?]"
_IGNORED_CHARACTERS = r"[^a-z\p{L}\p{N}.!?]+"
# Matches a quoted line, or the "... wrote:" attribution line that precedes one.
_QUOTE_PATTERN = r"(?md)^(?:[ \t]*+>.*\n?|.*wrote:(?<=\bwrote:)\s*?\n(?=[ \t]*+>))"
_WHITESPACE = " \t\r\n"

_TURNS_PER_BLOCK = 1_024
_CELL_BITS = 12
_MAX_RUN_LENGTH = 1_024
_MESSAGE_KEY = ["thread", "seq"]
_QUOTE_KEY = [*_MESSAGE_KEY, "level"]
_CELL_KEY = ["thread", "block", "cell"]
_RUN_KEY = ["thread", "run"]
# The hash comes first, because sorting is fastest when the leading key is numeric.
_PASSAGE_KEY = ["passage", "thread"]


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each ``(conv_id, turn, role, text)`` row to its parent message and strip quotes from its text.

    Lines starting with ``>`` are quotes, and the number of markers gives the nesting level. Quoted sentences are
    matched against the unquoted text of all earlier messages in the conversation, ignoring case, punctuation and
    line breaks. A quote's origin is the message whose unquoted text it matches in full, falling back to the message
    with the largest overlap. Ties go to the later message. The parent is the origin of the outermost resolvable
    quote, falling back to the previous message. The first reply continues a branch; later replies start new ones.

    Returns one row per distinct message: ``conv_id``, ``turn``, ``role``, ``text``, ``seq`` (sequence number in the
    conversation), ``reply_to`` (the parent's ``seq``), ``quote_level`` (null if linked by order), ``branch`` (the
    ``seq`` of the branch's first message) and ``depth`` (position in the branch).

    Rows are deduplicated. Null turns sort last, and ties on turn are broken by a hash of role and text. Null text
    becomes empty, a null role becomes ``unknown``, and null ids form one conversation. Texts and conversations may
    be of any length. Empty input returns no rows, and extra columns are ignored.
    """
    parsed = write_temp_table(_parse_messages(messages))
    seq_numbers = _number_messages(parsed.select("message"))
    previous_seq = when(col("seq") > 0, col("seq") - 1)
    links = seq_numbers.join(
        _resolve_quote_origins(parsed, seq_numbers), _MESSAGE_KEY, "left"
    )
    links = write_temp_table(
        _with_runs(
            links.withColumn("reply_to", coalesce("origin", previous_seq)).drop(
                "origin"
            )
        )
    )
    positions = links.join(
        _resolve_continuation_runs(links), _RUN_KEY, "left"
    ).withColumns(
        {
            "branch": coalesce("branch", "run"),
            "depth": zeroifnull("depth") + col("seq") - col("run"),
        }
    )
    linked = _select_deduplicated_column(parsed, "text").join(positions, "message")
    return linked.select(
        "message.*", "text", "seq", "reply_to", "quote_level", "branch", "depth"
    ).drop("tie_break")


def format_chats(linked: DataFrame, messages_per_part: int = 64) -> DataFrame:
    """Format the output of :func:`link_replies` as one chat per branch, split into parts of bounded length.

    Returns ``conv_id``, ``branch``, ``part``, ``reply_to`` (the parent of the part's first message), ``turns``,
    ``n_quote_links`` and ``chat`` (the messages in ChatML). Every message is in exactly one part. ChatML markers
    inside a message are sanitised to prevent role spoofing.
    """
    content = regexp_replace(
        concat_ws("\n", "role", "text"), r"<\|(im_start|im_end)\|>", "<$1>"
    )
    rendered = concat(lit("<|im_start|>"), content, lit("<|im_end|>\n")).alias(
        "rendered"
    )
    parts = linked.groupBy(
        "conv_id", "branch", floor(col("depth") / messages_per_part).alias("part")
    ).agg(
        sort_array(collect_list(struct("depth", "turn", "reply_to", rendered))).alias(
            "messages"
        ),
        count("quote_level").alias("n_quote_links"),
    )
    return parts.select(
        "conv_id",
        "branch",
        "part",
        col("messages")[0]["reply_to"].alias("reply_to"),
        col("messages.turn").alias("turns"),
        "n_quote_links",
        array_join("messages.rendered", "").alias("chat"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse rows into a ``message`` key, unquoted ``text`` and hashed ``sentences`` to avoid shuffling quoted text."""
    df = messages.withColumns(
        {"role": coalesce("role", lit("unknown")), "text": text_or_empty()}
    )
    df = df.withColumn("lines", _parse_quote_levels())
    # Struct fields are compared null-safely, so a struct join key preserves null ids and turns.
    message_key = struct(
        "conv_id", "turn", "role", xxhash64("role", "text").alias("tie_break")
    )
    unquoted_text = btrim(regexp_replace("text", _QUOTE_PATTERN, ""), lit(_WHITESPACE))
    return df.select(
        message_key.alias("message"),
        unquoted_text.alias("text"),
        _hash_sentences().alias("sentences"),
    )


def _select_deduplicated_column(parsed: DataFrame, column_name: str) -> DataFrame:
    """Select ``message`` and one other column, deduplicating by message both before and after the shuffle."""
    return latest_per_key(
        parsed.select("message", column_name), ["message"], ["message"]
    )


def _number_messages(keys: DataFrame) -> DataFrame:
    """Assign consecutive ``seq`` numbers to the distinct messages of each ``thread``.

    Threads are partitioned into blocks of turns. Each block is a single cell unless it is skewed, in which case it
    is split into cells by turn and message hash. Messages are sorted only within a cell and offset by cumulative
    counts, so no single task processes a whole large thread or skewed turn. Most threads are a single cell and need
    no offset.
    """
    turn = coalesce("message.turn", lit(MAX_ID))
    tie_break = col("message.tie_break")
    df = keys.withColumns(
        {"thread": struct("message.conv_id"), "block": floor(turn / _TURNS_PER_BLOCK)}
    )
    n_salts = salts_needed(df, ["thread", "block"])
    is_skewed = lit(False) if n_salts is None else n_salts > 1
    cell = when(is_skewed, struct(turn, shiftright(tie_break, 64 - _CELL_BITS)))
    index_in_cell = (
        row_number().over(
            Window.partitionBy(*_CELL_KEY).orderBy(turn, tie_break, "message")
        )
        - 1
    )
    indexed = write_temp_table(
        df.distinct().withColumn("cell", cell).withColumn("place", index_in_cell)
    )

    def count_preceding(order_col: str, *partition_cols: str) -> Column:
        return sum_before(
            "count", Window.partitionBy(*partition_cols).orderBy(order_col)
        )

    blocks = (
        indexed.groupBy("thread", "block")
        .count()
        .withColumn("first", count_preceding("block", "thread"))
        .drop("count")
    )
    cells = indexed.groupBy(*_CELL_KEY).count().join(blocks, ["thread", "block"])
    cells = cells.select(
        *_CELL_KEY,
        (col("first") + count_preceding("cell", "thread", "block")).alias("first"),
    )
    with_offsets = lookup_join(
        indexed, write_temp_table(cells.filter("first > 0")), _CELL_KEY, "left"
    )
    return with_offsets.select(
        "message", "thread", (zeroifnull("first") + col("place")).alias("seq")
    )


def _parse_quote_levels() -> Column:
    """Parse each line into its quote ``level`` (0 if unquoted) and a ``body`` without quote markers or spaces."""

    def parse_line(line: Column) -> Column:
        body = ltrim(line, lit(_QUOTE_MARKS))
        prefix = substring(line, 1, octet_length(line) - octet_length(body))
        return struct(
            length(replace(prefix, lit("\t"))).alias("level"), body.alias("body")
        )

    return transform(
        split(replace(replace("text", lit("\r")), lit(" ")), "\n"), parse_line
    )


def _hash_sentences() -> Column:
    """Split the ``lines`` column into sentences, each with its ``level``, normalised ``passage`` hash and ``weight``.

    ``introduces`` flags sentences in an attribution paragraph, i.e. one that ends in "wrote:".
    """

    def unwrap_line(line: Column, index: Column) -> Column:
        previous_line = get("lines", index - 1)
        is_continuation = (line["level"] == previous_line["level"]) & (
            previous_line["body"] != ""
        )
        paragraph_prefix = concat(lit("\n"), line["level"].cast("string"), lit(":"))
        return when(is_continuation, line["body"]).otherwise(
            concat(paragraph_prefix, line["body"])
        )

    def parse_paragraph(paragraph: Column) -> Column:
        normalised = regexp_replace(
            lower(substr(paragraph, instr(paragraph, ":"))), _IGNORED_CHARACTERS, ""
        )
        level = substring_index(paragraph, ":", 1).cast("int").alias("level")
        is_attribution = paragraph.endswith("wrote:").alias("introduces")
        return transform(
            array_remove(split(normalised, _SENTENCE_END), ""),
            lambda s: struct(
                level,
                xxhash64(s).alias("passage"),
                length(s).alias("weight"),
                is_attribution,
            ),
        )

    paragraphs = split(array_join(transform("lines", unwrap_line), ""), "\n")
    return flatten(transform(array_remove(paragraphs, ""), parse_paragraph))


def _hash_passages() -> Column:
    """Hash ``sentences`` into one ``passage`` per ``level``, plus one for unquoted text excluding attributions."""

    def hash_level(level: Column, sentences: Column) -> Column:
        hashes = F.filter(sentences, lambda sentence: sentence["level"] == level)[
            "passage"
        ]
        return struct(level.alias("level"), xxhash64(hashes).alias("passage"))

    by_level = transform(
        array_distinct("sentences.level"),
        lambda level: hash_level(level, col("sentences")),
    )
    without_attributions = hash_level(
        lit(0), F.filter("sentences", lambda sentence: ~sentence["introduces"])
    )
    return array_union(by_level, array(without_attributions))


def _resolve_quote_origins(parsed: DataFrame, seq_numbers: DataFrame) -> DataFrame:
    """Return the ``origin`` and ``quote_level`` of the outermost resolvable quote for each message that has one."""

    def explode_passages(passages: Column) -> DataFrame:
        numbered = _select_deduplicated_column(
            parsed.withColumn("passages", passages), "passages"
        ).join(seq_numbers, "message")
        return numbered.select(*_MESSAGE_KEY, inline("passages"))

    full_passages = _with_latest_origin(
        write_temp_table(explode_passages(_hash_passages()))
    )
    is_resolved = (
        count("origin").over(Window.partitionBy(*_MESSAGE_KEY).orderBy("level")) > 0
    )
    quotes = write_temp_table(
        full_passages.select(*_QUOTE_KEY, "origin", is_resolved.alias("settled"))
    )
    origins = quotes.filter("origin IS NOT NULL").drop("settled")
    if not (unresolved := quotes.filter("NOT settled")).isEmpty():
        sentences = (
            explode_passages(col("sentences"))
            .groupBy(*_QUOTE_KEY, "passage")
            .agg(F.sum("weight").alias("weight"))
        )
        origins = origins.unionByName(
            _find_best_origins(unresolved, write_temp_table(sentences))
        )
    outermost_origin = min_by("origin", "level").alias("origin")
    return origins.groupBy(*_MESSAGE_KEY).agg(
        outermost_origin, F.min("level").alias("quote_level")
    )


def _with_latest_origin(passages: DataFrame) -> DataFrame:
    """Return the quoted passages with their latest source message (``origin``) and source count (``n_holders``).

    A source is an earlier message that contains the passage unquoted. A window within each block is combined with
    aggregates from preceding blocks, so a passage shared by a whole thread causes neither a pairwise join nor a
    skewed task.
    """
    source_seq = when(col("level") == 0, col("seq"))
    keys = [*_PASSAGE_KEY, "block"]
    df = passages.withColumn("block", floor(col("seq") / _TURNS_PER_BLOCK))
    within_block = (
        Window.partitionBy(*keys)
        .orderBy("seq")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_blocks = (
        Window.partitionBy(*_PASSAGE_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = df.groupBy(*keys).agg(
        F.max(source_seq).alias("last"), count(source_seq).alias("n")
    )
    prior_stats = blocks.select(
        *keys,
        F.max("last").over(prior_blocks).alias("last"),
        F.sum("n").over(prior_blocks).alias("n"),
    )
    origin = coalesce(F.max(source_seq).over(within_block), "last").alias("origin")
    n_sources = (count(source_seq).over(within_block) + zeroifnull("n")).alias(
        "n_holders"
    )
    with_origins = df.join(prior_stats.filter("n > 0"), keys, "left").select(
        *passages.columns, origin, n_sources
    )
    return with_origins.filter("level > 0")


def _find_best_origins(quotes: DataFrame, sentences: DataFrame) -> DataFrame:
    """Find each quote's ``origin``: the earlier message with the highest total weight of matching sentences.

    The latest sources of a quote's least and most frequent sentences give a baseline score. A sentence is joined to
    all its sources only if its weight plus that of all more frequent sentences could beat the baseline. The rest,
    such as footers, are only checked against the resulting candidates. This pruning gives the same result as a full
    pairwise comparison.
    """
    unquoted = sentences.filter("level = 0")
    sources = unquoted.select(*_PASSAGE_KEY, col("seq").alias("origin"))
    quoted = _with_latest_origin(
        unquoted.unionByName(
            sentences.join(quotes.select(*_QUOTE_KEY), _QUOTE_KEY, "semi")
        )
    )
    quoted = write_temp_table(
        quoted.filter("n_holders > 0").withColumnRenamed("origin", "latest")
    )

    def match_sentences(
        candidates: DataFrame, quoted_sentences: DataFrame
    ) -> DataFrame:
        pairs = (
            candidates.select(*_QUOTE_KEY, "origin")
            .distinct()
            .join(quoted_sentences, _QUOTE_KEY)
        )
        return pairs.join(sources, [*_PASSAGE_KEY, "origin"], "semi").select(
            *_QUOTE_KEY, "origin", "weight"
        )

    def select_best(matches: DataFrame) -> DataFrame:
        scores = matches.groupBy(*_QUOTE_KEY, "origin").agg(
            F.sum("weight").alias("weight")
        )
        return scores.groupBy(*_QUOTE_KEY).agg(
            F.max(struct("weight", "origin")).alias("best")
        )

    seed_origins = array(
        *(
            agg_fn("latest", struct("n_holders", "passage"))
            for agg_fn in (min_by, max_by)
        )
    )
    seeds = (
        quoted.groupBy(*_QUOTE_KEY)
        .agg(seed_origins.alias("origins"))
        .withColumn("origin", explode("origins"))
    )
    baselines = write_temp_table(select_best(match_sentences(seeds, quoted)))
    upper_bound = F.sum("weight").over(
        Window.partitionBy(*_QUOTE_KEY).orderBy(desc("n_holders"), desc("passage"))
    )
    can_improve = struct(
        col("reach").alias("weight"), col("latest").alias("origin")
    ) > col("best")
    ranked = write_temp_table(
        quoted.withColumn("reach", upper_bound)
        .join(baselines, _QUOTE_KEY)
        .withColumn("could_win", can_improve)
    )
    candidate_matches = salted_join(
        ranked.filter("could_win"), sources, _PASSAGE_KEY
    ).filter("origin < seq")
    candidate_matches = write_temp_table(
        candidate_matches.select(*_QUOTE_KEY, "origin", "weight")
    )
    best_candidates = select_best(
        candidate_matches.unionByName(
            match_sentences(candidate_matches, ranked.filter("NOT could_win"))
        )
    )
    return (
        baselines.unionByName(best_candidates)
        .groupBy(*_QUOTE_KEY)
        .agg(F.max("best")["origin"].alias("origin"))
    )


def _with_runs(links: DataFrame) -> DataFrame:
    """Add ``run``, the starting ``seq`` of a bounded sequence in which each message replies to the previous one."""
    seq = col("seq")
    is_run_start = (seq % _MAX_RUN_LENGTH == 0) | (col("reply_to") < seq - 1)
    window = Window.partitionBy("thread", floor(seq / _MAX_RUN_LENGTH)).orderBy("seq")
    return links.withColumn("run", F.max(when(is_run_start, seq)).over(window))


def _resolve_continuation_runs(links: DataFrame) -> DataFrame:
    """Return the ``branch`` and starting ``depth`` of each run that is the first reply to another run's last message.

    All other runs start a new branch. Continuation runs are resolved by pointer jumping, which doubles the distance
    covered on each iteration. A branch is a linear chain, so no two runs point to the same ancestor in an iteration
    and the joins have no hot keys.
    """
    heads = (
        links.filter("seq = run")
        .groupBy("thread", col("reply_to").alias("last"))
        .agg(F.min("run").alias("run"))
    )
    tails = links.groupBy("thread", col("run").alias("branch")).agg(
        F.max("seq").alias("last")
    )
    depth = (col("last") - col("branch") + 1).alias("depth")
    pointers = heads.join(tails, ["thread", "last"]).select(
        *_RUN_KEY, "branch", depth, lit(False).alias("done")
    )
    updated_cols = (
        coalesce("further_branch", "branch"),
        col("depth") + zeroifnull("further_depth"),
        coalesce("further_done", lit(True)),
    )
    while not (
        unresolved := (pointers := write_temp_table(pointers)).filter(~col("done"))
    ).isEmpty():
        ancestors = pointers.toDF(
            "thread", "branch", "further_branch", "further_depth", "further_done"
        )
        pointers = pointers.filter("done").union(
            unresolved.join(ancestors, ["thread", "branch"], "left").select(
                *_RUN_KEY, *updated_cols
            )
        )
    return pointers.drop("done")
