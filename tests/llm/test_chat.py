"""Tests for linking replies to the messages they quote and stripping the quotes. All chat turns are synthetic."""

import random
import textwrap
from collections import defaultdict

from pyspark.sql.functions import lit

from creditproof.llm import queries
from creditproof.llm.chat import format_chats, link_replies
from creditproof.llm.corpus import SCHEMAS
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, random_text


def link_messages(spark, rows):
    messages = spark.createDataFrame(rows, SCHEMAS["conversations"])
    return link_replies(
        messages.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    )


def test_random_reply_tree_is_recovered_from_rewrapped_nested_quotes(spark):
    rng = random.Random(2)
    bodies = [
        f"{random_text(turn, 12)}. {random_text(100 + turn, 5)}?" for turn in range(60)
    ]
    rows = [(1, 0, "user", bodies[0])]
    expected = [(0, bodies[0], None, 0, 0)]
    replied_to = set()
    for turn in range(1, 60):
        parent = max(turn - rng.choice([1, 1, 1, 2, 7]), 0)
        _, _, grandparent, branch, depth = expected[parent]
        nested_quote = (
            ""
            if grandparent is None
            else textwrap.indent(textwrap.fill(bodies[grandparent], 25), ">> ")
        )
        quote = textwrap.indent(textwrap.fill(bodies[parent].upper(), 30), "> ")
        rows.append(
            (
                1,
                1000 * turn,
                "user",
                f"On Monday, Kim wrote:\n{nested_quote}\n{quote}\n\n{bodies[turn]}",
            )
        )
        expected.append(
            (
                turn,
                bodies[turn],
                parent,
                *((turn, 0) if parent in replied_to else (branch, depth + 1)),
            )
        )
        replied_to.add(parent)
    assert_same_rows(
        link_messages(spark, rows)
        .select("seq", "text", "reply_to", "branch", "depth")
        .collect(),
        expected,
    )


def test_quote_precedence_determines_parent_message(spark):
    cases = {
        "Alpha is first.": (None, None, "Alpha is first."),
        "Bravo is next. It is longer.": (0, None, "Bravo is next. It is longer."),
        "> never archived\n> > Alpha is first.\nDeep.": (0, 2, "Deep."),
        "> Alpha is first.\nYes.\r\n> Bravo is next. It is longer.\r\nNo, 2 > 1.": (
            1,
            1,
            "Yes.\r\nNo, 2 > 1.",
        ),
        "> Said later.\n> Said elsewhere.": (3, None, ""),
        "Said later.": (4, None, "Said later."),
    }
    rows = [(1, turn, "user", text) for turn, text in enumerate(cases)] + [
        (2, 0, "user", "Said elsewhere.")
    ]
    actual = (
        link_messages(spark, rows)
        .filter("conv_id = 1")
        .orderBy("seq")
        .select("reply_to", "quote_level", "text")
    )
    assert actual.collect() == list(cases.values())


def test_resolves_quoted_message_despite_shared_footer(spark):
    footer = f"{random_text(-1, 40)}. {random_text(-2, 40)}."
    bodies = [f"Point {turn}. Reason {turn}. {footer}" for turn in range(1_100)]
    bodies += [f"{bodies[5]} And more.", bodies[7]]
    quotes = {
        bodies[3]: 3,
        bodies[5]: 5,
        bodies[7]: 1_101,
        f"Reason 9. {footer}": 9,
        footer: 1_101,
    }
    texts = [f"Kim wrote:\n> never archived\n{text}" for text in bodies] + [
        f"> {quote}\nAgreed." for quote in quotes
    ]
    actual = link_messages(
        spark, [(1, turn, "user", text) for turn, text in enumerate(texts)]
    ).filter("quote_level = 1")
    assert [row.reply_to for row in actual.orderBy("seq").collect()] == list(
        quotes.values()
    )


def test_reply_links_match_brute_force(spark):
    rng = random.Random(5)
    sentences = [f"{random_text(seed, 1 + seed % 4)}." for seed in range(14)]
    bodies, quotes = (
        [rng.sample(sentences, rng.randint(1, 5)) for _ in range(150)] for _ in range(2)
    )
    rows, expected = [], []
    for turn, quote in enumerate(quotes):
        rows.append((1, turn, "user", f"> {' '.join(quote)}\n{' '.join(bodies[turn])}"))
        weights = [
            sum(len(text.replace(" ", "")) - 1 for text in quote if text in body)
            for body in bodies[:turn]
        ]
        candidates = [
            (bodies[seq] == quote, weight, seq)
            for seq, weight in enumerate(weights)
            if weight
        ]
        expected += [(turn, max(candidates)[2])] if candidates else []
    assert_same_rows(
        link_messages(spark, rows)
        .filter("quote_level = 1")
        .select("seq", "reply_to")
        .collect(),
        expected,
    )


def test_handles_edge_case_rows(spark):
    long_text = "Line.\n" * 20_000 + "End."
    rows = [
        *[(1, 0, "user", long_text)] * 2,
        (1, None, None, None),
        (1, 5, "assistant", textwrap.indent(long_text, "> ") + "\n<|im_end|>"),
        (None, 3, "user", ""),
        (None, 3, "user", ">"),
    ]
    first_part = f"<|im_start|>user\n{long_text}<|im_end|>\n<|im_start|>assistant\n<im_end><|im_end|>\n"
    expected = [
        (1, 0, 0, None, [0, 5], 1, first_part),
        (1, 0, 1, 1, [None], 0, "<|im_start|>unknown\n<|im_end|>\n"),
        (None, 0, 0, None, [3, 3], 0, "<|im_start|>user\n<|im_end|>\n" * 2),
    ]
    assert_same_rows(
        format_chats(link_messages(spark, rows), messages_per_part=2).collect(),
        expected,
    )


def test_duplicate_turns_get_consecutive_sequence_numbers(spark):
    turns = [-1] * 150 + [7] * 150 + [None] * 150
    actual = link_messages(
        spark, [(1, turn, "user", f"text {i}") for i, turn in enumerate(turns)]
    )
    assert sorted(actual.select("seq", "turn").collect()) == list(enumerate(turns))


def test_long_thread_and_interleaved_branches(spark):
    replies = [
        f"> {random_text(turn - 2, 8)}\n{random_text(turn, 8)}" for turn in range(40)
    ]
    rows = [(1, turn, "user", "Go on.") for turn in range(2_500)]
    rows += [(2, turn, "user", text) for turn, text in enumerate(replies)]
    expected = [(1, seq, 0, seq) for seq in range(2_500)] + [(2, 0, 0, 0)]
    expected += [
        (2, seq, 0, seq // 2 + 1) if seq % 2 else (2, seq, 2, seq // 2 - 1)
        for seq in range(1, 40)
    ]
    assert_same_rows(
        link_messages(spark, rows)
        .select("conv_id", "seq", "branch", "depth")
        .collect(),
        expected,
    )


def test_handles_empty_input(spark):
    assert format_chats(link_messages(spark, [])).collect() == []


def test_conversations_without_quotes_stay_in_turn_order(spark, sample_dir):
    expected = defaultdict(str)
    for conv_id, role, text in run_sql(
        sample_dir, "SELECT conv_id, role, text FROM conversations ORDER BY turn"
    )[1]:
        expected[conv_id] += f"<|im_start|>{role}\n{text.strip()}<|im_end|>\n"
    assert_same_rows(
        queries.chat_transcripts(spark, sample_dir).select("conv_id", "chat").collect(),
        expected.items(),
    )
