"""Test linking replies to their parent messages by quoted text. All messages are synthetic."""

import textwrap
from random import Random

from tests.helpers import row_counts, make_df
from tests.llm.helpers import prose, with_columns_named
from tierhouse.llm.quotations import build_conversations, link_replies

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"

THREAD = [
    ("ann", "The build is red. Does anyone know why it fails on Mondays?\nThanks."),
    (
        "bob",
        "Ann wrote:\r\n> does anyone know why\r\n> it FAILS on Mondays?\r\n\r\nThe cache expires.\r\nThanks.",
    ),
    ("cat", "An unrelated question."),
    (
        "dan",
        "Which cache?\n\nBob wrote:\n\n> Ann wrote:\n> > The build is red.\n>\n> The cache expires.",
    ),
    (
        "eve",
        "> The build is red.\nIt is green here.\n> Thanks.\nYou are welcome, as Ann said:",
    ),
    ("fay", "> Nobody here wrote this.\nA quote from elsewhere."),
]


def test_builds_conversations_from_thread_and_strips_quotes(spark):
    messages = make_df(
        MESSAGES_SCHEMA, *((1, turn, *message) for turn, message in enumerate(THREAD))
    )
    linked = link_replies(with_columns_named(messages, "id", "levels", "position"))
    expected = [
        (0, None, 0),
        (1, 0, 1),
        (2, None, 0),
        (3, 1, 2),
        (4, 0, 0),
        (5, None, 0),
    ]
    assert row_counts(linked.select("turn", "parent_order", "position")) == row_counts(
        expected
    )

    chats = {
        chat.messages[0].role: chat
        for chat in build_conversations(linked, max_turns=2).collect()
    }
    assert list(map(tuple, chats["ann"].messages)) == [
        THREAD[0],
        ("bob", "The cache expires.\nThanks."),
    ]
    assert (chats["dan"].part, chats["dan"].messages[0].content) == (1, "Which cache?")
    assert (
        chats["eve"].messages[0].content
        == "It is green here.\n\nYou are welcome, as Ann said:"
    )
    assert (
        chats["eve"].branches_from
        == chats["ann"].conversation_id
        == chats["dan"].conversation_id
    )


def test_reconstructs_random_reply_trees_and_long_chain(spark):
    rng = Random(1)
    parents = [
        None,
        *range(69),
        *(rng.choice([None, *range(turn)]) for turn in range(70, 200)),
    ]
    rows, positions, seen_parents = [], [], set()
    for turn, parent in enumerate(parents):
        quote = (
            ""
            if parent is None
            else textwrap.indent(textwrap.fill(prose(parent, 25), 30), "> ")
        )
        rows += [
            (conv_id, turn, "someone", f"{quote}\n{prose(turn, 25)}")
            for conv_id in (1, 2)
        ]
        positions.append(
            0 if parent is None or parent in seen_parents else positions[parent] + 1
        )
        seen_parents.add(parent)
    actual = link_replies(make_df(MESSAGES_SCHEMA, *rows)).select(
        "turn", "text", "parent_order", "position"
    )
    assert row_counts(actual) == row_counts(
        [(turn, prose(turn, 25), parents[turn], positions[turn]) for turn in range(200)]
        * 2
    )


def test_handles_nulls_duplicates_long_text_and_empty_input(spark):
    long_text = prose(1, 100_000)
    reply = (None, 1, "a", textwrap.indent(long_text, ">"))
    rows = [
        (None, None, None, long_text),
        reply,
        reply,
        (2, 1, "a", None),
        (2, 1, "b", ""),
    ]
    actual = link_replies(make_df(MESSAGES_SCHEMA, *rows)).select(
        "conv_id", "turn", "text", "position", "copies"
    )
    assert row_counts(actual) == row_counts(
        [
            (None, None, long_text, 0, 1),
            (None, 1, "", 1, 2),
            (2, 1, "", 0, 1),
            (2, 1, "", 0, 1),
        ]
    )
    assert build_conversations(link_replies(make_df(MESSAGES_SCHEMA))).isEmpty()


def test_mutual_quotes_in_same_turn_do_not_create_cycle(spark):
    linked = link_replies(
        make_df(
            MESSAGES_SCHEMA,
            (1, 1, "a", "> Pong.\nPing."),
            (1, 1, "b", "> Ping.\nPong."),
        )
    )
    assert row_counts(linked.select("position")) == row_counts([(0,), (1,)])
