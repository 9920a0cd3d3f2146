"""Tests for quotation linking. All chat messages are synthetic."""

import random
import textwrap
from collections import defaultdict

from pyspark.sql.functions import col, lit

from spokehouse import workspace
from spokehouse.llm.conversations import format_conversations, link_quotations
from spokehouse.llm.jobs import chat_transcripts
from spokehouse.llm.quotes import strip_quoted_lines, extract_quoted_passages
from tests.llm.corpora import random_words
from tests.support import to_multiset, create_df, get_physical_plan, read_rows

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FENCED_CODE_TEXT = "Try:\n```\n>>> 1 + 1\n```"

# Each case is (input text, text with quotes stripped, quoted passages).
PARSE_CASES = [
    (" a > b\r\n", " a > b\r\n", []),
    ("> > deep\n>> down\n> up\n\nmine", "mine", [(2, "deep\ndown"), (1, "up")]),
    (
        "On Monday, Ann wrote:\r\n> one\r\nyes\n\n> two\n\n  no",
        "yes\n\n  no",
        [(1, "one"), (1, "two")],
    ),
    ("She wrote:\nno quote\n> last", "She wrote:\nno quote", [(1, "last")]),
    (f"> how?\n{FENCED_CODE_TEXT}", FENCED_CODE_TEXT, [(1, "how?")]),
    (">", "", [(1, "")]),
    (
        ">" * 5000 + " far\n" + "> line\n" * 20_000,
        "",
        [(5000, "far"), (1, "line\n" * 19_999 + "line")],
    ),
    ("> one" + "\n```open" * 100_000, "```open" + "\n```open" * 99_999, [(1, "one")]),
    (
        "```\n" + "> code\n" * 100_000 + "```",
        "```\n" + "> code\n" * 100_000 + "```",
        [],
    ),
]


def collect_linked_messages(spark, rows, *columns):
    linked_df = link_quotations(create_df(spark, MESSAGES_SCHEMA, rows)).orderBy(
        "conv_id", "position"
    )
    return [tuple(row) for row in linked_df.select(*columns).collect()]


def test_quotes_are_parsed_by_depth(spark):
    texts_df = create_df(spark, "text string", [case[:1] for case in PARSE_CASES])
    parsed_df = texts_df.select(
        "text", strip_quoted_lines(col("text")), extract_quoted_passages(col("text"))
    )
    assert to_multiset(parsed_df) == to_multiset(PARSE_CASES)


def test_links_replies_to_quoted_messages(spark):
    turns = [
        "Where can I park? It is raining.",
        "At the north dock.",
        "> WHERE can i\n> park\nTry the south one.",
        "> > It is raining.\n> At the north dock.\nThat one is full.",
        "> Nobody said this.\n> Or this comes later.\nPardon?",
        "Or this comes later.",
    ]
    rows = [(1, 10 * i, "user", text) for i, text in enumerate(turns)]
    rows.append((2, 99, "user", "> At the north dock.\nAnother conversation."))
    assert collect_linked_messages(
        spark, rows, "turn", "reply_to", "text", "sources.depth", "sources.turn"
    ) == [
        (0, None, turns[0], [], []),
        (10, 0, turns[1], [], []),
        (30, 10, "That one is full.", [1, 2], [10, 0]),
        (40, 30, "Pardon?", [], []),
        (50, 40, turns[5], [], []),
        (20, 0, "Try the south one.", [1], [0]),
        (99, None, "Another conversation.", [], []),
    ]


def test_random_reply_trees_are_ordered_depth_first(spark, many_tasks):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, size in [(None, 9), (1, 1), (2, 6), (3, 120)]:
        bodies = [" ".join(random_words(rng, 12)) + ". Thanks." for _ in range(size)]
        parents = [
            None,
            *(rng.choice([0, i - 1, rng.randrange(i)]) for i in range(1, size)),
        ]
        messages, replies = [bodies[0]], defaultdict(list)
        for turn, parent in list(enumerate(parents))[1:]:
            replies[parent].append(turn)
            quoted = messages[parent].replace(
                bodies[parent], textwrap.fill(bodies[parent], 30)
            )
            messages.append(f"{textwrap.indent(quoted, '> ')}\n{bodies[turn]}")
        rows += [(conv_id, turn, "user", text) for turn, text in enumerate(messages)]
        stack = [0]
        for position in range(size):
            turn = stack.pop()
            stack += reversed(replies[turn])
            expected.append((conv_id, position, turn, parents[turn], bodies[turn]))
    rng.shuffle(rows)
    assert (
        collect_linked_messages(
            spark, rows, "conv_id", "position", "turn", "reply_to", "text"
        )
        == expected
    )


def test_transcript_parts_handle_nulls_ties_and_duplicates(spark):
    rows = [(1, None, None, "last"), (1, 0, "b", "tied"), (1, 1, "a", None)]
    rows += [(1, 0, "a", "hi")] * 2
    messages_df = create_df(spark, MESSAGES_SCHEMA, rows).withColumns(
        {"message": lit(1), "tie": lit(1)}
    )
    parts_df = format_conversations(
        link_quotations(messages_df), "%s: %s|", messages_per_part=3
    )
    assert to_multiset(
        parts_df.select("part", "n_messages", "transcript")
    ) == to_multiset([(0, 3, "a: hi|b: tied|"), (1, 1, "unknown: last|")])


def test_physical_plans_contain_no_python_udfs(spark, monkeypatch):
    plans, original_store = [], workspace._store

    def store_spy(df, path):
        plans.append(get_physical_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(workspace, "_store", store_spy)
    messages_df = create_df(
        spark, MESSAGES_SCHEMA, [(1, 0, "a", "Hello."), (1, 1, "b", "> Hello.\nHi.")]
    )
    plans.append(get_physical_plan(format_conversations(link_quotations(messages_df))))
    assert not any(
        node in plan for plan in plans for node in ("Python", "Pandas", "InArrow")
    )


def test_texts_are_shuffled_once_with_auto_broadcast_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    messages_df = create_df(
        session, MESSAGES_SCHEMA, [(1, 0, "a", "Hello."), (1, 1, "b", "> Hello.\nHi.")]
    )
    assert (
        get_physical_plan(format_conversations(link_quotations(messages_df))).count(
            "Exchange"
        )
        == 1
    )


def test_job_formats_all_conversations(spark, small_data):
    expected = defaultdict(str)
    for row in sorted(
        read_rows(small_data, "conversations"), key=lambda row: row["turn"]
    ):
        expected[
            row["conv_id"]
        ] += f"<|im_start|>{row['role']}\n{row['text']}<|im_end|>\n"
    assert to_multiset(
        chat_transcripts(spark, small_data).select("conv_id", "transcript")
    ) == to_multiset(expected.items())
