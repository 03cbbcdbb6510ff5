"""Test conversation reconstruction from quoted text. All messages are synthetic."""

from tests.llm.corpus import random_words, table, with_clashing_columns
from tests.support import to_sorted_tuples
from wordtide.llm.quotations import link_quotations

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def quote_lines(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_reconstructs_branching_thread_exactly(spark, dice):
    bodies = [
        " ".join(random_words(dice, 30_000 if turn == 89 else 8)) for turn in range(90)
    ]
    parents = [
        None,
        None,
        *range(1, 20),
        *(dice.randrange(turn) for turn in range(21, 90)),
    ]
    messages, paths = [], []
    for turn, parent in enumerate(parents):
        messages.append(
            bodies[turn]
            if parent is None
            else f"Kim wrote:\n{quote_lines(messages[parent])}\n{bodies[turn]}"
        )
        paths.append([turn] if parent is None else [*paths[parent], turn])
    ordered_turns = sorted(range(90), key=lambda turn: (len(paths[turn]), turn))
    expected = [
        (
            turn,
            bodies[turn],
            parent,
            path[0],
            len(path) - 1,
            [t for t in ordered_turns if paths[t][0] == path[0]].index(turn),
        )
        for turn, (parent, path) in enumerate(zip(parents, paths))
    ]
    linked_df = link_quotations(
        table(
            spark,
            [(1, turn, "user", message) for turn, message in enumerate(messages)],
            MESSAGE_SCHEMA,
        )
    )
    assert (
        to_sorted_tuples(
            linked_df, "turn", "text", "replies_to", "conversation", "depth", "position"
        )
        == expected
    )
    assert linked_df.filter("n_linked != depth OR n_quotes != depth").isEmpty()


def test_handles_edge_case_messages(spark):
    rows = [
        (1, 0, "user", "Is it\nready?\n\nThanks"),
        (1, 1, "assistant", "Thanks"),
        (1, 2, "user", ">IS IT   ready?\r\n\r\nYes, as 2 > 1."),
        (1, 2, "user", ">IS IT   ready?\r\n\r\nYes, as 2 > 1."),
        (1, 3, None, " > > is it\n > > ready?\n> thanks"),
        (1, 4, "user", "same time"),
        (1, 4, "user", "> same time\n\n> nobody said this"),
        (1, None, "user", "> Thanks\nundated"),
        (2, 9, "user", "> Thanks\nother thread"),
        (None, 0, "user", None),
        (None, 1, "user", "hello"),
        (None, 2, "user", "one\n\n> hello\n\ntwo"),
    ]
    linked_df = link_quotations(
        with_clashing_columns(
            table(spark, rows, MESSAGE_SCHEMA), "id", "depth", "thread"
        )
    )
    assert to_sorted_tuples(
        linked_df, "conv_id", "turn", "text", "replies_to", "n_quotes", "n_linked"
    ) == [
        (None, 0, "", None, 0, 0),
        (None, 1, "hello", None, 0, 0),
        (None, 2, "one\n\ntwo", 1, 1, 1),
        (1, None, "undated", None, 1, 0),
        (1, 0, "Is it\nready?\n\nThanks", None, 0, 0),
        (1, 1, "Thanks", None, 0, 0),
        (1, 2, "Yes, as 2 > 1.", 0, 1, 1),
        (1, 3, "", 1, 2, 2),
        (1, 4, "", None, 2, 0),
        (1, 4, "same time", None, 0, 0),
        (2, 9, "other thread", None, 1, 0),
    ]
    assert to_sorted_tuples(
        linked_df.filter("conv_id = 1 AND turn IN (1, 3)"), "formatted"
    ) == [
        ("<|im_start|>assistant\nThanks<|im_end|>\n",),
        ("<|im_start|>unknown\n<|im_end|>\n",),
    ]


def test_empty_table_has_no_conversations(spark):
    assert link_quotations(table(spark, [], MESSAGE_SCHEMA)).collect() == []
