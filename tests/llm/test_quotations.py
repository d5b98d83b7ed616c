"""Conversations rebuilt from quotations. All messages are made up."""

from collections import Counter

from touchline.llm.quotations import with_threads

FIELDS = "conv_id long, turn int, role string, text string, root string"


def _threads(spark, messages):
    found = with_threads(spark.createDataFrame([(*m, "x") for m in messages], FIELDS).repartition(3))
    return found.select("conv_id", "turn", "text", "parent_turn", "thread", "depth", "n_linked")


def test_replies_follow_the_message_that_they_quote(spark):
    messages = [
        (1, 0, "a", "Where is the  key?\n\nI looked everywhere."),
        (1, 1, "b", "Something else\nover two lines."),
        (1, 2, "b", "On Monday a wrote:\n> where is\n> the key?\n\nUnder the mat."),
        (1, 3, "a", ">> I looked everywhere.\n> Under the mat.\n\nThanks!"),
        (1, 4, "b", "> > Under the mat.\n> Thanks!\nWelcome."),
        (1, 5, "b", "> Something else over two lines.\nAgreed."),
        (1, 6, "b", "> nobody said this\n\nHm."),
        (2, 0, "a", "> Thanks!\n\nA quotation of another conversation."),
    ]
    found = {(r.conv_id, r.turn): tuple(r)[2:] for r in _threads(spark, messages).collect()}
    assert found == {
        (1, 0): ("Where is the  key?\n\nI looked everywhere.", None, 0, 0, 0),
        (1, 1): ("Something else\nover two lines.", None, 1, 0, 0),
        (1, 2): ("Under the mat.", 0, 0, 1, 1),
        (1, 3): ("Thanks!", 2, 0, 2, 2),
        (1, 4): ("Welcome.", 3, 0, 3, 2),
        (1, 5): ("Agreed.", 1, 1, 1, 1),
        (1, 6): ("Hm.", None, 6, 0, 0),
        (2, 0): ("A quotation of another conversation.", None, 0, 0, 0),
    }
    order = [(r.conv_id, r.turn) for r in _threads(spark, messages).collect()]
    assert order == [(1, 0), (1, 2), (1, 3), (1, 4), (1, 1), (1, 5), (1, 6), (2, 0)]


def test_a_repeated_answer_is_quoted_from_its_latest_message(spark):
    said = {2: "Yes, please.", 70: "Yes, please.", 71: "> Yes, please.\n\nHere you are.", 72: "Yes, please.", 900: "> yes, please.\n\nOnce more?", 901: "> Yes, please.\n\nYes, please."}
    found = {r.turn: (r.parent_turn, r.thread, r.depth) for r in _threads(spark, [(1, turn, "a", text) for turn, text in said.items()]).collect()}
    assert found == {2: (None, 2, 0), 70: (None, 70, 0), 71: (70, 70, 1), 72: (None, 72, 0), 900: (72, 72, 1), 901: (72, 72, 1)}


def test_a_long_chain_of_replies(spark):
    messages = [(1, 0, "a", "message 0")] + [(1, i, "a", f"> message {i - 1}\n\nmessage {i}") for i in range(1, 70)]
    found = {r.turn: (r.text, r.thread, r.depth) for r in _threads(spark, messages).collect()}
    assert found == {i: (f"message {i}", 0, i) for i in range(70)}


def test_odd_messages_are_kept(spark):
    messages = [(None, 0, "a", "hello"), (1, None, "a", "> hello\nwell"), (1, 0, None, None), (1, 1, "a", ""), (1, 1, "a", ""), (1, 2, "a", ">"), (1, 3, "a", "hello"), (1, 4, "a", "> hello\nyes"), (1, 4, "a", "again")]
    found = _threads(spark, messages)
    assert Counter((r.conv_id, r.turn) for r in found.collect()) == Counter((m[0], m[1]) for m in messages)
    assert {(r.text, r.parent_turn) for r in found.where("turn = 4").collect()} == {("yes", 3), ("again", 3)}
    assert _threads(spark, []).count() == 0
