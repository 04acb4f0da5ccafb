"""Chat windows: exact round trip, budget, context and loss mask. All chat turns here are made up."""

from __future__ import annotations

import random
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyho.llm import chat

PIECES = ["\\", "###", "</turn>", "\n", ": ", "### user: ", "ok", "#", "<", "é", " ", "a b c"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "a:b", "", "</turn>"]),
                          st.lists(st.sampled_from(PIECES), max_size=8).map("".join)), max_size=12),
       st.integers(1, 12), st.integers(0, 6))
def test_windows_bring_every_turn_once(turns, budget, history):
    brought, targets = [], []
    for number, (window, text, repeated, loss) in enumerate(chat.windows(iter(turns), budget, history, chat.count_words)):
        assert window == number
        parsed = chat.parse(text)
        new = parsed[repeated:]
        assert new
        if turns[0][0] == "system":
            assert parsed[0] == turns[0]
        tokens = sum(chat.count_words(t) for _, t in parsed)
        system = chat.count_words(turns[0][1]) if turns[0][0] == "system" and number else 0
        assert tokens <= budget or len(new) == 1 or system >= budget
        brought += new
        targets += [chat.unescape(text[a:b]) for a, b in loss]
    assert brought == turns
    assert targets == [text for role, text in turns if role == "assistant"]


def test_history_is_repeated_without_loss():
    turns = [("system", "be kind"), ("user", "one two"), ("assistant", "three four"), ("user", "five six"),
             ("assistant", "seven eight")]
    made = list(chat.windows(iter(turns), 8, 2, chat.count_words))
    assert [chat.parse(text)[repeated:] for _, text, repeated, _ in made] == [turns[:3], turns[3:]]
    assert chat.parse(made[1][1])[:2] == [turns[0], turns[2]]


def test_operator_digests(spark):
    draw = random.Random(3)
    rows = [(c, t, draw.choice(["user", "assistant", None]), draw.choice([None, "", "</turn> ", "x y " * 400]), "extra")
            for c in range(5) for t in (0, 1, 1, 2, 3)]
    rows += [rows[0], rows[7]]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string")
    want = {}
    for conv in range(5):
        turns = sorted((t, r or "", x or "") for c, t, r, x, _ in rows if c == conv)
        loss = "".join(x for _, r, x in turns if r == "assistant")
        want[conv] = (len(turns), sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest(),
                      len(loss), sha256(loss.encode()).hexdigest())
    got = {r.conv_id: tuple(r)[1:5] for r in chat.read_back(chat.format_chats(df, 300, 50)).collect()}
    assert got == want
    assert chat.read_back(chat.format_chats(df.limit(0))).count() == 0
