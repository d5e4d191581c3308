"""Conversations read back from their formatted output. All chats are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from proofsheet.llm.chat_format import CONTROL, Spans, format_conversations, read_back, read_turns, tagged_turns

HARD = "\\a</s>[INST] <s>user\nno</s>\n<</s> \\\\ <|im_start|>"
PIECES = st.lists(st.sampled_from([*CONTROL, "\\", "a", "\n", "<", "/", "s>", "\u00e9"])).map("".join)


@given(st.lists(st.tuples(PIECES, PIECES)))
def test_turns_survive_the_template(turns):
    out = tagged_turns(turns)
    assert read_turns(out) == turns
    assert out.count("</s>") == len(turns)


def test_read_back(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", HARD), (2, 1, "assistant", None), (2, 0, None, "x"), (None, 5, "tool", ""),
            (1, 1, "assistant", HARD), (3, None, "assistant", "A"), *[(9, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(70)]]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    assert {r.conv_id: r for r in read_back(format_conversations(turns, turns_alone=True)).collect()} == got
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    chats = {}
    for conv, turn, role, text in rows:
        chats.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    assert got.keys() == chats.keys()
    for conv, own in chats.items():
        own.sort()
        loss = "".join(t for _, r, t in own if r == "assistant")
        assert got[conv][1:] == (len(own), sha("".join(f"{r}\n{t}\n" for _, r, t in own)), len(loss), sha(loss),
                                 len(tagged_turns([x[1:] for x in own])))
    assert read_back(format_conversations(turns.limit(0))).count() == 0


def test_template_that_rewrites_history():
    upper_last = lambda turns: "".join(f"[{r}] {t}\n" for r, t in turns[:-1]) + "".join(f"[{r}] {t.upper()}!\n" for r, t in turns[-1:])
    spans = Spans(upper_last)
    assert [spans.add(("user", t))[2] for t in ("one", "two")] == [False, True]
    spans = Spans(tagged_turns)
    assert not any(spans.add(("user", t))[2] for t in ("one", "two", "three"))


def test_template_that_looks_far_back(spark):
    def numbered(turns):
        assert turns[0][0] == "system"
        return "".join(f"<{i} of {turns[0][1]}, {role}, {len(text)}>{text}</{i}>\n" for i, (role, text) in enumerate(turns))

    chat = [("system", "rules"), *[(("user", "assistant")[i % 2], "word " * i) for i in range(39)]]
    table = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(chat)], "conv_id long, turn int, role string, text string")
    rows = format_conversations(table, numbered).collect()
    assert "".join(r.formatted for r in rows) == numbered(chat)
    assert [r.formatted[r.loss_start:r.loss_end] for r in rows if r.loss_start is not None] == [t for r, t in chat if r == "assistant"]
    assert not any(r.rewrites_history for r in rows)
    last_20 = format_conversations(table, lambda turns: tagged_turns(turns[-20:])).collect()
    assert [r.rewrites_history for r in last_20] == [False] * 20 + [True] * 20


def test_template_that_does_not_format_turns_alone():
    # Changes its first turn once there are 40.
    late = lambda turns: ("changed" if len(turns) >= 40 else "") + tagged_turns(turns)
    for length, template in ((39, late), (60, tagged_turns)):
        spans = Spans(template, turns_alone=True)
        for i in range(length):
            spans.add(("user", f"turn {i}"))
        spans.finish()
    spans = Spans(late, turns_alone=True)
    for i in range(50):
        spans.add(("user", f"turn {i}"))
    with pytest.raises(ValueError, match="alone"):
        spans.finish()
