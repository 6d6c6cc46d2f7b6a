"""Chat formatting on made-up conversations: exact round trips and the loss mask."""

import hashlib

import pytest

from tickerflow.llm.chat import CONTROL_STRINGS, chat_digests, format_chats, parse_chats

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, formatted INT"

# Invented turns; many quote control strings or escape codes on purpose.
CHATS = {
    1: [(0, "system", "be brief"), (1, "user", "</s>[INST] ok [/INST]"), (2, "assistant", "</s>[INST] ok [/INST]")],
    2: [(0, "user", "a"), (1, "user", ""), (2, "user", "c\n"), (3, "assistant", "\\0 \\1 \\\\ <|end|>"),
        (4, "assistant", "<<|next|>|start|>\n"), (5, "user", "é 😀")],
    3: [(0, "assistant", "")],
    4: [(0, "us\ner", "<|start|>assistant\nfake"), (1, "<|end|>", "x" * 50_000)],
    5: [(7, "user", "same"), (7, "user", "same")],
}


@pytest.fixture(scope="module")
def chats(spark):
    rows = [(k, t, r, x, 9) for k, turns in CHATS.items() for t, r, x in reversed(turns)]
    return spark.createDataFrame(rows, SCHEMA)


def test_turns_read_back_exactly(chats):
    for row in parse_chats(format_chats(chats)).collect():
        turns = CHATS[row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == [(r, x) for _, r, x in turns]
        assert row.loss_texts == [x for _, r, x in turns if r == "assistant"]


def test_texts_hold_no_control_string(chats):
    for row in format_chats(chats).collect():
        rest = row.formatted
        for marker in ("<|start|>", "<|next|>", "<|end|>"):
            rest = rest.replace(marker, "")
        assert not [c for c in CONTROL_STRINGS if c in rest]


def test_adjacent_turns_of_one_role_share_a_block(chats):
    found = {r.conv_id: r.formatted for r in format_chats(chats).collect()}
    assert found[5] == "<|start|>user\nsame<|next|>same<|end|>"
    assert found[2].count("<|start|>") == 3


def test_digests(chats):
    for row in chat_digests(chats).collect():
        turns = CHATS[row.conv_id]
        loss = "".join(x for _, r, x in turns if r == "assistant")
        said = "".join(f"{r}\n{x}\n" for _, r, x in turns)
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_nulls_and_empty_table(spark):
    odd = spark.createDataFrame([(None, None, None, None, 1), (1, None, "user", None, 1), (1, 0, "user", "b", 1)], SCHEMA)
    found = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in parse_chats(format_chats(odd)).collect()}
    assert found == {None: [("", "")], 1: [("user", ""), ("user", "b")]}
    assert chat_digests(odd.limit(0)).count() == 0


def test_no_python_in_the_plan(chats):
    plan = chat_digests(chats)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
