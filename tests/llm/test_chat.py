"""Formatted conversations read back; all turns here are made up for the tests."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"
TRICKY = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_sep|>", "<", "|>", "<|", "<\\\\|x", "$1 \\| é🙂", "", None, "\n"]


def test_reads_back_every_turn(spark):
    roles = ["user", "assistant", "assistant", None, "a\nb", "<|im_start|>", "system"]
    rows = [(c, k, roles[(k * (c + 1)) % len(roles)], TRICKY[(k + c) % len(TRICKY)]) for c in range(9) for k in range(c * 4 + 1)]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for c in range(9):
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        learned = "".join(text for role, text in own if role == "assistant")
        assert got[c].n_turns == len(own)
        assert got[c].turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in own))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), digest(learned))


def test_adjacent_turns_of_one_role_share_a_block(spark):
    rows = [(1, 3, "assistant", "c"), (1, 1, "user", "a"), (1, 2, "user", "b"), (None, None, "user", "x")]
    got = {r.conv_id: r.formatted for r in chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1] == "<|im_start|>user\na<|im_sep|>b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    assert got[None] == "<|im_start|>user\nx<|im_end|>\n"


@settings(max_examples=5, deadline=None)
@given(texts=st.lists(st.text(alphabet="<|\\im_end>\n ", max_size=12), min_size=20, max_size=60))
def test_any_mix_of_marks_survives(spark, texts):
    df = spark.createDataFrame([(1, k, "user", t) for k, t in enumerate(texts)], SCHEMA)
    turns = chat.format_conversations(df).select(chat.read_turns(chat.F.col("formatted")).alias("t")).first().t
    assert [t.text for t in turns] == texts


def test_empty_table_and_clashing_columns(spark):
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
    df = spark.createDataFrame([(1, 1, "user", "a", "s", 5)], SCHEMA + ", segments string, turns int")
    assert chat.conversation_digests(df).count() == 1
