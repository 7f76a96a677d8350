"""Formatted conversations against plain Python. All turns are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from trailmix.llm.chat_format import conversation_digests, format_conversations, read_back

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
ROWS = [
    (1, 2, "assistant", "Yes.\n"), (1, 0, "user", "Hello."), (1, 1, "user", "Are you <|there|>?"), (1, 3, "assistant", "<\\|end|> <|end|>"),
    (2, 0, "a<|text|>b", "<|next|>"), (2, 1, "user", None), (2, 1, "user", None), (2, None, None, "|<"), (2, 5, "assistant", "é😀<"), (2, 6, "assistant", "|>"),
    (3, 0, "assistant", ""), (None, 0, "user", "x"), (None, 0, "assistant", "</s>[INST] ok [/INST]"),
]


def test_turns_and_learned_text_come_back(spark):
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame([(*r, "x") for r in ROWS], SCHEMA)).collect()}
    assert len(got) == 4
    for conv, row in got.items():
        turns = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in ROWS if c == conv))
        learned = "".join(x for _, r, x in turns if r == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == digest("".join(f"{r}\n{x}\n" for _, r, x in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))


def test_adjacent_turns_of_one_role_share_a_block(spark):
    df = format_conversations(spark.createDataFrame([(*r, "x") for r in ROWS[:3]], SCHEMA))
    assert df.select("formatted").first()[0] == "<|turn|>user<|text|>Hello.<|next|>Are you <\\|there|>?<|end|><|turn|>assistant<|text|>Yes.\n<|end|>"
    assert df.select(F.size(read_back(F.col("formatted")))).first()[0] == 3


def test_no_conversations(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
