import random

from viewtide.llm.chat import END, TEXT, TURN, escape, format_conversations, open_tokenizer, read_learned, read_turns, unescape

# Invented chat turns, with marks of the template and of others inside.
PIECES = ["hello", " ", "\n", "\n\n ", "<|", "<\\|", "<\\\\|", "|>", TURN, TEXT, END, "<|endoftext|>", "</s>[INST]", "é", "日本", "🙂", "​", "\x00", "a" * 50, "\\", "<"]


def test_escaping_is_reversible():
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choices(PIECES, k=8))
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_round_trip_and_mask(spark):
    rng = random.Random(4)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 6)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "<|end|>", ""]), "".join(rng.choices(PIECES, k=rng.randint(0, 9)))))
    rows += [(100, None, "assistant", "first"), (100, 0, None, None), (None, 0, "user", "x"), (101, 0, "assistant", "long text " * 50_000)]
    shuffled = rng.sample(rows, len(rows))
    found = format_conversations(spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string")).collect()
    tokenizer = open_tokenizer()
    assert len(found) == 63
    for r in found:
        turns = sorted(((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == r.conv_id))
        assert read_turns(tokenizer, r.token_ids) == [(role, text) for _, role, text in turns]
        assert read_learned(tokenizer, r.token_ids, r.loss) == "".join(text for _, role, text in turns if role == "assistant")


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
