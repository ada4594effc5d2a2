"""Render conversations with a chat template, encode them and mask what to learn.

A whole conversation is rendered and encoded once, with the character offsets
of its tokens.  The sorted spans of the assistant's texts are then found among
the sorted token offsets by binary search, which gives the loss mask.

The template is `<|turn|>role<|text|>text<|end|>` for each turn.  These three
marks are single tokens, so no token reaches over the edge of a text.  Where a
role or text itself says `<|`, a backslash goes in between (`<\\|`; one more if
there are some already), which `unescape` takes out again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
FORMATTED = "conv_id long, formatted string, token_ids array<int>, loss array<boolean>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, with the sorted spans of the texts to learn."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        begin = at + len(head)
        if role == LEARNED_ROLE:
            spans.append((begin, begin + len(body)))
        parts += [head, body, END]
        at = begin + len(body) + len(END)
    return "".join(parts), spans


def open_tokenizer(folder: str | None = None):
    """The byte-level tokenizer of `folder` (default: TOKENIZER_DIR) with the template's marks as tokens."""
    from tokenizers import AddedToken, Tokenizer, processors

    tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.add_tokens([AddedToken(mark, normalized=False) for mark in (TURN, TEXT, END)])
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def loss_mask(starts: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for the tokens that begin within one of the sorted spans; `starts` are the tokens' first characters."""
    mask = np.zeros(len(starts), bool)
    edges = np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2))
    for first, last in edges:
        mask[first:last] = True
    return mask


def format_conversations(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(conv_id, formatted, token_ids, loss) for each conversation of `conversations` (conv_id, turn, role, text).

    Rows go by turn, then role, then text; null turns come first.  Null roles
    and texts count as empty; repeated rows are repeated turns.  Rows without
    a conv_id make up one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = open_tokenizer(tokenizer_dir)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                rendered = [render([(t["role"], t["text"]) for t in turns]) for turns in part["turns"]]
                coded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                masks = [loss_mask(np.array([o[0] for o in c.offsets], np.int64), spans) for c, (_, spans) in zip(coded, rendered)]
                yield pd.DataFrame({"conv_id": part["conv_id"].array, "formatted": [t for t, _ in rendered], "token_ids": [c.ids for c in coded], "loss": masks})

    return whole.mapInPandas(encode, FORMATTED)


def read_turns(tokenizer, token_ids: list[int]) -> list[tuple[str, str]]:
    """The (role, text) turns that the tokens spell."""
    marks = {tokenizer.token_to_id(m): m for m in (TURN, TEXT, END)}
    turns, role, begin = [], "", 0
    for at, token in enumerate(token_ids):
        if token in marks:
            said = unescape(tokenizer.decode(token_ids[begin:at], skip_special_tokens=False)) if at > begin else ""
            if marks[token] == TEXT:
                role = said
            elif marks[token] == END:
                turns.append((role, said))
            begin = at + 1
    return turns


def read_learned(tokenizer, token_ids: list[int], loss: list[bool]) -> str:
    """All text under the loss mask, unescaped, run by run."""
    edges = np.flatnonzero(np.diff(np.r_[0, np.asarray(loss, np.int8), 0]))
    return "".join(unescape(tokenizer.decode(token_ids[a:b], skip_special_tokens=False)) for a, b in edges.reshape(-1, 2))
