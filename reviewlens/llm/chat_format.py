"""Render conversations for training, with a mask over the tokens that the model should learn.

A conversation becomes one text::

    <|im_start|>role<|im_sep|>text<|im_end|><|im_start|>role<|im_sep|>text<|im_end|>

It is encoded once. The spans of the assistant's texts and the offsets of the tokens are both
sorted, so a binary search finds the span of every token. The markers are special tokens, which
nothing merges with, so tokens and spans share their borders exactly.

Control strings inside roles and texts are escaped with a backslash after their first character;
those that already have backslashes there get one more, which makes the escape reversible.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache
from hashlib import sha256
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.processors import ByteLevel

START, SEPARATOR, END = MARKERS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
# Strings that steer models in widespread chat templates.
CONTROL_STRINGS = (*MARKERS, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_ESCAPABLE = re.compile("|".join(f"(?<={re.escape(c[0])})" + r"\\*" + f"(?={re.escape(c[1:])})" for c in CONTROL_STRINGS))
_TURN = re.compile("(.*?)".join(map(re.escape, MARKERS)), re.DOTALL)


def escape(text: str) -> str:
    return _ESCAPABLE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPABLE.sub(lambda m: m[0][1:], text)


class Formatted(NamedTuple):
    text: str
    ids: np.ndarray
    learned: np.ndarray


@cache
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.add_special_tokens(list(MARKERS))
    tokenizer.post_processor = ByteLevel(trim_offsets=False)
    return tokenizer


def format_turns(turns: Iterable[tuple[str, str]], tokenizer: Tokenizer, learn: str = "assistant") -> Formatted:
    """The rendered text, its token ids, and for each token whether it belongs to a ``learn`` turn."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        if role == learn and body:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    rendered = "".join(parts)
    encoding = tokenizer.encode(rendered, add_special_tokens=False)
    token_starts = np.fromiter((a for a, _ in encoding.offsets), np.int64, len(encoding))
    span = np.searchsorted(np.array(starts, np.int64), token_starts, side="right") - 1
    limits = np.array([*ends, 0], np.int64)  # the last one is for tokens before all spans
    return Formatted(rendered, np.array(encoding.ids, np.int32), token_starts < limits[span])


def format_conversations(
    turns: DataFrame, tokenizer_path: str, learn: str = "assistant",
    conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, ids, learned``.

    Turns stand in ascending order, those without a number first; rows with the same number are
    ordered by role and text, and repeated rows are all kept. A null role or text counts as empty.
    An empty table gives no rows; other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    @F.pandas_udf("formatted string, ids array<int>, learned array<boolean>")
    def rendered(conversations: pd.Series) -> pd.DataFrame:
        tokenizer = _tokenizer(tokenizer_json)
        done = [format_turns(((t["role"], t["text"]) for t in turns), tokenizer, learn) for turns in conversations]
        return pd.DataFrame(done, columns=["formatted", "ids", "learned"])

    turn = F.struct(
        F.col(turn_col).alias("turn"),
        *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))),
    )
    grouped = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", rendered("turns").alias("made")).select("conv_id", "made.*")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def read_learned(ids: np.ndarray, learned: np.ndarray, tokenizer: Tokenizer) -> list[str]:
    """The text of every unbroken run of learned tokens, decoded from the ids."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.asarray(learned, np.int8), [0]])))
    return [
        unescape(tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False))
        for a, b in zip(edges[::2], edges[1::2], strict=True)
    ]


def conversation_digests(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """What can be read back from formatted conversations: ``conv_id, n_turns, turns_sha256,
    loss_chars, loss_sha256, formatted_chars``. Digests are of UTF-8 text: each turn's role and
    text, both followed by a line end; and all learned text in order."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digests(texts: pd.Series, ids: pd.Series, learned: pd.Series) -> pd.DataFrame:
        rows = []
        for text, numbers, mask in zip(texts, ids, learned, strict=True):
            turns = read_turns(text)
            loss = "".join(read_learned(numbers, mask, _tokenizer(tokenizer_json)))
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((len(turns), sha256(said.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", digests("formatted", "ids", "learned").alias("d")).select("conv_id", "d.*")
