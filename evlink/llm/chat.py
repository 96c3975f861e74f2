"""Conversations as training text, with the tokens to learn from marked exactly.

A conversation is rendered whole and encoded once. The spans of its assistant texts, in order, are
then matched with the tokens' spans by binary search. Control strings are tokens of their own, so
no token crosses the edge of a text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlink.llm.tokens import encoder

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROLS = (TURN, TEXT, END)  # ids follow the vocabulary's last, in this order
_SPLIT = re.compile("(" + "|".join(map(re.escape, CONTROLS)) + ")")


def escape(text: str) -> str:
    """A text in which no control string can occur."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> str:
    return "".join(f"{TURN}{escape(role)}{TEXT}{escape(text)}{END}" for role, text in turns)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``render`` was given."""
    turns = [t.split(TEXT) for t in formatted.replace(END, "").split(TURN)[1:]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def encode(formatted: str, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids, and where each token starts in the UTF-8 bytes (one more entry than tokens)."""
    e, ids, sizes = encoder(tokenizer), [], []
    for part in _SPLIT.split(formatted):
        if part in CONTROLS:
            ids.append(np.array([len(e.id_bytes) + CONTROLS.index(part)], np.uint32))
            sizes.append(np.array([len(part)]))
        elif part:
            ids.append(e.encode(part))
            sizes.append(e.id_bytes[ids[-1]])
    return np.concatenate([np.zeros(0, np.uint32), *ids]), np.concatenate([[0], np.cumsum(np.concatenate([[0], *sizes]))[1:]]).astype(np.int64)


def learned_spans(formatted: str, role: str = "assistant") -> np.ndarray:
    """Byte spans of the texts of one role, in order, as (start, end) rows."""
    at, spans, speaker, last = 0, [], None, None
    for part in _SPLIT.split(formatted):
        size = len(part.encode())
        if part not in CONTROLS:
            if last == TURN:
                speaker = part
            elif last == TEXT and speaker == role:
                spans.append((at, at + size))
        elif part == TURN:
            speaker = ""
        last, at = part, at + size
    return np.array(spans, np.int64).reshape(-1, 2)


def format_conversations(conversations: DataFrame, tokenizer: str, role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``ids`` (little-endian unsigned 32-bit)
    and ``loss``, the runs of tokens (first, and one past the last) that hold the texts of ``role``.

    Turns follow their number, then role and text; nulls come first. A null text or role is empty,
    repeated rows are repeated turns, and rows without a conversation id form one conversation. A
    text's backslashes and the openings of control strings are escaped. A conversation is one
    training example and is held in memory by the task that renders it; nothing else is.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("t"),
                                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "t", "role", "text").drop("t")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, turns, done = None, [], []
        for batch in batches:
            for conv, speaker, text in zip(*(c.to_pylist() for c in batch.columns)):
                if turns and conv != now:
                    done.append(_formatted(now, turns, tokenizer, role))
                    turns = []
                    if len(done) == 500:
                        yield _table(done)
                        done = []
                now = conv
                turns.append((speaker, text))
        if turns:
            done.append(_formatted(now, turns, tokenizer, role))
        if done:
            yield _table(done)

    return rows.mapInArrow(work, "conv_id long, formatted string, ids binary, loss array<struct<first: int, last: int>>")


def _formatted(conv: int | None, turns: list[tuple[str, str]], tokenizer: str, role: str) -> tuple:
    formatted = render(turns)
    ids, starts = encode(formatted, tokenizer)
    spans = learned_spans(formatted, escape(role))
    first, last = np.searchsorted(starts, spans[:, 0]), np.searchsorted(starts, spans[:, 1])
    return conv, formatted, ids.astype("<u4").tobytes(), [{"first": int(a), "last": int(b)} for a, b in zip(first, last)]


def _table(done: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], ["conv_id", "formatted", "ids", "loss"])


def read_back(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Digest of formatted conversations, taken from their text and tokens alone: the number and
    hash of the turns, and the length and hash of all text under the loss mask."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer).bytes_of
        for batch in batches:
            out = []
            for conv, text, ids, loss in zip(*(c.to_pylist() for c in batch.columns)):
                turns, ids = parse(text), np.frombuffer(ids, "<u4").tolist()
                learned = "".join(unescape(b"".join(known[i] for i in ids[s["first"]:s["last"]]).decode()) for s in loss)
                all_turns = "".join(f"{r}\n{t}\n" for r, t in turns)
                out.append((conv, len(turns), hashlib.sha256(all_turns.encode()).hexdigest(), len(learned),
                            hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names)

    return formatted.mapInArrow(work, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
