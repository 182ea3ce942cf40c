"""Conversations as token ids with a loss mask.

Every turn is START role SEPARATOR text END. The three control marks are
reserved ids after the tokenizer's own, put between separately encoded role and
text, so nothing that a text says can become a control id. Control strings in
texts are escaped too, which keeps the formatted text itself unambiguous: a
backslash goes between ``<`` and ``|``, after any that are there already.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tokens import text_encoder

CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
LEARNED_ROLE = "assistant"
FORMATTED = "conv_id long, turn long, tie long, ids array<int>, loss array<boolean>"
_TURNS_AT_ONCE = 512


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_chat(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row of token ids per row of ``turns`` (conv_id, turn, role, text).

    ``loss`` marks the ids to learn: the texts of the assistant and the END after them. ``tie`` orders
    turns with the same number (by role, then text). Null roles and texts are empty. A conversation is its
    rows in the order of turn, null first, and tie; it may have any number of turns.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        start, separator, end = [np.array([encoder.tokenizer.get_vocab_size() + i]) for i in range(3)]
        for whole in batches:
            for lo in range(0, whole.num_rows, _TURNS_AT_ONCE):
                batch = whole.slice(lo, _TURNS_AT_ONCE)
                roles = batch["role"].to_pylist()
                role_ids, text_ids = (encoder.encode(pa.array([escape(t) for t in batch[name].to_pylist()], pa.string())) for name in ("role", "text"))
                parts = [x for role, text in zip(role_ids, text_ids) for x in (start, role, separator, text, end)]
                ids = np.concatenate(parts)
                ends = np.cumsum([len(x) for x in parts])
                learned = np.array([role == LEARNED_ROLE for role in roles])
                # +1 where a learned text begins, -1 after its END; the running sum is the mask.
                change = np.zeros(len(ids) + 1, np.int8)
                np.add.at(change, ends[2::5][learned], 1)
                np.add.at(change, ends[4::5][learned], -1)
                loss = np.cumsum(change[:-1]) > 0
                offsets = pa.array(np.concatenate([[0], ends[4::5]]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["conv_id"], batch["turn"], batch["tie"], pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(loss))], ["conv_id", "turn", "tie", "ids", "loss"])

    text = {name: F.coalesce(name, F.lit("")) for name in ("role", "text")}
    # The first bytes of role and text in an order-preserving number would not settle all ties; a hash does.
    tie = F.xxhash64(text["role"], text["text"])
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), tie.alias("tie"),
                        text["role"].alias("role"), text["text"].alias("text"))
    return rows.mapInArrow(encode, FORMATTED)


def read_chat(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """The turns in ``formatted``, from nothing but its ids and mask.

    Returns conv_id, turn, tie, role, text, learned (the text under the mask) and formatted_chars (length of
    the turn with its control strings).
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        separator = encoder.tokenizer.get_vocab_size() + 1
        marks = sum(map(len, CONTROLS))
        for whole in batches:
            for lo in range(0, whole.num_rows, _TURNS_AT_ONCE):
                batch = whole.slice(lo, _TURNS_AT_ONCE)
                parts = []
                for ids, loss in zip(batch["ids"], batch["loss"]):
                    ids, loss = ids.values.to_numpy(), ids.values.to_numpy()[loss.values.to_numpy(zero_copy_only=False)]
                    cut = int(np.flatnonzero(ids == separator)[0])
                    parts += [ids[1:cut].tolist(), ids[cut + 1:-1].tolist(), loss[loss < separator - 1].tolist()]
                texts = encoder.decode(parts)
                plain = [unescape(t) for t in texts]
                chars = [len(role) + len(text) + marks for role, text in zip(texts[::3], texts[1::3])]
                yield pa.RecordBatch.from_arrays(
                    [batch["conv_id"], batch["turn"], batch["tie"], *[pa.array(plain[i::3], pa.string()) for i in range(3)], pa.array(chars, pa.int64())],
                    ["conv_id", "turn", "tie", "role", "text", "learned", "formatted_chars"])

    return formatted.mapInArrow(decode, "conv_id long, turn long, tie long, role string, text string, learned string, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation of ``read_chat``: n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars.

    turns_sha256 is of role, newline, text, newline of each turn; loss_sha256 of the learned texts. Turns pass by
    in order and only running digests are kept, so a conversation of any length takes little memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        current, done = None, []

        def closed() -> list:
            return [current[0], current[1], current[2].hexdigest(), current[3], current[4].hexdigest(), current[5]]

        for batch in batches:
            for conv, role, text, learned, chars in zip(*[batch[n].to_pylist() for n in ("conv_id", "role", "text", "learned", "formatted_chars")]):
                if current is None or current[0] != conv:
                    if current is not None:
                        done.append(closed())
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += chars
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
                done = []
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(closed(), types)], names)

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "tie").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
