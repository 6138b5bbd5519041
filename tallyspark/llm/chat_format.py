"""Conversations as token ids for training, with a mask of the text to learn.

Each turn is assembled from ids: a reserved id, the encoded role, a reserved id,
the encoded text and a reserved id. Roles and texts are encoded on their own, so
no text can merge with a mark, or produce one. Control strings inside a text are
also escaped, which keeps the written form unambiguous for any later reader:

    <|start_header_id|>role<|end_header_id|>text<|eot_id|>

Positions within the conversation, and those of the loss mask, are prefix sums of
the segments' lengths.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.subword import byte_encoder, tokenizer_file

MODEL = "byte_bpe_50k.json"
MARKS = ("<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>")
# Control strings of common chat templates, escaped wherever they occur in a text.
CONTROLS = (*MARKS, "<|begin_of_text|>", "<|end_of_text|>", "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED = "assistant"
_RESTS = "|".join(re.escape(c[1:]) for c in sorted(CONTROLS, key=len, reverse=True))
PLAIN = re.compile(rf"([<\[])(\\*)(?={_RESTS})")
ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_RESTS})")
ORDER = ("turn", "role", "text")


def escape(text: str) -> str:
    """Puts a backslash after the first character of each control string, and one more where it has some already."""
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def format_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", model: bytes | None = None) -> DataFrame:
    """One row per turn: conversation, turn, role, text, ``ids``, ``formatted``, and token positions in the conversation.

    ``begin`` is the turn's first token, and tokens from ``loss_begin`` up to
    ``loss_end`` are learned: the text of assistant turns. The reserved ids are the
    three after the tokenizer's own. A null role or text counts as empty, and a null
    conversation id is one conversation. Turns with equal numbers follow each other
    by role and text, and repeated rows are turns of their own.
    """
    model = model or tokenizer_file(MODEL)

    def assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(model)
        marks = [np.array([encoder.size + i], dtype=np.uint32) for i in range(len(MARKS))]
        for batch in batches:
            ids, texts, spans = [], [], []
            for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                role_ids, text_ids = encoder.encode(escape(role)), encoder.encode(escape(text))
                ids.append(np.concatenate([marks[0], role_ids, marks[1], text_ids, marks[2]]).astype(np.int32))
                texts.append(f"{MARKS[0]}{escape(role)}{MARKS[1]}{escape(text)}{MARKS[2]}")
                spans.append((len(role_ids) + 2, len(role_ids) + 2 + (len(text_ids) if role == LEARNED else 0)))
            begins, ends = zip(*spans, strict=True) if spans else ((), ())
            added = [pa.array(ids, pa.list_(pa.int32())), pa.array(texts, pa.string()), pa.array(begins, pa.int64()), pa.array(ends, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=["conv", *ORDER, "ids", "formatted", "loss_begin", "loss_end"])

    named = turns.select(
        turns[conv_col].cast("long").alias("conv"),
        turns[turn_col].cast("long").alias("turn"),
        *(F.coalesce(turns[c].cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))),
    )
    rows = named.mapInArrow(assembled, "conv long, turn long, role string, text string, ids array<int>, formatted string, loss_begin long, loss_end long")
    earlier = Window.partitionBy("conv").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("begin", F.coalesce(F.sum(F.size("ids")).over(earlier), F.lit(0)))
    moved = {c: F.col("begin") + F.col(c) for c in ("loss_begin", "loss_end")}
    return placed.withColumns(moved).withColumnsRenamed({"conv": conv_col, "turn": turn_col, "role": role_col, "text": text_col})


def read_turn(ids: np.ndarray, encoder) -> tuple[str, str]:
    """(role, text) of a turn's ids."""
    start, middle, end = np.flatnonzero(ids >= encoder.size)
    return unescape(encoder.decode(ids[start + 1 : middle])), unescape(encoder.decode(ids[middle + 1 : end]))


def conversation_digests(formatted: DataFrame, model: bytes | None = None) -> DataFrame:
    """Reads formatted turns back from their ids and sums up each conversation: its turns, and the text under the loss mask.

    ``formatted`` has the columns that ``format_turns`` gives by default. Turns are
    digested one at a time as they arrive in order, so a conversation of any length needs little memory.
    """
    model = model or tokenizer_file(MODEL)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, now, state = byte_encoder(model), None, None

        def row() -> list:
            return [now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]

        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in batches:
            done = []
            for conv, ids, written, begin, first, last in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv != now:
                    done += [row()] if state else []
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = np.array(ids, dtype=np.int64)
                role, text = read_turn(ids, encoder)
                learned = unescape(encoder.decode(ids[first - begin : last - begin]))
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(written)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*done, strict=True)) or [()] * 6, kinds, strict=True)], names=names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row(), kinds, strict=True)], names=names)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.select("conv_id", "ids", "formatted", "begin", "loss_begin", "loss_end").mapInArrow(digested, schema)
