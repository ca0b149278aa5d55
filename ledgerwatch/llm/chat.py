"""Chat formatting: conversations as one training text each, with a loss mask.

A turn reads `<|im_start|>role<|im_sep|>text<|im_end|>`.  Control strings inside a
role or text get a backslash after their first character (one more if they have
some already), so that no text can open or close a turn, and reading takes it out
again.  The mask covers the texts of the assistant and nothing between them.

The texts of many conversations are assembled at once: segment lengths give
cumulative offsets, and headers and contents are scattered into one buffer, which
becomes an Arrow column as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import sliced

OPEN, MIDDLE, CLOSE = b"<|im_start|>", b"<|im_sep|>", b"<|im_end|>"
#: What follows `<` or `[` in the control strings of this template and of other common ones.
CONTROL = r"\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>"
LEARNED_ROLE = "assistant"


def escaped(values: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(values, ""), rf"([<\[])(\\*(?:{CONTROL}))", r"\1\\\2")


def scatter(out: np.ndarray, values: pa.Array, at: np.ndarray, size: np.ndarray) -> None:
    """Copy each string to its place in the buffer."""
    offsets = np.frombuffer(values.buffers()[1], dtype=np.int32)[values.offset:][: len(values) + 1]
    if len(values) and offsets[-1] > offsets[0]:
        source = np.frombuffer(values.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
        out[np.repeat(at - (offsets[:-1] - offsets[0]), size) + np.arange(len(source))] = source


def assembled(turns: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """Formatted texts and loss spans (start and stop byte) of conversations."""
    flat, count = turns.flatten(), pc.list_value_length(turns).to_numpy(zero_copy_only=False).astype(np.int64)
    roles, texts = escaped(flat.field("role")), escaped(flat.field("text"))
    role_size, text_size = (pc.binary_length(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (roles, texts))
    size = role_size + text_size + len(OPEN) + len(MIDDLE) + len(CLOSE)
    ends = np.cumsum(size)
    start = ends - size
    role_at = start + len(OPEN)
    text_at = role_at + role_size + len(MIDDLE)
    out = np.empty(int(size.sum()), dtype=np.uint8)
    for mark, at in ((OPEN, start), (MIDDLE, role_at + role_size), (CLOSE, text_at + text_size)):
        out[at[:, None] + np.arange(len(mark))] = np.frombuffer(mark, dtype=np.uint8)
    scatter(out, roles, role_at, role_size)
    scatter(out, texts, text_at, text_size)
    row = np.concatenate([[0], np.cumsum(count)])
    bounds = np.concatenate([[0], ends])[row].astype(np.int32)
    formatted = pa.StringArray.from_buffers(len(count), pa.py_buffer(bounds), pa.py_buffer(out))
    learned = pc.fill_null(pc.equal(flat.field("role"), LEARNED_ROLE), False).to_numpy(zero_copy_only=False)
    first = np.repeat(bounds[:-1], count)
    spans = pa.StructArray.from_arrays([pa.array((x - first)[learned].astype(np.int32)) for x in (text_at, text_at + text_size)],
                                       ["start", "stop"])
    before = np.concatenate([[0], np.cumsum(learned)])[row].astype(np.int32)
    return formatted, pa.ListArray.from_arrays(pa.array(before), spans)


def formatted(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted (the text) and loss (spans as start and stop byte).

    Turns are ordered by `turn`; rows of the same turn follow by role and text, and
    repeated rows all stay.  A missing role or text is empty.  Rows without a
    conv_id make one conversation.  Other columns are ignored.
    """
    whole = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch["turns"]
            size = pc.fill_null(pc.binary_length(turns.flatten().field("text")), 0).to_numpy(zero_copy_only=False)
            last = np.cumsum(pc.list_value_length(turns).to_numpy(zero_copy_only=False))
            reach = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], last])]
            for part in sliced(batch, np.diff(reach)):
                yield pa.RecordBatch.from_arrays([part["conv_id"], *assembled(part["turns"])],
                                                 names=["conv_id", "formatted", "loss"])

    return whole.mapInArrow(assemble, "conv_id long, formatted string, loss array<struct<start: int, stop: int>>")


def unescaped(text: F.Column) -> F.Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{CONTROL}))", "$1$2")


def parsed(formatted_rows: DataFrame) -> DataFrame:
    """The rows with what their formatted texts say: turns (role and text) and learned (the text under the mask)."""
    def turn(part: F.Column) -> F.Column:
        sides = F.split(part, MIDDLE.decode().replace("|", r"\|"), 2)
        return F.struct(unescaped(sides[0]).alias("role"), unescaped(sides[1]).alias("text"))

    marks = (OPEN.decode(), CLOSE.decode())
    body = F.expr(f"substring(formatted, {len(OPEN) + 1}, length(formatted) - {len(OPEN) + len(CLOSE)})")
    parts = F.split(body, (marks[1] + marks[0]).replace("|", r"\|"))
    raw = F.encode("formatted", "UTF-8")
    span = lambda s: unescaped(F.decode(F.substring(raw, s["start"] + 1, s["stop"] - s["start"]), "UTF-8"))
    return formatted_rows.withColumns({"turns": F.transform(parts, turn), "learned": F.array_join(F.transform("loss", span), "")})
