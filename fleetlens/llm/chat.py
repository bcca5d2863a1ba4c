"""Format conversations as training text with a loss mask, assembled column-wise.

A turn becomes ``<|im_start|>role``, a newline, its text and ``<|im_end|>`` with a
newline. Inside roles and texts every ``<|`` is written ``<\\|`` (and ``<\\|`` as
``<\\\\|``, and so on), so markers never occur in content and reading back restores
it exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import text_buffer

OPEN, BREAK, CLOSE, ROLE_BREAK = "<|im_start|>", "\n", "<|im_end|>\n", "<|nl|>"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
FORMATTED = "conv_id long, formatted string, n_turns long, loss_start array<long>, loss_end array<long>"


def escape(texts: pa.Array) -> pa.Array:
    """Put a backslash into every ``<|``, however many stand there already."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    """Undo :func:`escape` for one text."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def assemble(turns: pa.Table, learn: str = "assistant") -> pa.RecordBatch:
    """Format whole conversations, their rows together and in turn order.

    The five segments of each turn are spans of one source buffer. Their lengths
    give their places in the output, and one gather fills it.
    """
    ids = turns["conv_id"].combine_chunks()
    roles = turns["role"].combine_chunks().fill_null("")
    learned = pc.equal(roles, learn).to_numpy(zero_copy_only=False)
    roles = pc.replace_substring(escape(roles), "\n", ROLE_BREAK)
    texts = escape(turns["text"].combine_chunks().fill_null(""))
    fixed, fixed_at = text_buffer(pa.array([OPEN, BREAK, CLOSE]))
    role_bytes, role_at = text_buffer(roles)
    text_bytes, text_at = text_buffer(texts)
    source = np.concatenate([fixed, role_bytes, text_bytes])

    n = len(turns)
    start, length = np.empty((n, 5), np.int64), np.empty((n, 5), np.int64)
    for column, part in ((0, 0), (2, 1), (4, 2)):
        start[:, column], length[:, column] = fixed_at[part], fixed_at[part + 1] - fixed_at[part]
    start[:, 1], length[:, 1] = role_at[:-1] + len(fixed), np.diff(role_at)
    start[:, 3], length[:, 3] = text_at[:-1] + len(fixed) + len(role_bytes), np.diff(text_at)
    flat = length.ravel()
    place = np.concatenate([[0], np.cumsum(flat)])
    out = pa.allocate_buffer(int(place[-1]))
    data = np.frombuffer(out, dtype=np.uint8)
    np.take(source, np.repeat(start.ravel() - place[:-1], flat) + np.arange(place[-1]), out=data)

    known, values = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
    first = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]) | (known[1:] != known[:-1])])
    bounds = np.r_[first, n]
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    base = chars[place[first * 5]][np.searchsorted(first, np.arange(n), side="right") - 1]
    content = place[:-1].reshape(n, 5)[:, 3]
    per_conversation = np.concatenate([[0], np.cumsum(learned)])[bounds].astype(np.int32)
    spans = [
        pa.ListArray.from_arrays(per_conversation, pa.array((chars[at] - base)[learned]))
        for at in (content, content + length[:, 3])
    ]
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(place[bounds * 5].astype(np.int64)), out])
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(first)), formatted.cast(pa.string()), pa.array(np.diff(bounds)), *spans],
        names=["conv_id", "formatted", "n_turns", "loss_start", "loss_end"],
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its text and the spans that training learns from.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are ignored.
    Rows are ordered by turn, null turns last, ties by role and text. Null roles and
    texts count as empty, repeated rows are repeated turns, and rows without
    ``conv_id`` form one conversation. ``loss_start`` and ``loss_end`` hold the code
    point span of each assistant text, in order. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # rows of the conversation that the last batch ended in
        for batch in batches:
            if batch.num_rows == 0:
                continue
            last = batch["conv_id"][-1].as_py()
            same = batch["conv_id"].is_null() if last is None else pc.equal(batch["conv_id"], last).fill_null(False)
            cut = batch.num_rows - pc.sum(same).as_py()
            if waiting and (cut or waiting[0]["conv_id"][0].as_py() != last):
                if cut == 0:
                    yield assemble(pa.Table.from_batches(waiting))
                else:
                    yield assemble(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            elif cut:
                yield assemble(pa.Table.from_batches([batch.slice(0, cut)]))
            waiting.append(batch.slice(cut))
        if waiting:
            yield assemble(pa.Table.from_batches(waiting))

    return (
        conversations.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(run, FORMATTED)
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role.replace(ROLE_BREAK, "\n")), unescape(text)) for role, text in TURN.findall(formatted)]


def read_back(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role, text) and ``loss_text`` as read from the formatted text and its mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["formatted"].to_pylist()
            turns = [[{"role": r, "text": t} for r, t in read_turns(x)] for x in texts]
            spans = zip(texts, batch["loss_start"].to_pylist(), batch["loss_end"].to_pylist(), strict=True)
            loss = ["".join(unescape(x[a:b]) for a, b in zip(s, e, strict=True)) for x, s, e in spans]
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(turns, kind), pa.array(loss, pa.string())], names=[*batch.schema.names, "turns", "loss_text"]
            )

    return formatted.mapInArrow(run, FORMATTED + ", turns array<struct<role:string,text:string>>, loss_text string")
