"""Lempel-Ziv phrase fingerprints: texts that compress each other well look alike.

A Lempel-Ziv (LZ78) pass cuts a text into phrases, each one token longer than a
phrase seen before, so the phrases record what the text repeats. Tokens are words,
long ones (and text without blanks) in parts of 12 bytes. The set of phrases is
hashed into a minimum-hash signature, and two signatures agree in about as many
slots as the phrase sets overlap.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from fleetlens.llm.batches import minima, mix, pieces, words

SLOTS = 128
TOKEN_BYTES = 12
FACTOR = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def phrases(tokens: Iterable[int]) -> set[int]:
    """Hashes of the dictionary phrases that an LZ78 pass cuts a token sequence into."""
    seen: set[int] = set()
    phrase = 0
    for token in tokens:
        phrase = (phrase * FACTOR + token) & MASK
        if phrase not in seen:
            seen.add(phrase)
            phrase = 0
    return seen


def signatures(texts: pa.Array, slots: int = SLOTS) -> pa.Array:
    """The signature of each whole text: 16 bits for each slot. Null counts as empty."""
    tokens, offsets = words(texts, lower=False, longest=TOKEN_BYTES)
    signed = []
    for start, end in itertools.pairwise(offsets.tolist()):
        found = phrases(tokens[start:end].tolist())
        hashes = mix(np.fromiter(found, np.uint64, len(found)))
        signed.append((minima(hashes, slots) & np.uint32(0xFFFF)).astype("<u2").tobytes())
    return pa.array(signed, pa.binary())


def add_signature(texts: DataFrame, column: str = "text", name: str = "signature", slots: int = SLOTS) -> DataFrame:
    """Add the binary phrase signature of one text column; an input column called ``name`` is replaced.

    Rows keep their order and number. Null and empty texts share the signature of
    the empty set, and equal texts have equal signatures.
    """
    texts = texts.drop(name)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, column):
                signed = signatures(piece.column(column), slots)
                yield pa.RecordBatch.from_arrays([*piece.columns, signed], names=[*piece.schema.names, name])

    return texts.mapInArrow(sign, StructType([*texts.schema.fields, StructField(name, BinaryType())]))


def fingerprint(signature: str | Column) -> Column:
    """A signature as a printable fingerprint."""
    return F.lower(F.hex(signature))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of slots in which two signatures agree, 0 to 1; null if either is null."""

    @F.pandas_udf("double")
    def agree(left: pd.Series, right: pd.Series) -> pd.Series:
        both = (left.notna() & right.notna()).to_numpy()
        out = np.full(len(left), np.nan)
        if both.any():
            x = np.frombuffer(b"".join(left[both]), dtype="<u2").reshape(both.sum(), -1)
            y = np.frombuffer(b"".join(right[both]), dtype="<u2").reshape(both.sum(), -1)
            out[both] = (x == y).mean(axis=1)
        return pd.Series(out).where(both, None)

    return agree(a, b)
