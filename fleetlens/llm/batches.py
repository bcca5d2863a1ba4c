"""Columnar text helpers for functions that Spark applies to Arrow batches.

Texts stay in their Arrow buffers: a batch is cut into pieces of bounded text
size, and words are found and hashed with numpy over the piece's bytes, so the
cost per word is a few array operations rather than Python calls.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_FIELDS = ((2**31 - 1, 1_190_494_759), (2**31 - 19, 1_583_458_089))  # two primes, each with a base
_powers: dict[tuple[int, int], np.ndarray] = {}

# The white space that separates words: blank and the control characters 9 to 13.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows holding at most ``limit`` text bytes (or one longer row)."""
    if batch.num_rows == 0:
        return
    ends = text_buffer(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its n + 1 offsets into them; nulls count as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, prime: int, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base`` modulo ``prime``."""
    table = _powers.get((base, prime))
    if table is None or len(table) < n:
        n = max(n, PIECE_BYTES + 1)
        table = np.ones(1, dtype=np.uint64)
        while len(table) < n:
            table = np.concatenate([table, table * np.uint64(pow(base, len(table), prime)) % np.uint64(prime)])
        table = table[:n].astype(np.uint32)
        if len(table) <= 4 * PIECE_BYTES:
            _powers[base, prime] = table
    return table


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans; equal spans give equal hashes wherever they stand.

    A span's values are summed with falling powers of a base, modulo two primes. Modulo a power of
    two, some long spans of two letters would agree for every base.
    """
    values, out = data.astype(np.uint64) + np.uint64(1), (ends - starts).astype(np.uint64)
    for prime, base in _FIELDS:
        p = np.uint64(prime)
        up = _power_table(base, prime, len(data) + 1)
        down = _power_table(pow(base, -1, prime), prime, len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values * up[: len(data)] % p, out=sums[1:])
        out = mix(out ^ ((sums[ends] - sums[starts]) % p * down[starts] % p))
    return out


def words(texts: pa.Array, lower: bool = True, longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all white-space separated words, and n + 1 offsets of each text's words.

    With ``lower``, A-Z count as a-z. With ``longest``, a longer word is cut into
    parts of that many bytes.
    """
    data, offsets = text_buffer(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts_here[edges] = inside[edges]  # a text's first byte never continues the text before it
    if longest:
        at = np.arange(len(data))
        begun = np.maximum.accumulate(np.where(starts_here, at, 0))
        starts_here |= inside & ((at - begun) % longest == 0)
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:] | starts_here[1:]
    starts = np.flatnonzero(starts_here)
    return span_hashes(data, starts, np.flatnonzero(ends_here) + 1), np.searchsorted(starts, offsets)


def minima(hashes: np.ndarray, slots: int) -> np.ndarray:
    """MinHash signature of a set of 64-bit hashes: ``slots`` 32-bit minima, each under its own mapping.

    The empty set gives the largest value in every slot.
    """
    if len(hashes) == 0:
        return np.full(slots, 0xFFFFFFFF, dtype=np.uint32)
    factors = (mix(np.arange(1, slots + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    x = (hashes >> np.uint64(32)).astype(np.uint32)
    out = None
    for start in range(0, len(x), 4096):
        part = (factors[:, None] * x[None, start : start + 4096]).min(axis=1)
        out = part if out is None else np.minimum(out, part)
    return out
