"""Encode texts with a SentencePiece BPE model through suffix arrays, and decode them again.

A batch's text is cut where no piece can reach across, and every distinct part is encoded
once. The parts stand in one buffer with a suffix array over it. A binary search finds
where each vocabulary piece occurs; every occurrence is an edge between two positions.
Edges are sorted by position and relaxed from left to right. A BPE prefix has exactly one
encoding, so an edge wins if its piece may follow the last piece of the encoding up to
its start. Two pieces may follow each other if no merge across their border would have
come before the merges that made them. Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from fleetlens.llm.batches import mix, pieces, span_hashes, text_buffer

BLANK = "▁"
PIECE = 1 << 20
PARTS_CHARS = 1 << 18
CHARS_PER_KEY, KEYS = 5, 4  # characters are numbered with 12 bits
KEPT_PARTS = 1 << 20
NEVER = np.iinfo(np.int32).max


class SubwordModel:
    """A SentencePiece BPE vocabulary as arrays: small enough to travel with every task."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        normal = [i for i in range(self.size) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
        self.texts = [model.id_to_piece(i) for i in range(self.size)]
        ids = {self.texts[i]: i for i in normal}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        scores = {i: model.get_score(i) for i in normal}
        ranks = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}

        alphabet = sorted({c for p in ids for c in p})
        longest = max(map(len, ids), default=0)
        if len(alphabet) >= 1 << 12 or longest > CHARS_PER_KEY * KEYS or any(BLANK in p.lstrip(BLANK) for p in ids):
            raise ValueError("the vocabulary has too many characters, too long pieces or pieces that reach over a blank")
        self.letters = np.zeros(0x110000, dtype=np.int16)
        self.letters[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)

        self.rank = np.full(self.size, -1, dtype=np.int32)
        self.left, self.right = np.arange(self.size, dtype=np.int32), np.arange(self.size, dtype=np.int32)
        joins, usable = {}, []
        for text, i in ids.items():
            for cut in range(1, len(text)):
                a, b = ids.get(text[:cut]), ids.get(text[cut:])
                if a is not None and b is not None:
                    joins[a * self.size + b] = ranks[scores[i]]
            halves = last_merge(text, ids, scores)
            if halves is not None:
                usable.append(i)
                if len(text) > 1:
                    self.rank[i], self.left[i], self.right[i] = ranks[scores[i]], *halves
        self.join_key = np.array(sorted(joins), dtype=np.int64)
        self.join_rank = np.array([joins[k] for k in self.join_key.tolist()], dtype=np.int32)

        self.piece_ids = np.array(usable, dtype=np.int32)
        self.piece_lengths = np.array([len(self.texts[i]) for i in usable], dtype=np.int32)
        letters = np.zeros((len(usable), CHARS_PER_KEY * KEYS), dtype=np.int64)
        for row, i in enumerate(usable):
            letters[row, : len(self.texts[i])] = self.letters[[ord(c) for c in self.texts[i]]]
        beyond = np.where(np.arange(CHARS_PER_KEY * KEYS) < self.piece_lengths[:, None], letters, (1 << 12) - 1)
        self.lows, self.highs = pack(letters), pack(beyond)

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the encoding of the texts of ``a`` and ``b`` together is just these two pieces.

        Undoes the merges on both sides of the border, latest first. A merge across it that
        ranks before the merge undone last would have happened in its place.
        """
        valid = np.ones(len(a), dtype=bool)
        at, limit = np.arange(len(a)), np.full(len(a), NEVER, dtype=np.int32)
        a, b = a.astype(np.int64), b.astype(np.int64)
        while len(at):
            key = a * self.size + b
            place = np.minimum(np.searchsorted(self.join_key, key), len(self.join_key) - 1)
            crossed = (self.join_key[place] == key) & (self.join_rank[place] < limit)
            valid[at[crossed]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            go = ~crossed & (np.maximum(rank_a, rank_b) >= 0)
            at, a, b, rank_a, rank_b = at[go], a[go], b[go], rank_a[go], rank_b[go]
            undo_a = rank_a > rank_b
            limit = np.where(undo_a, rank_a, rank_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return valid


def last_merge(text: str, ids: dict[str, int], scores: dict[int, float]) -> tuple[int, int] | None:
    """The two pieces whose merge makes ``text``; None if its own encoding is not one piece."""
    parts, halves = list(text), (ids[text], ids[text])
    while len(parts) > 1:
        best = min(
            ((-scores[ids[a + b]], i) for i, (a, b) in enumerate(itertools.pairwise(parts)) if a + b in ids), default=None
        )
        if best is None:
            return None
        i = best[1]
        halves = (ids.get(parts[i], 0), ids.get(parts[i + 1], 0))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return halves


def pack(letters: np.ndarray) -> list[np.ndarray]:
    """Rows of 12-bit letters as a few integers that sort like the rows."""
    keys = []
    for start in range(0, letters.shape[1], CHARS_PER_KEY):
        key = np.zeros(len(letters), dtype=np.int64)
        for i in range(start, start + CHARS_PER_KEY):
            key = key << 12 | letters[:, i]
        keys.append(key)
    return keys


def suffix_array(letters: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions sorted by the text from there on, as far as a piece can reach, and their sorted keys."""
    padded = np.concatenate([letters.astype(np.int64), np.zeros(CHARS_PER_KEY * KEYS, np.int64)])
    one = np.zeros(len(padded) - CHARS_PER_KEY, np.int64)
    for i in range(CHARS_PER_KEY):
        one = one << 12 | padded[i : i + len(one)]
    n = len(letters)
    one = np.concatenate([one, np.zeros(CHARS_PER_KEY, np.int64)])
    keys = [one[CHARS_PER_KEY * k : CHARS_PER_KEY * k + n] for k in range(KEYS)]
    order = np.argsort(keys[0], kind="stable")
    same = np.zeros(n + 1, dtype=bool)
    same[1:n] = keys[0][order[1:]] == keys[0][order[:-1]]
    for before, key in itertools.pairwise(keys):
        among = np.flatnonzero((same[:-1] | same[1:]) & (before[order] & 0xFFF > 0))  # what ended earlier stays tied
        own = order[among]
        order[among] = own = own[np.lexsort([key[own], np.cumsum(~same[among])])]
        again = np.zeros(n + 1, dtype=bool)
        again[among[1:]] = same[among[1:]] & (key[own[1:]] == key[own[:-1]])
        same = again
    return order, [k[order] for k in keys]


def first_at_least(keys: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """Binary search of many multi-part keys at once: the first place not below (or, with ``after``, above) each."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(keys[0]), np.int64)
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(keys[0]) - 1)
        below, same = np.zeros(len(low), bool), np.ones(len(low), bool)
        for key, want in zip(keys, wanted, strict=True):
            here = key[middle]
            below |= same & (here < want)
            same &= here == want
        below |= same & after
        low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
    return low


def encode_parts(model: SubwordModel, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all given parts of a buffer of code points, in order, and each part's offsets into them."""
    sizes = ends - starts
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])  # a zero letter stands behind each part
    n = int(begins[-1])
    inside = np.repeat(starts - begins[:-1], sizes + 1) + np.arange(n)
    letters = model.letters[chars[np.minimum(inside, len(chars) - 1)]]
    letters[begins[1:] - 1] = 0
    order, keys = suffix_array(letters)
    low, high = first_at_least(keys, model.lows, False), first_at_least(keys, model.highs, True)
    counts = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(counts)), counts)
    start = order[np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(len(which))]
    piece, end = model.piece_ids[which], start + model.piece_lengths[which]

    unknown = letters == 0
    unknown[begins[1:] - 1] = False
    lone = np.flatnonzero(unknown)
    piece, start, end = np.concatenate([piece, np.zeros(len(lone), np.int32)]), np.concatenate([start, lone]), np.concatenate([end, lone + 1])

    first = np.repeat(begins[:-1], sizes + 1)
    step = end - first[start]
    sort = np.argsort(step, kind="stable")
    piece, start, end = piece[sort], start[sort], end[sort]
    last, came = np.zeros(n + 1, np.int32), np.zeros(n + 1, np.int64)
    opening = first[start] == start
    for i, j in itertools.pairwise(np.concatenate([[0], np.flatnonzero(np.diff(step[sort])) + 1, [len(sort)]]).tolist()):
        ok = opening[i:j].copy()
        rest = np.flatnonzero(~ok)
        ok[rest] = model.may_follow(last[start[i:j][rest]], piece[i:j][rest])
        at = end[i:j][ok]
        last[at], came[at] = piece[i:j][ok], start[i:j][ok]

    # Walk all parts back from their ends at once.
    at, part = begins[1:] - 1, np.arange(len(sizes))
    places = []
    while len(at := at[alive := at > begins[:-1][part]]):
        part = part[alive]
        places.append(at)
        at = came[at]
    places = np.sort(np.concatenate(places)) if places else np.zeros(0, np.int64)
    found = last[places]
    for place in np.flatnonzero(found == 0)[::-1].tolist() if (found == 0).any() else ():
        code = chr(chars[inside[places[place] - 1]]).encode("utf-8", "surrogatepass")
        found = np.concatenate([found[:place], model.byte_ids[list(code)], found[place + 1 :]])
        places = np.concatenate([places[:place], np.repeat(places[place], len(code)), places[place + 1 :]])
    return found, np.searchsorted(places, begins, side="right")


class Encoder:
    """Encodes batches and remembers the parts it has seen, up to a bounded number."""

    def __init__(self, model: SubwordModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at, self.n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Piece ids of every text; null stays null and an empty text has none."""
        data, _ = text_buffer(texts)
        chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy().astype(np.int64)
        begins = np.concatenate([[0], np.cumsum(lengths)])
        filled = lengths > 0
        blank = np.uint32(ord(BLANK))
        chars = np.insert(np.where(chars == 32, blank, chars), begins[:-1][filled], blank)
        begins = np.concatenate([[0], np.cumsum(lengths + filled)])

        known = self.model.letters[chars] > 0
        cut = np.ones(len(chars), dtype=bool)
        cut[1:] = ((chars[1:] == blank) & (chars[:-1] != blank)) | ~known[1:] | ~known[:-1]
        cut[begins[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(chars)) if len(starts) else starts
        hashes = mix(span_hashes(chars, starts, ends))
        distinct, example, part = np.unique(hashes, return_index=True, return_inverse=True)

        place = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = self.known[place] != distinct if len(self.known) else np.ones(len(distinct), bool)
        if new.any():
            if len(self.known) + new.sum() > KEPT_PARTS:
                self.forget()
                new[:] = True
            first, last = starts[example[new]], ends[example[new]]
            load = np.cumsum(last - first) // PARTS_CHARS  # bounds the edges that are in memory at once
            calls = [encode_parts(self.model, chars, first[load == i], last[load == i]) for i in np.unique(load)]
            ids = np.concatenate([found for found, _ in calls])
            offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(at) for _, at in calls]))])
            keys = np.concatenate([self.known, distinct[new]])
            order = np.argsort(keys, kind="stable")
            self.at = np.concatenate([self.at, offsets[:-1] + len(self.ids)])[order]
            self.n = np.concatenate([self.n, np.diff(offsets)])[order]
            self.known, self.ids = keys[order], np.concatenate([self.ids, ids])
        place = np.searchsorted(self.known, distinct)[part]
        count = self.n[place]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(self.at[place] - total[:-1], count) + np.arange(total[-1])]
        offsets = total[np.searchsorted(starts, begins)].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, mask=np.append(texts.is_null().to_numpy(zero_copy_only=False), False)), pa.array(ids))


def default_model_file() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model: SubwordModel, decoded: bool = False) -> DataFrame:
    """Add ``pieces``, the piece ids of the whole ``text`` of every row, as SentencePiece gives them.

    With ``decoded``, a column of this name holds the text that the pieces stand for, made in
    the same pass, so no second Python process per task is needed to check a round trip.
    Input columns of these names are replaced; all others pass through. Null texts have
    null pieces and empty texts none. A literal U+2581 counts as a blank.
    """
    added = [StructField("pieces", ArrayType(IntegerType()))] + [StructField("decoded", StringType())] * decoded
    docs = docs.drop(*[f.name for f in added])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed vocabulary of a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for piece in pieces(batch, "text", PIECE):
                ids = encoder.encode(piece["text"])
                new = [ids, decode_pieces(ids, shared.value)] if decoded else [ids]
                yield pa.RecordBatch.from_arrays([*piece.columns, *new], names=[*piece.schema.names, *[f.name for f in added]])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))


def decode_pieces(ids: pa.Array, model: SubwordModel) -> pa.Array:
    """The texts of lists of piece ids: pieces are gathered as bytes from one table of them."""
    table = [t.replace(BLANK, " ").encode() for t in model.texts]
    for value, i in enumerate(model.byte_ids.tolist()):
        table[i] = bytes([value])
    sizes = np.array([len(t) for t in table])
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    data = np.frombuffer(b"".join(table), dtype=np.uint8)
    flat, offsets = ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())])
    place = np.concatenate([[0], np.cumsum(sizes[flat])])
    out = data[np.repeat(begins[flat] - place[:-1], sizes[flat]) + np.arange(place[-1])]
    keep = np.ones(len(out), dtype=bool)
    keep[place[offsets[:-1][np.diff(offsets) > 0]]] = False  # the blank that encoding puts before a text
    ends = np.concatenate([[0], np.cumsum(keep)])[place[offsets]]
    valid = ids.is_valid()
    mask = None if ids.null_count == 0 else pa.array(valid).buffers()[1]
    return pa.Array.from_buffers(pa.large_string(), len(ids), [mask, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out[keep])]).cast(pa.string())


def decode_texts(encoded: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``decoded``, the text that the ``pieces`` of each row stand for; null stays null."""
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decode_pieces(batch["pieces"], shared.value)], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))


def encode_documents_from_tables(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode all documents of a table folder, decode them again and say whether the text came back."""
    model = SubwordModel(model_file or default_model_file())
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    back = encode_texts(docs, model, decoded=True)
    exact = F.col("decoded").eqNullSafe(F.translate("text", BLANK, " "))
    return back.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), exact.alias("exact"))
