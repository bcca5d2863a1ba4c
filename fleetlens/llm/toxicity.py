"""Find toxic passages as maximum-scoring segments over token log-odds.

Tokens are words and their beginnings, so inflected forms share evidence. How much
likelier a token is in toxic texts is its log-odds ratio under a Dirichlet prior that
follows the whole labelled corpus; only ratios well above their standard error count.
Every other word scores slightly below zero, so a passage ends where toxic words stop.
One linear scan per text finds all its maximum-scoring segments. Extreme-value theory
says how often a clean text of the same length reaches such a segment by chance, and a
logistic curve turns that into a probability.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import pieces, span_hashes, text_buffer
from fleetlens.llm.language import is_held_out

BEGINNINGS = (4, 5, 6, 7, 8)  # bytes
WHOLE = 0
PRIOR_TOKENS, PRIOR_EACH = 50.0, 0.5
LEAST_Z = 3.3
SKIPPED = 0.03  # what a word without toxic evidence takes from a passage
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
RATES = np.linspace(0.02, 3, 150)


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes, starts and ends of all runs of letters, and each text's offsets into them."""
    data, offsets = text_buffer(pc.utf8_lower(texts))
    inside = np.concatenate([LETTER[data], [False]])
    begins, ends = inside[:-1].copy(), inside[:-1] & ~inside[1:]
    begins[1:] &= ~inside[:-2]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def tokens(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words that have a token of each kind, and the tokens' hashes: beginnings first, then whole words."""
    for length in BEGINNINGS:
        at = np.flatnonzero(ends - starts > length)
        yield at, span_hashes(data, starts[at], starts[at] + length) ^ np.uint64(length)
    yield np.arange(len(starts)), span_hashes(data, starts, ends)


@dataclass
class ToxicityModel:
    """Tokens with toxic evidence, their log-odds, and the calibration of segment scores."""

    token: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    odds: np.ndarray = field(default_factory=lambda: np.zeros(0))
    rate: float = 1.0
    slope: float = 1.0
    intercept: float = -3.0

    def word_odds(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-odds of each word from its longest known token, or what an unknown word takes away."""
        odds = np.full(len(starts), -SKIPPED)
        if len(self.token):
            for at, found in tokens(data, starts, ends):
                place = np.minimum(np.searchsorted(self.token, found), len(self.token) - 1)
                known = self.token[place] == found
                odds[at[known]] = self.odds[place[known]]
        return odds

    def passages(self, text: str | None) -> list[tuple[str, float]]:
        """All maximum-scoring passages of a text with their log-odds."""
        data, starts, ends, _ = word_spans(pa.array([text or ""]))
        odds = self.word_odds(data, starts, ends)
        hits = np.flatnonzero(odds > 0)
        return [(bytes(data[starts[i] : ends[j]]).decode(), s) for i, j, s in segments(hits.tolist(), odds[hits].tolist())]

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: words, best segment score, and sums over words of exp(rate * odds) for :data:`RATES`."""
        data, starts, ends, offsets = word_spans(texts)
        odds = self.word_odds(data, starts, ends)
        hits = np.flatnonzero(odds > 0)
        bounds = np.searchsorted(hits, offsets)
        best, sums = np.zeros(len(texts)), np.exp(-SKIPPED * RATES)[None, :] * np.diff(offsets)[:, None]
        for i in np.flatnonzero(np.diff(bounds)):
            own = hits[bounds[i] : bounds[i + 1]]
            best[i] = max(s for _, _, s in segments((own - offsets[i]).tolist(), odds[own].tolist()))
            sums[i] += (np.exp(np.outer(odds[own], RATES)) - np.exp(-SKIPPED * RATES)).sum(axis=0)
        return np.diff(offsets), best, sums

    def surprise(self, words: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Minus the logarithm of how many such segments a clean text of this length holds by chance."""
        return self.rate * best - np.log(np.maximum(words, 1))

    def probability(self, words: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Chance that a text is toxic; 0 where no word has toxic evidence."""
        curve = 1 / (1 + np.exp(-np.clip(self.slope * self.surprise(words, best) + self.intercept, -40, 40)))
        return np.where(best > 0, curve, 0.0)


def segments(places: Iterable[int], odds: Iterable[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) of a text, in linear time.

    ``places`` are the words that score above zero; all between them score ``-SKIPPED``.
    Each candidate keeps the running total before and after it. A new one joins the last
    candidate that began lower and ended lower than it does.
    """
    found: list[tuple[int, int, float, float]] = []
    total, before = 0.0, -1
    for place, gain in zip(places, odds, strict=True):
        total -= SKIPPED * (place - before - 1)
        first, low, total, before = place, total, total + gain, place
        waiting = len(found)
        while waiting:
            waiting -= 1
            if found[waiting][2] < low:
                if found[waiting][3] < total:
                    first, low = found[waiting][0], found[waiting][2]
                    del found[waiting:]
                    waiting = len(found)
                else:
                    break
        found.append((first, place, low, total))
    return [(first, last, high - low) for first, last, low, high in found]


def count_tokens(labelled: DataFrame) -> DataFrame:
    """In how many toxic and in how many clean texts each token occurs, summed per batch before any shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", 8 << 20):
                data, starts, ends, offsets = word_spans(piece["text"])
                text = np.repeat(np.arange(piece.num_rows), np.diff(offsets))
                toxic = piece["toxic"].to_numpy(zero_copy_only=False) == 1
                for at, token in tokens(data, starts, ends):
                    kinds, place = np.unique(token, return_inverse=True)
                    once = np.unique(place * piece.num_rows + text[at])
                    place, bad = once // max(piece.num_rows, 1), toxic[once % max(piece.num_rows, 1)]
                    in_toxic = np.bincount(place[bad], minlength=len(kinds))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(kinds.view(np.int64)), pa.array(in_toxic), pa.array(np.bincount(place, minlength=len(kinds)) - in_toxic)],
                        names=["token", "toxic", "clean"],
                    )

    return labelled.select("text", "toxic").mapInArrow(run, "token long, toxic long, clean long").groupBy("token").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def log_odds(counts: DataFrame) -> DataFrame:
    """Tokens whose log-odds ratio of toxic to clean stands well above its standard error."""
    total = counts.agg(F.sum("toxic").alias("all_toxic"), F.sum("clean").alias("all_clean"))
    prior = PRIOR_EACH + PRIOR_TOKENS * (F.col("toxic") + F.col("clean")) / (F.col("all_toxic") + F.col("all_clean"))
    rows = counts.where("toxic > 1").crossJoin(F.broadcast(total)).withColumn("prior", prior)  # the total is one row

    def odds(n: str) -> F.Column:
        return F.log((F.col(n) + F.col("prior")) / (F.col(f"all_{n}") + PRIOR_TOKENS - F.col(n) - F.col("prior")))

    error = F.sqrt(1 / (F.col("toxic") + F.col("prior")) + 1 / (F.col("clean") + F.col("prior")))
    return rows.select("token", (odds("toxic") - odds("clean")).alias("odds"), error.alias("error"), "toxic", "clean")


def fit_toxicity(labelled: DataFrame, calibration_rows: int = 8000, seed: int = 7) -> ToxicityModel:
    """Learn from ``text, toxic`` (1 or 0; rows with a null are ignored).

    Token counts cover every labelled row; the calibration is fitted on about
    ``calibration_rows`` of them, drawn by a hash of the text. Without toxic or clean
    examples the model has no evidence and scores everything 0.
    """
    labelled = labelled.where("text is not null and toxic in (0, 1)").select("text", "toxic")
    lexicon = log_odds(count_tokens(labelled)).where(F.col("odds") >= LEAST_Z * F.col("error")).where("odds > 1").toPandas()
    lexicon["token"] = lexicon["token"].to_numpy().view(np.uint64) if len(lexicon) else np.zeros(0, np.uint64)
    lexicon = lexicon.sort_values("token")
    model = ToxicityModel(lexicon["token"].to_numpy(np.uint64), lexicon["odds"].to_numpy(float))
    if lexicon.empty:
        return model

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words, best, sums = model.scores(piece["text"])
                yield pa.RecordBatch.from_arrays(
                    [piece["toxic"].cast(pa.int32()), pa.array(words), pa.array(best), pa.array(list(sums), pa.list_(pa.float64()))],
                    names=["toxic", "words", "best", "sums"],
                )

    share = min(1.0, calibration_rows / max(labelled.count(), 1))
    drawn = labelled.where(F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 30)) < share * (1 << 30))
    rows = drawn.mapInArrow(measure, "toxic int, words long, best double, sums array<double>").toPandas()
    clean, toxic = rows[rows.toxic == 0], rows[rows.toxic == 1]
    if clean.empty or toxic.empty:
        return model
    # The rate at which clean words' exponential scores average 1 governs the tail of their best segments.
    average = np.stack(clean["sums"]).sum(axis=0) / max(clean["words"].sum(), 1)
    model.rate = float(RATES[np.flatnonzero(average <= 1)[-1]]) if (average <= 1).any() else float(RATES[0])
    model.slope, model.intercept = fit_curve(
        model.surprise(rows["words"].to_numpy(), rows["best"].to_numpy())[rows.best > 0], rows["toxic"].to_numpy()[rows.best > 0]
    )
    return model


def fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton's method."""
    rows, w = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (p - y) + ridge * w
        w = w - np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(2), slope)
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row from its whole ``text``.

    Input columns of these names are replaced; all others pass through. Null and empty
    texts score 0. Equal texts get equal scores.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
        found = [model.probability(*model.scores(piece["text"])[:2]) for piece in pieces(batch, "text")]
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    docs = docs.drop("score", "predicted")
    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def labelled_texts(docs: DataFrame, labels: DataFrame, learning_rows: int = 200_000, seed: int = 7) -> DataFrame:
    """``text, toxic`` of the labelled documents: all, or about ``learning_rows`` drawn by a hash of the id.

    The bound holds the drawn labels to a few MB, so they travel to the texts and no text is shuffled.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    share = min(1.0, learning_rows / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    return docs.join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def score_toxicity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from the labels of three quarters of a folder's documents and score all."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(labelled_texts(docs, labels.where(~is_held_out())))
    return score_toxicity(docs.select("doc_id", is_held_out().alias("held_out"), "text"), model).drop("text")
