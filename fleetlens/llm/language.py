"""Identify languages with a sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weights of hashed character n-grams. The model is trained on a
bounded sample with follow-the-regularised-leader, whose L1 penalty leaves most weights
at zero and whose L2 penalty keeps the rest small. Its confidence is then calibrated
with one temperature, fitted on a part of the sample that the weights never saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 13
ORDERS = 3
UNDETERMINED = "und"
TERM_WEIGHT = np.concatenate([[0], 1 + np.log(np.arange(1, 1 << 16))]).astype(np.float32)  # by count


def ngram_counts(text: str) -> np.ndarray | None:
    """Counts of the hashed character n-grams of a text in lower case; None if it has no letter."""
    if not any(map(str.isalpha, text)):
        return None
    gram = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    chars, grams = gram, []
    for order in range(1, ORDERS + 1):
        if order > 1:
            gram = gram[:-1] + chars[order - 1 :]
        gram = gram * np.uint32(0x9E3779B1)
        gram ^= gram >> np.uint32(15)
        grams.append(gram)
        if order == len(chars):
            break
    return np.bincount(np.concatenate(grams) & np.uint32(FEATURES - 1), minlength=FEATURES)


@dataclass
class LanguageModel:
    """Weights of one column per language, and what turns their sums into calibrated confidence."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without any letter."""
        counts = ngram_counts(text) if text and self.languages else None
        if counts is None:
            return UNDETERMINED, 0.0
        chance = softmax((weigh(counts, self.idf) @ self.weights + self.bias) / self.temperature)
        best = int(chance.argmax())
        return self.languages[best], float(chance[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights, logarithmic in the counts and of unit length."""
    values = TERM_WEIGHT.take(counts, mode="clip") * idf
    return values / max(np.sqrt(values @ values), 1e-12)


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, passes: int = 5,
    alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, seed: int = 3,
) -> tuple[np.ndarray, np.ndarray]:
    """Follow-the-regularised-leader over sparse rows; the last feature is the bias, which has no L1 penalty."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))
    penalty = np.full((FEATURES + 1, 1), l1)
    penalty[-1] = 0

    def leader(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    draw = np.random.default_rng(seed)
    for _ in range(passes):
        for i in draw.permutation(len(rows)):
            at, x = np.append(rows[i][0], FEATURES), np.append(rows[i][1], 1.0)
            w = leader(at)
            slope = softmax(x @ w)
            slope[labels[i]] -= 1
            g = x[:, None] * slope
            z[at] += g - (np.sqrt(n[at] + g**2) - np.sqrt(n[at])) / alpha * w
            n[at] += g**2
    w = leader(slice(None))
    return w[:-1], w[-1]


def fit_languages(docs: DataFrame, per_language: int = 800, seed: int = 3) -> LanguageModel:
    """Train on ``doc_id, text, lang`` (other columns are ignored).

    Document frequencies cover every labelled row; the weights are fitted on about
    ``per_language`` rows of each language, drawn by a hash of the id, so a text with very many copies is not drawn with all of them. Rows with a
    null label or without letters teach nothing. Without any row left the model knows
    no language and answers ``und``.
    """
    rows = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    found += counts > 0
                    texts += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(found[at], texts))], names=["gram", "n"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, ngram_counts(text)) for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True)]
            found = [(lang, np.flatnonzero(c), c[c > 0]) for lang, c in found if c is not None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), *(pa.array([x[i].tolist() for x in found], pa.list_(pa.int32())) for i in (1, 2))],
                names=["lang", "gram", "n"],
            )

    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    document_count = rows.mapInArrow(frequencies, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(FEATURES + 1)
    found[document_count["gram"]] = document_count["n"]
    idf = (np.log((1 + found[-1]) / (1 + found[:-1])) + 1).astype(np.float32)
    if not sizes:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)), np.zeros(0))

    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)))  # one entry per language
    sample = rows.where(draw < F.element_at(shares, F.col("lang")))
    sample = sample.mapInArrow(features, "lang string, gram array<int>, n array<int>").toPandas()
    sample = sample.sort_values("lang", kind="stable", ignore_index=True)
    languages = sorted(set(sample["lang"]))
    if not languages:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)), np.zeros(0))
    labels = np.searchsorted(languages, sample["lang"])
    x = []
    for at, n in zip(sample["gram"], sample["n"], strict=True):
        counts = np.zeros(FEATURES, np.int64)
        counts[at] = n
        x.append((np.asarray(at), weigh(counts, idf)[at]))
    held = np.arange(len(x)) % 5 == 4
    weights, bias = fit_ftrl([r for r, h in zip(x, held, strict=True) if not h], labels[~held], len(languages), seed=seed)
    model = LanguageModel(languages, idf, weights.astype(np.float32), bias)
    if held.any():
        sums = np.stack([v @ weights[at] + bias for (at, v), h in zip(x, held, strict=True) if h])
        loss = {t: -np.log(softmax(sums / t)[np.arange(len(sums)), labels[held]] + 1e-12).mean() for t in np.geomspace(0.05, 20, 80)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row from its whole ``text``.

    Input columns of these names are replaced; all others pass through. Null texts
    and texts without letters get ``und`` with score 0. Equal texts get equal answers.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    return docs.withColumn("_lang", predict("text")).select(*docs.columns, "_lang.*")


def is_held_out(key: str | Column = "doc_id") -> Column:
    """Whether a row is kept out of learning: a quarter of all keys, by checksum."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def identify_languages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn languages from three quarters of a folder's documents and predict them for all."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~is_held_out()))
    return identify_languages(docs.select("doc_id", is_held_out().alias("held_out"), "text"), model).drop("text")
