"""Made-up texts for the corpus tests: random words of an invented language, and odd rows."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "x" * 30_000, "漢字 🎈 é", "same same same same", "1 2 3 !!!"]
DOCUMENTS = "doc_id long, text string, lang string, source string, shard string, score double, size string"


def sentence(draw: random.Random, n: int, syllables: str = "ka lo mi tu re sa no pi") -> str:
    return " ".join("".join(draw.choices(syllables.split(), k=draw.randint(1, 3))) for _ in range(n))


def edited(draw: random.Random, text: str, words: int) -> str:
    parts = text.split(" ")
    for i in draw.sample(range(len(parts)), words):
        parts[i] = "changed"
    return " ".join(parts)


def documents(spark, texts, langs=None, sources=None):
    """Rows with columns whose names clash with what the corpus functions add."""
    rows = [
        (i, t, langs[i] if langs else None, sources[i] if sources else None, "s", 0.5, "z") for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)
