"""Made-up texts for the tests of the text operators."""

from __future__ import annotations

import random

#: Extra columns have names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, n_chars int, line string, _gone int, kept boolean, word string, count long"


def words(seed: int, n: int, alphabet: str = "abcdefghilmnoprstu") -> list[str]:
    """n invented words, a fifth of them from a list of ten."""
    rng = random.Random(seed)
    common = ["".join(random.Random(k).choices(alphabet, k=3)) for k in range(10)]
    return [rng.choice(common) if rng.random() < 0.2 else "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(n)]


def table(spark, texts: list[tuple[int | None, str | None]], lang: str | None = None):
    return spark.createDataFrame([(i, t, lang, 1, "x", 2, True, "y", 3) for i, t in texts], SCHEMA)


#: NULL, empty, blank, one word, a word of 50,000 letters, 30,000 words, a repeated row, a row without id.
ODD = [(1, None), (2, ""), (3, " \n\t\n "), (4, "Word"), (5, "é" * 50_000), (6, " ".join(words(6, 30_000))), (7, "a b\nc"), (7, "a b\nc"), (None, "a b\nc")]
