"""Small tables with odd rows for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "fingerprint string, chance double, ids binary")  # the last ones clash with names of results


def prose(seed: int, words: int, letters: str = "aeiou", pool: int = 3000) -> str:
    """Made-up words around the given vowels, in sentences."""
    draw = random.Random(f"{seed}-{letters}")
    vocabulary = random.Random(letters)
    known = ["".join(vocabulary.choice("bdklmnrst") + vocabulary.choice(letters) for _ in range(vocabulary.randint(1, 4)))
             for _ in range(pool)]
    return " ".join(draw.choice(known) + ("." if i % 12 == 11 else "") for i in range(words))


ODD_TEXTS = [None, "", "   \n\t ", "one", "two words", "é 漢字 \U0001f600 ß", "a\x1cb\x85c d", "\n\n\n",
             "x" * 5000, "<|endoftext|> and more", "same line\nsame line\nother\nsame line"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Prose, near copies, one very long text, null and repeated ids, repeated rows and odd texts."""
    texts = [prose(i, 30 + 7 * i) for i in range(40)]
    texts += [texts[20] + " end", texts[20].replace(".", ",", 1), texts[21], prose(99, 30_000)]
    rows = [(i, t) for i, t in enumerate(texts + ODD_TEXTS)]
    rows += [(None, prose(7, 50)), (None, None), (3, texts[3]), (3, texts[3]), (4, "another text under a known id")]
    return spark.createDataFrame([(i, t, None, "s", 1, "f", 0.5, b"") for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
