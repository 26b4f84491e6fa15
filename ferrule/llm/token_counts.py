"""Token counts of whole texts without encoding most of them.

Which strings the tokenizer gives as a single token is proved once, by
encoding every vocabulary string alone.  A pre-token among them counts as one;
only the others are merged by the library.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrule.llm.tokens import BESIDE_SPACE, Remembered, cut_at_spaces, load_tokenizer


@lru_cache(maxsize=4)
def whole_tokens(path: str) -> frozenset[str]:
    """Vocabulary strings that the tokenizer cuts and merges to one token when alone.

    Tokens that are no valid text by themselves, such as half a character, are
    left out, and so are special strings, which are matched before any cutting.
    """
    tokenizer = load_tokenizer(path)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ids = sorted(tokenizer.get_vocab().values())
    texts = [t for t in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
             if t and "�" not in t and t not in special]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, encoded) if len(e.ids) == 1)


class TokenCounter:
    """Counts tokens by pre-token, merging only those that aren't whole tokens."""

    def __init__(self, path: str, *, kept_chunks: int = 400_000):
        self.tokenizer = load_tokenizer(path)
        self.whole = whole_tokens(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = Remembered(self._count_chunk, kept_chunks)
        self.bare = Remembered(self._count_pieces, kept_chunks // 4, before="")
        self.line_break = self._merged("\n")

    def _merged(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _count_chunk(self, text: str) -> int:
        if "\n" in text and not BESIDE_SPACE.search(text) and text[-1] != "\n":
            first, *lines = text.split("\n")  # a single break is a pre-token of its own
            return self.known[first[1:]] + sum(map(self.bare.__getitem__, lines)) + self.line_break * len(lines)
        return self._count_pieces(text)

    def _count_pieces(self, text: str) -> int:
        if text in self.whole:
            return 1
        if any(s in text for s in self.special):
            return self._merged(text)
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        if len(pieces) == 1:
            return self._merged(text)
        return sum(1 if (p := text[a:b]) in self.whole else self._merged(p) for _, (a, b) in pieces)

    def count(self, text: str) -> int:
        if not text:
            return 0
        first, *rest = cut_at_spaces(text)
        return (self._count_pieces(first) if first else 0) + sum(map(self.known.__getitem__, rest))


@lru_cache(maxsize=4)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, *, limit: int = 1024) -> DataFrame:
    """``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for each document.

    No begin, end or padding tokens are counted and nothing is cut off.  A null
    or empty text has no bytes and no tokens.  Every row gives one row,
    repeated or null ids included; other columns are ignored.
    """
    @F.pandas_udf(T.LongType())
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer)
        for batch in texts:
            yield pd.Series([counter.count(t or "") for t in batch], dtype="int64")

    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
