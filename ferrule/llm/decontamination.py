"""Finds short test items inside long documents.

An item is contained in a document that holds at least a given share of the
item's five-word sequences.  Items are partitioned by size.  An item's MinHash
sketch is its smallest sequence hashes, and in each partition the sketch has
one hash more than a contained item may lack, so a document with enough of the
item always shares one of them, however long it is.  Documents that do are then
compared with the item's sequences themselves.  The words of a shorter item are
one sequence, which a document must hold.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrule.llm.words import word_hashes

SHINGLE_WORDS = 5
# Lower case for A-Z, a space for other ASCII characters that aren't letters or digits.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
MATCHES = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("item_id", T.LongType()),
                        T.StructField("item_shingles", T.LongType()), T.StructField("shared_shingles", T.LongType()),
                        T.StructField("containment", T.DoubleType())])


def plain_words(text: str | None) -> list[bytes]:
    """Words without case and ASCII punctuation."""
    return (text or "").lower().encode().translate(PLAIN).split()


def shingle_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each sequence of ``length`` words, in text order, from the words' hashes."""
    n = len(hashes) - length + 1
    if n < 1:
        return np.zeros(0, dtype=np.uint64)
    mixed = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        mixed = (mixed ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def shingle_set(words: list[bytes], length: int) -> set[bytes]:
    return set(map(b" ".join, zip(*(words[i:] for i in range(length)))))


class ItemIndex:
    """Sketches and word sequences of a block of items, to look documents up in."""

    def __init__(self, items: list[tuple[int | None, str | None]], min_containment: float):
        self.min_containment = min_containment
        self.items = []
        # By sequence length, which items have a hash in their sketch.
        holders: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = plain_words(text)
            if not words:
                continue
            length = min(len(words), SHINGLE_WORDS)
            hashes = np.unique(shingle_hashes(word_hashes(words), length))
            upper = 1 << int(len(hashes) - 1).bit_length()  # partitions end at powers of two
            sketch = hashes[:upper - ceil(min_containment * upper) + 1]
            for h in sketch.tolist():
                holders[length][h].append(len(self.items))
            self.items.append((item_id, shingle_set(words, length)))
        self.holders = {length: dict(found) for length, found in holders.items()}
        self.sketched = {length: np.array(sorted(found), dtype=np.uint64) for length, found in holders.items()}

    def contained(self, text: str | None) -> list[tuple[int | None, int, int]]:
        """(item, its number of sequences, how many of them the text holds) for each item found."""
        words = plain_words(text)
        hashes = word_hashes(words)
        found = []
        for length, sketched in self.sketched.items():
            own = shingle_hashes(hashes, length)
            at = np.minimum(np.searchsorted(sketched, own), len(sketched) - 1)
            hit = set(own[sketched[at] == own].tolist())
            shingles = shingle_set(words, length) if hit else set()
            for i in sorted({i for h in hit for i in self.holders[length][h]}):
                item_id, wanted = self.items[i]
                shared = len(wanted & shingles)
                if shared >= self.min_containment * len(wanted):
                    found.append((item_id, len(wanted), shared))
        return found


def item_blocks(items: DataFrame, min_containment: float, block_chars: int) -> Iterator[ItemIndex]:
    """Indexes of all items, each over about ``block_chars`` characters of them."""
    texts = items.select("item_id", "text").where("text is not null")
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield ItemIndex([(r["item_id"], r["text"]) for r in sorted(rows, key=str)], min_containment)


def find_items(docs: DataFrame, items: DataFrame, *, min_containment: float = 0.8,
               block_chars: int = 32_000_000) -> DataFrame:
    """One row for each item that a document contains: both ids and the share found.

    Case and ASCII punctuation don't count.  Items of fewer than five words must
    stand in the document as a whole; null and empty texts match nothing.  Items
    reach the executors in blocks of bounded size, and every document is held
    against every block.  Repeated rows on either side give repeated rows;
    other columns are ignored.
    """
    def scan(index: ItemIndex) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc.as_py(), item, n, shared, shared / n)
                        for doc, text in zip(batch.column(0), batch.column(1))
                        for item, n, shared in index.contained(text.as_py())]
                columns = zip(*rows) if rows else [[]] * len(MATCHES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.float64() if f == "containment" else pa.int64())
                     for f, c in zip(MATCHES.names, columns)], names=MATCHES.names)

        return docs.select("doc_id", "text").mapInArrow(search, MATCHES)

    return reduce(DataFrame.union, map(scan, item_blocks(items, min_containment, block_chars)))


def without_items(docs: DataFrame, items: DataFrame, *, min_containment: float = 0.8,
                  block_chars: int = 32_000_000) -> DataFrame:
    """The documents that contain no item, with all their columns; null texts stay."""
    def clean(index: ItemIndex):
        @F.pandas_udf(T.BooleanType())
        def free(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                yield pd.Series([not index.contained(t) for t in batch], dtype=bool)

        return free("text")

    for index in item_blocks(items, min_containment, block_chars):
        docs = docs.where(clean(index))
    return docs
