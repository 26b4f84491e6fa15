"""SentencePiece BPE ids of whole texts, and texts from ids, as flat numpy arrays.

A batch's distinct words lie behind one another in one array of symbols.  In
each round every word merges, from the left, all its pairs of the rank that is
smallest in it, and the array is compacted; words without a known pair are done.
The ids are those that the ``sentencepiece`` library gives without sampling.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a space in pieces
NO_PAIR = np.int64(2**62)
LONGEST_KEPT = 64
BATCH_CHARS = 500_000

CODED = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("ids", T.BinaryType()),
                      T.StructField("decoded", T.StringType())])

codecs.register_error("each-byte", lambda e: ("�", e.start + 1))


class PieceTexts:
    """Decodes with a BPE model with byte fallback and without user-defined pieces."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        size = self.library.vocab_size()
        self.byte_ids = np.zeros(256, dtype="<u4")
        self.surface: list[bytes] = [b""] * size
        self.plain: dict[str, int] = {}
        for i in range(size):
            name = self.library.id_to_piece(i)
            if self.library.is_byte(i):
                value = int(name[1:-1], 16)  # <0x0A>
                self.byte_ids[value], self.surface[i] = i, bytes([value])
            elif self.library.is_unknown(i):
                self.surface[i] = self.library.decode([i]).encode()
            elif not self.library.is_control(i):
                self.surface[i] = name.replace(SPACE, " ").encode()
                self.plain[name] = i
        self.spaced = {i for name, i in self.plain.items() if name.startswith(SPACE)}

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids; bytes that are no UTF-8 give U+FFFD each."""
        numbers = np.frombuffer(ids, dtype="<u4").tolist()
        text = b"".join(map(self.surface.__getitem__, numbers))
        if text.startswith(b" ") and next(i for i in numbers if self.surface[i]) in self.spaced:
            text = text[1:]  # the space before every text
        return text.decode(errors="each-byte")


class PieceCoder(PieceTexts):
    """Encodes as well; remembers the ids of up to ``kept_words`` words."""

    def __init__(self, path: str, *, kept_words: int = 150_000):
        super().__init__(path)
        self._learn_pairs(self.plain, len(self.surface))
        self.known: dict[str, bytes] = {}
        self.kept_words = kept_words

    def _learn_pairs(self, plain: dict[str, int], size: int) -> None:
        """Every way to join two symbols to a piece, sorted by the symbols.

        A piece is restless if joining it to a neighbour can give a piece of the
        same or a better rank, which then comes before the word's other pairs.
        """
        symbols = dict(plain)
        for char in sorted(set("".join(plain))):
            symbols.setdefault(char, size + len(symbols))
        self.width = 2 * size + len(symbols)
        scores = {name: self.library.get_score(i) for name, i in plain.items()}
        rank_of = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs, restless = {}, set()
        for name, i in plain.items():
            for cut in range(1, len(name)):
                left, right = name[:cut], name[cut:]
                if left in symbols and right in symbols:
                    pairs[symbols[left] * self.width + symbols[right]] = (rank_of[scores[name]], i)
                    restless |= {part for part in (left, right) if scores.get(part, np.inf) <= scores[name]}
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()], dtype=np.int64)
        self.joined = np.array([pairs[k][1] for k in self.keys.tolist()], dtype=np.int64)
        self.restless = np.zeros(len(rank_of), dtype=bool)
        self.restless[[rank_of[scores[name]] for name in restless if name in scores]] = True
        self.symbol_of = np.full(0x110000, -1, dtype=np.int64)
        for char in set("".join(plain)):
            self.symbol_of[ord(char)] = symbols[char]
        self.char_of = np.zeros(self.width, dtype=np.int64)  # for characters that are no piece by themselves
        for name, symbol in symbols.items():
            if symbol >= size:
                self.char_of[symbol] = ord(name)
        self.size = size
        inner = {(ord(a), ord(b)) for name in plain for a, b in zip(name, name[1:])}
        self.inner = np.array(sorted((a << 21) + b for a, b in inner), dtype=np.int64)
        # No piece holds a space mark after another character, or a line break: cutting there changes nothing.
        spaced = any(b == ord(SPACE) != a for a, b in inner)
        lone = "" if self.symbol_of[10] >= 0 else "\n"
        self.word = re.compile("(?s:.+)" if spaced else f"{lone or '(?!)'}|{SPACE}*[^{SPACE}{lone}]+|{SPACE}+")

    def _find_pairs(self, symbols: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of joining each symbol to the next one; ``last`` marks ends of parts."""
        key = np.where(last, -1, symbols * self.width + np.append(symbols[1:], -1))
        key[(symbols < 0) | np.append(symbols[1:] < 0, True)] = -1
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[place] == key
        return np.where(found, self.ranks[place], NO_PAIR), self.joined[place]

    def _join_restless(self, symbols: list[int], rank: int) -> list[int]:
        """One pass over a part whose best rank is ``rank``, following each join to its neighbours at once."""
        def pair(a: int, b: int) -> tuple[int, int]:
            return self.pairs.get(a * self.width + b, (NO_PAIR, -1)) if a >= 0 <= b else (NO_PAIR, -1)

        done: list[int] = []
        at = 0
        while at < len(symbols):
            now, at = symbols[at], at + 1
            while True:
                before = pair(done[-1], now) if done else (NO_PAIR, -1)
                after = pair(now, symbols[at]) if at < len(symbols) else (NO_PAIR, -1)
                if min(before[0], after[0]) > rank:
                    break
                if before[0] <= after[0]:
                    done.pop()
                    now = before[1]
                else:
                    now, at = after[1], at + 1
            done.append(now)
        return done

    def merge_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        first = np.concatenate([[0], np.cumsum([len(w) for w in words])])
        symbols = self.symbol_of[codes]
        symbols = np.where(symbols < 0, -1 - codes, symbols)
        # Characters that stand side by side in no piece end a part, as words do.
        beside = (codes[:-1] << 21) + codes[1:]
        place = np.minimum(np.searchsorted(self.inner, beside), len(self.inner) - 1)
        last = np.append(self.inner[place] != beside, True)
        last[first[1:] - 1] = True
        order, finished = np.arange(len(codes)), []
        while len(symbols):
            rank, joined = self._find_pairs(symbols, last)
            start = np.flatnonzero(np.append(True, last[:-1]))
            length = np.diff(np.append(start, len(symbols)))
            least = np.minimum.reduceat(rank, start)
            part_least = np.repeat(least, length)
            ended = part_least == NO_PAIR
            finished.append((order[ended], symbols[ended]))
            # Of pairs that overlap, every second one is joined, counted from the left.
            wanted = (rank == part_least) & ~ended
            index = np.arange(len(symbols))
            run_start = np.maximum.accumulate(np.where(wanted & ~np.append(False, wanted[:-1]), index, 0))
            wanted &= (index - run_start) % 2 == 0
            # Restless parts join one pair in a round, long ones follow each join at once.
            restless = (least != NO_PAIR) & self.restless[np.minimum(least, len(self.restless) - 1)]
            count = np.cumsum(wanted)
            wanted &= ~np.repeat(restless, length) | (count - np.repeat(count[start] - wanted[start], length) == 1)
            drop = ended
            for part in np.flatnonzero(restless & (length > LONGEST_KEPT)):
                a, b = start[part], start[part] + length[part]
                wanted[a:b] = False
                new = self._join_restless(symbols[a:b].tolist(), int(least[part]))
                symbols[a:a + len(new)] = new
                drop[a + len(new):b] = True
                last[a + len(new) - 1] = True
            at = np.flatnonzero(wanted)
            symbols[at] = joined[at]
            last[at] = last[at + 1]
            drop[at + 1] = True
            symbols, last, order = symbols[~drop], last[~drop], order[~drop]
        place = np.concatenate([o for o, _ in finished])
        symbols = np.concatenate([s for _, s in finished])[np.argsort(place)]
        return self._as_ids(symbols, np.searchsorted(np.sort(place), first))

    def _as_ids(self, symbols: np.ndarray, first: np.ndarray) -> list[bytes]:
        """Ids of each word from its symbols; characters without a piece become their UTF-8 bytes."""
        lone = (symbols < 0) | (symbols >= self.size)
        codes = np.where(symbols < 0, -1 - symbols, self.char_of[np.maximum(symbols, 0)])[lone]
        n_bytes = np.ones(len(symbols), dtype=np.int64)
        n_bytes[lone] = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        ids, spelled = np.repeat(symbols, n_bytes), np.repeat(lone, n_bytes)
        text = codes.astype("<u4").tobytes().decode("utf-32-le")
        ids[spelled] = self.byte_ids[np.frombuffer(text.encode(), dtype=np.uint8)]
        raw = ids.astype("<u4").tobytes()
        ends = (4 * np.concatenate([[0], np.cumsum(n_bytes)])[first]).tolist()
        return [raw[a:b] for a, b in zip(ends, ends[1:])]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of each text without begin and end."""
        cut = [self.word.findall(self.library.normalize(text)) if text else [] for text in texts]
        words = set(chain.from_iterable(cut))
        new = words - self.known.keys()
        if len(self.known) + len(new) > self.kept_words:
            self.known.clear()
            new = words
        if new:
            new = list(new)
            self.known.update(zip(new, self.merge_words(new)))
        ids = [b"".join(map(self.known.__getitem__, text)) for text in cut]
        for word in new:
            if len(word) > LONGEST_KEPT:
                del self.known[word]
        return ids


@lru_cache(maxsize=2)
def worker_texts(path: str) -> PieceTexts:
    return PieceTexts(path)


@lru_cache(maxsize=2)
def worker_coder(path: str) -> PieceCoder:
    return PieceCoder(path)


def code_documents(docs: DataFrame, model: str) -> DataFrame:
    """``ids`` of each document's whole text with begin and end, and ``decoded``, the text that they give.

    ``ids`` are little-endian unsigned 32-bit integers.  A null or empty text has
    only the begin and end ids.  Repeated and null document ids are kept; other
    columns are ignored.
    """
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_coder(model)
        begin, end = (np.array([i], dtype="<u4").tobytes() for i in (coder.library.bos_id(), coder.library.eos_id()))

        def coded(keys: list[int], texts: list[str]) -> pa.RecordBatch:
            ids = [begin + found + end for found in coder.encode_batch(texts)]
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(ids, pa.binary()),
                                               pa.array(map(coder.decode, ids), pa.string())], names=CODED.names)

        for batch in batches:
            keys, texts, size = [], [], 0
            for key, text in zip(batch.column(0), batch.column(1)):
                keys.append(key.as_py())
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BATCH_CHARS:
                    yield coded(keys, texts)
                    keys, texts, size = [], [], 0
            if keys:
                yield coded(keys, texts)

    return docs.select("doc_id", "text").mapInArrow(code, CODED)


def decode_pieces(ids: Column | str, model: str) -> Column:
    """The text of each row's ids; null ids give an empty text, and begin and end ids give nothing."""
    @F.pandas_udf(T.StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = worker_texts(model)
        for batch in batches:
            yield pd.Series([coder.decode(ids or b"") for ids in batch], dtype=object)

    return decode(ids)
