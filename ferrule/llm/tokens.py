"""Token ids of whole texts by a byte-level BPE tokenizer file.

The tokenizer never joins two words over a single space, so a text may be cut
before every space that stands between two other characters, and each cut
chunk encoded for itself.  Common chunks then come from a table instead of
being merged again; the rest go to the ``tokenizers`` library.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

BESIDE_SPACE = re.compile(r"\s\s")
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# All white space but the space and the line feed.
RARE_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
MAX_KEPT_CHARS = 64
STOPS = ".,;:!?"  # never merged with the letters before them


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
    return Tokenizer.from_file(path)


def cut_at_spaces(text: str) -> list[str]:
    """Chunks of a text without the space before each chunk but the first."""
    plain = "  " not in text and " \n" not in text and "\n " not in text and not any(c in text for c in RARE_SPACES)
    return text.split(" ") if plain else SINGLE_SPACE.split(text)


class Remembered(dict):
    """Results for the chunks seen so far; emptied when it holds ``limit`` of them.

    ``before`` stands before each chunk in the text.  Chunks over line breaks
    are hardly ever seen again and aren't kept.
    """

    def __init__(self, compute, limit: int, before: str = " "):
        super().__init__()
        self.compute, self.limit, self.before = compute, limit, before

    def __missing__(self, chunk: str):
        result = self.compute(self.before + chunk)
        if len(chunk) <= MAX_KEPT_CHARS and "\n" not in chunk:
            if len(self) >= self.limit:
                self.clear()
            self[chunk] = result
        return result


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class ChunkEncoder:
    """Encodes whole texts as unsigned 32-bit ids in the machine's byte order.

    Special strings in a text are handled as the library does by default.
    """

    def __init__(self, path: str, *, kept_chunks: int = 600_000):
        self.tokenizer = load_tokenizer(path)
        self.known = Remembered(self._encode_chunk, kept_chunks)
        self.bare = Remembered(self._encode_word, kept_chunks // 4, before="")
        self.stops = Remembered(self._merge, 10_000, before="")
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.line_break = self._merge("\n")

    def _encode_chunk(self, text: str) -> bytes:
        if "\n" in text and not BESIDE_SPACE.search(text) and text[-1] != "\n":
            first, *lines = text.split("\n")  # a single break is a pre-token of its own
            return self.line_break.join([self.known[first[1:]], *map(self.bare.__getitem__, lines)])
        return self._encode_word(text)

    def _encode_word(self, text: str) -> bytes:
        word = text.rstrip(STOPS)
        letters = word.removeprefix(" ")
        if len(text) > MAX_KEPT_CHARS or not letters.isalpha():
            return self._merge(text)
        if len(word) < len(text):
            known = self.bare if letters == word else self.known
            return known[letters] + self.stops[text[len(word):]]
        # One pre-token, which needs no more cutting.
        mapped = text.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(mapped)]).tobytes()

    def _merge(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        first, *rest = cut_at_spaces(text)
        return self._merge(first) + b"".join(map(self.known.__getitem__, rest))


@lru_cache(maxsize=4)
def chunk_encoder(path: str, kept_chunks: int = 600_000) -> ChunkEncoder:
    """The worker's encoder for a tokenizer file."""
    return ChunkEncoder(path, kept_chunks=kept_chunks)
