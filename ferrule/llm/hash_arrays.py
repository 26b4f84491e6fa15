"""Rows of whole numbers looked up by hash in memory-mapped files, and packed blocks of numbers for shuffles.

Hashes lie in 2^k cells by their first k bits, one file for each cell.  In a
file they are sorted in buckets of about 16 by their next bits, and 32 bits of
each are kept.  So an absent key is taken for a present one in about four of
a billion searches.
"""

from __future__ import annotations

import numpy as np
import zstandard

from ferrule.llm.shared_files import save_file

KEPT = np.uint64(0xFFFFFFFF)


def mix(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of numbers."""
    mixed = np.zeros(len(columns[0]), dtype=np.uint64)
    for column in columns:
        mixed = (mixed ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length in few bytes; fewest if the first one rises."""
    values = np.stack([c.view(np.int64) for c in columns])
    values[0, 1:] -= values[0, :-1].copy()
    planes = values.view(np.uint8).reshape(*values.shape, 8).transpose(0, 2, 1)
    return bytes([len(columns)]) + zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(blocks: list[bytes]) -> list[np.ndarray]:
    """The columns of all blocks, one block after the other."""
    parts = []
    for block in blocks:
        planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(block[1:]), dtype=np.uint8)
        values = planes.reshape(block[0], 8, -1).transpose(0, 2, 1).copy().view(np.int64)[..., 0]
        np.cumsum(values[0], out=values[0])
        parts.append(values)
    return list(np.concatenate(parts, axis=1))


def coded_rows(rows: np.ndarray) -> list[np.ndarray]:
    """The distinct rows, and for each row its place among them in one byte.

    The most frequent rows come first.  Places from 255 on have the byte 255
    and are listed apart, with the rows they belong to.
    """
    _, first, codes, n = np.unique(mix(*rows.T), return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-n, kind="stable")
    places = np.empty(len(order), dtype=np.int64)
    places[order] = np.arange(len(order))
    codes = places[codes]
    rare = np.flatnonzero(codes >= 255)
    return [rows[first[order]], np.minimum(codes, 255).astype(np.uint8), smallest(rare), smallest(codes[rare])]


def rows_at(coded: list[np.ndarray], at: np.ndarray) -> np.ndarray:
    """The rows at some positions of what ``coded_rows`` gave."""
    rows, codes, rare, rare_codes = coded
    found = codes[at].astype(np.int64)
    apart = np.flatnonzero(found == 255)
    found[apart] = rare_codes[np.searchsorted(rare, at[apart])]
    return rows[found]


def smallest(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def save_rows(path: str, hashes: np.ndarray, cell_bits: int, rows: np.ndarray) -> None:
    """Write the rows of one cell under their ascending hashes."""
    bits = max(len(hashes) // 16, 1).bit_length()
    buckets = (hashes << np.uint64(cell_bits)) >> np.uint64(64 - bits)
    order = np.argsort(buckets << np.uint64(32) | hashes & KEPT)
    starts = np.searchsorted(buckets, np.arange((1 << bits) + 1, dtype=np.uint64))
    save_file(path, *coded_rows(rows[order]), (hashes[order] & KEPT).astype(np.uint32), starts.astype(np.uint32))


def find_rows(cells: list[list[np.ndarray] | None], hashes: np.ndarray, width: int) -> np.ndarray:
    """The row of each hash in the mapped files of all cells; zeros if there is none."""
    out = np.zeros((len(hashes), width), dtype=np.int64)
    cell_bits = len(cells).bit_length() - 1
    own_cell = hashes >> np.uint64(64 - cell_bits)
    order = np.argsort(own_cell.astype(np.uint16) if cell_bits <= 16 else own_cell, kind="stable")
    cuts = np.searchsorted(own_cell[order], np.arange(len(cells) + 1, dtype=np.uint64)).tolist()
    for cell, i, j in zip(cells, cuts, cuts[1:]):
        if i == j or cell is None:
            continue
        *coded, kept, starts = cell
        own = order[i:j]
        bits = (len(starts) - 1).bit_length() - 1
        bucket = ((hashes[own] << np.uint64(cell_bits)) >> np.uint64(64 - bits)).astype(np.int64)
        wanted = (hashes[own] & KEPT).astype(np.uint32)
        low, high = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
        last = high
        for _ in range(int((high - low).max()).bit_length()):
            middle = (low + high) >> 1
            less = (kept[np.minimum(middle, len(kept) - 1)] < wanted) & (low < high)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        at = np.minimum(low, len(kept) - 1)
        same = (low < last) & (kept[at] == wanted)
        out[own[same]] = rows_at(coded, at[same])
    return out
