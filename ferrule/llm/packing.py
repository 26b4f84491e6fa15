"""Packs tokenized documents into training sequences of one fixed length.

Overlong documents are first cut into full windows.  What remains is placed
longest first, each piece into the open window that it fills best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ferrule.llm.tokens import chunk_encoder

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    T.StructField("ids", T.BinaryType()),
])


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree over the capacities.

    Node ``i`` of the tree counts the open windows below it; its children are
    ``2i`` and ``2i + 1``.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The window with the least room that holds ``length``, and that room."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; no length exceeds ``capacity``."""
    window, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    opened, used = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        w, room = opened.take(length) or (used, capacity)
        used += w == used
        window[i], offset[i] = w, capacity - room
        if room > length:
            opened.put(w, room - length)
    return window, offset


def pack_documents(docs: DataFrame, tokenizer: str, *, capacity: int = 2048, end_id: int = 1,
                   block_tokens: int = 8_000_000, kept_chunks: int = 600_000) -> DataFrame:
    """One row per piece: where it stands in its document and in its sequence, and its ids.

    ``end_id`` follows every document, so a null or empty text is a document of
    one token.  ``ids`` holds unsigned 32-bit little-endian ids.  Documents are
    packed within their partition, in blocks of about ``block_tokens`` tokens,
    which bounds memory and needs no shuffle; only the last windows of a block
    stay partly open.  ``kept_chunks`` bounds the ids that a worker remembers.  ``sequence_id`` is unique, and the same when a task runs
    again.  Repeated and null ids are packed like others; other columns are ignored.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer, kept_chunks)
        next_sequence = TaskContext.get().partitionId() << 33
        block, held = [], 0

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence
            pieces = [(doc, start, min(capacity * 4, len(ids) - start * 4) // 4, ids)
                      for doc, ids in block for start in range(0, len(ids) // 4, capacity)]
            lengths = np.array([p[2] for p in pieces], dtype=np.int64)
            window, offset = best_fit_decreasing(lengths, capacity)
            for at in range(0, len(pieces), 500):
                part = pieces[at:at + 500]
                yield pa.RecordBatch.from_arrays([
                    pa.array([p[0] for p in part], pa.int64()), pa.array([p[1] for p in part], pa.int64()),
                    pa.array(lengths[at:at + 500]), pa.array([len(p[3]) // 4 for p in part], pa.int64()),
                    pa.array(window[at:at + 500] + next_sequence), pa.array(offset[at:at + 500]),
                    pa.array([ids[4 * start:4 * (start + n)] for _, start, n, ids in part], pa.binary()),
                ], names=PIECES.names)
            next_sequence += int(window.max()) + 1

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                block.append((doc.as_py(), ids))
                held += len(ids) // 4
                if held >= block_tokens:
                    yield from placed()
                    block, held = [], 0
        if block:
            yield from placed()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
