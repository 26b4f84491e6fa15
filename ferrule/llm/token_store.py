"""Token ids of a corpus in binary shards, with constant-time access by document key.

A store is a folder of shards in ascending ``doc_id`` order.  A shard has two
files: the raw little-endian ids of its documents, one after the other, and an
index.  The index is a minimal perfect hash of the shard's keys: a key's number
leads to a stored fingerprint, which tells strangers apart, and to the place of
its ids.  A small table beside them lists the shards and their key ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrule.llm.perfect_hash import PerfectHash, build_perfect_hash, mix
from ferrule.llm.shared_files import fresh_name, load_arrays, locate, save_arrays
from ferrule.llm.tokens import chunk_encoder, load_tokenizer

SHARDS = T.StructType([T.StructField("shard", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("first_key", T.LongType()), T.StructField("last_key", T.LongType()),
                       T.StructField("nulls", T.LongType()), T.StructField("n_ids", T.LongType())])
RECORDS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
                        T.StructField("ids", T.BinaryType())])
FINGERPRINT = 1000  # seed of the stored fingerprints, beyond any level of the hash


@dataclass
class ShardIndex:
    """Finds the records of a key in one shard; records are in the order of the payload."""

    hash: PerfectHash
    fingerprints: np.ndarray
    first: np.ndarray   # by key number: its first record, and how many it has
    count: np.ndarray
    starts: np.ndarray  # by record: ids before it in the shard, and their total at the end
    nulls: int

    def records(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First record and number of records of each key; unknown keys have none."""
        keys = keys.view(np.uint64)
        number = self.hash.numbers(keys)
        known = number >= 0
        known[known] = self.fingerprints[number[known]] == mix(keys[known], FINGERPRINT).astype(np.uint32)
        number = np.where(known, number, 0)
        if not len(self.first):
            return number, number * 0
        return self.first[number], np.where(known, self.count[number], 0)


def build_index(keys: np.ndarray, nulls: int, lengths: np.ndarray) -> ShardIndex:
    """From the shard's keys in ascending order, after ``nulls`` records without a key."""
    distinct, first, count = np.unique(keys, return_index=True, return_counts=True)
    distinct = distinct.view(np.uint64)
    found = build_perfect_hash(distinct)
    order = np.argsort(found.numbers(distinct))
    return ShardIndex(found, mix(distinct, FINGERPRINT).astype(np.uint32)[order], first[order] + nulls, count[order],
                      np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64), nulls)


def save_index(path: str, index: ShardIndex) -> None:
    save_arrays(path, words=index.hash.words, before=index.hash.before, level_words=index.hash.level_words,
                fingerprints=index.fingerprints, first=index.first, count=index.count, starts=index.starts,
                nulls=np.array(index.nulls))


def load_index(path: str) -> ShardIndex:
    a = load_arrays(path)
    return ShardIndex(PerfectHash(a["words"], a["before"], a["level_words"]), a["fingerprints"], a["first"],
                      a["count"], a["starts"], int(a["nulls"]))


def write_store(docs: DataFrame, folder: str, tokenizer: str, *, end_id: int = 0) -> None:
    """Encode every document, with ``end_id`` after it, and write the store to a new shared folder.

    Null and empty texts are documents of one id.  Documents without a key come
    first; repeated keys keep all their documents, in the order of their texts'
    hashes.  Ids take two bytes if the vocabulary allows, else four.  Other
    columns are ignored.
    """
    wide = max(load_tokenizer(tokenizer).get_vocab().values(), default=0) > 0xFFFF
    size = np.dtype("<u4" if wide else "<u2")
    system, at = locate(folder)
    system.create_dir(at, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name = chunk_encoder(tokenizer), fresh_name("shard")
        keys, lengths, nulls = [], [], 0
        system, at = locate(f"{folder}/{name}.ids")
        with system.open_output_stream(at) as out:
            for batch in batches:
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.frombuffer(encoder.encode(text.as_py() or ""), dtype=np.uint32)
                    out.write(np.append(ids, np.uint32(end_id)).astype(size).tobytes())
                    lengths.append(len(ids) + 1)
                    if key is None:
                        nulls += 1
                    else:
                        keys.append(key)
        if lengths:
            save_index(f"{folder}/{name}.index", build_index(np.array(keys, dtype=np.int64), nulls, np.array(lengths)))
            row = [TaskContext.get().partitionId(), name, min(keys, default=None), max(keys, default=None), nulls,
                   sum(lengths)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], pa.string() if f == "name" else pa.int64()) for f, v in zip(SHARDS.names, row)],
                names=SHARDS.names)

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, SHARDS).withColumn("id_bytes", F.lit(size.itemsize))
     .write.parquet(f"{folder}/shards"))


def read_documents(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` (unsigned 32-bit little-endian) of the documents with the given keys.

    ``start`` counts the ids of all documents before it.  Each distinct key of
    the column ``doc_id`` is looked up once in every shard whose range holds it;
    null finds the documents without a key, and unknown keys find nothing.
    """
    shards = sorted(spark.read.parquet(f"{folder}/shards").collect(), key=lambda r: r["shard"])
    if not shards:
        return spark.createDataFrame([], RECORDS)
    size = np.dtype(f"<u{shards[0]['id_bytes']}")
    before = np.cumsum([0] + [s["n_ids"] for s in shards]).tolist()
    keyed = [i for i, s in enumerate(shards) if s["first_key"] is not None]
    first = np.array([shards[i]["first_key"] for i in keyed], dtype=np.int64)
    last = np.array([shards[i]["last_key"] for i in keyed], dtype=np.int64)
    without_key = [i for i, s in enumerate(shards) if s["nulls"]]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            wanted = column.drop_null().to_numpy()
            low, high = np.searchsorted(last, wanted), np.searchsorted(first, wanted, side="right")
            spans = np.maximum(high - low, 0)
            within = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
            places = np.array(keyed, dtype=np.int64)[np.repeat(low, spans) + within] if len(keyed) else within
            nulls = without_key if column.null_count else []
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(places), pa.array(nulls, pa.int64())]),
                 pa.concat_arrays([pa.array(np.repeat(wanted, spans)), pa.nulls(len(nulls), pa.int64())])],
                names=["place", "doc_id"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, index, payload = None, None, None
        for batch in batches:
            places = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(places)]
            for i, j in zip(cuts[:-1], cuts[1:]):
                if i == j:
                    continue
                place = int(places[i])
                if place != opened:
                    path = f"{folder}/{shards[place]['name']}"
                    system, at = locate(f"{path}.ids")
                    opened, index, payload = place, load_index(f"{path}.index"), system.open_input_file(at)
                column = batch.column(1).slice(i, j - i)
                wanted = column.drop_null().to_numpy()
                begin, count = index.records(wanted)
                found = [(None, r) for r in range(index.nulls)] if column.null_count else []
                found += [(k, r) for k, b, n in zip(wanted.tolist(), begin.tolist(), count.tolist())
                          for r in range(b, b + n)]
                for part in (found[k:k + 1000] for k in range(0, len(found), 1000)):
                    ids = []
                    for _, r in part:
                        payload.seek(int(index.starts[r]) * size.itemsize)
                        raw = payload.read(int(index.starts[r + 1] - index.starts[r]) * size.itemsize)
                        ids.append(np.frombuffer(raw, dtype=size).astype("<u4").tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k for k, _ in part], pa.int64()),
                         pa.array([before[place] + int(index.starts[r]) for _, r in part], pa.int64()),
                         pa.array(ids, pa.binary())], names=RECORDS.names)

    routed = keys.select("doc_id").distinct().mapInArrow(route, "place long, doc_id long")
    return (routed.repartition(len(shards), "place").sortWithinPartitions("place", "doc_id")
            .mapInArrow(fetch, RECORDS))
