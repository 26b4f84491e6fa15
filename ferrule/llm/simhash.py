"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of eight bytes within three bits of each other share at least five
bytes in place.  An inverted index over byte positions finds the pairs: each
posting is keyed by four positions at once, and the fourteen position sets are
chosen so that any three differing bytes leave one set untouched.  Within a
posting the shared bytes of a pair are tallied, pairs below five are dropped,
and the rest verified by their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrule.llm.components import connected_components
from ferrule.workspace import new_run_dir

SEED = 42
BYTES = 8
# Every three positions lie in exactly one of these sets, and the rest of each set is a set too.
POSITION_SETS = [s for s in combinations(range(BYTES), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
MAX_BITS = 3
LINKS = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word sequences, as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words is one sequence; null or without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(g, SEED) for g in grams]), dtype=np.uint8).reshape(-1, BYTES)
    counts = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def star_links(values: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all close pairs of ``values`` do.

    Each group that close pairs connect becomes a star around its first member,
    so there are fewer links than values, however many pairs are close.
    """
    ends, centres = [], []
    rest = np.unique(values)
    while len(rest) > 1:
        centre, frontier, rest = rest[0], [rest[0]], rest[1:]
        while frontier and len(rest):
            differ = rest ^ frontier.pop()
            shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            near = (shared >= BYTES - max_bits) & (np.bitwise_count(differ) <= max_bits)
            if near.any():
                found, rest = rest[near], rest[~near]
                ends.append(found)
                centres.append(np.full(len(found), centre))
                frontier.extend(found)
    empty = np.zeros(0, dtype=np.uint64)
    return np.concatenate([empty, *ends]), np.concatenate([empty, *centres])


def fingerprint_links(prints: DataFrame, *, max_bits: int = MAX_BITS, block: int = 2048) -> DataFrame:
    """Links ``(a, b)`` that connect distinct fingerprints ``print`` within ``max_bits`` bits.

    A posting is dealt out in blocks of about ``block`` fingerprints, and every
    two blocks meet in one cell, so no task holds a whole hot posting and all
    close pairs are still seen.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(0)
            values = cells.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            at = cells.offsets.to_numpy() - cells.offsets[0].as_py()
            found = [star_links(values[i:j], max_bits) for i, j in zip(at[:-1], at[1:])]
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=LINKS.names)

    masks = [sum(0xFF << 8 * p for p in s) for s in POSITION_SETS]
    posts = prints.select("print", F.posexplode(F.array(*[
        F.col("print").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks])).alias("which", "part"))
    blocks = (posts.groupBy("which", "part").count().where("count > 1")
              .select("which", "part", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    cells = (posts.join(blocks, ["which", "part"])
             .select("which", "part", "print", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .groupBy("which", "part", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .agg(F.collect_list("print").alias("prints")))
    return cells.select("prints").mapInArrow(link, LINKS)


def near_duplicates(docs: DataFrame, *, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint`` (hex) and ``component_id`` for each document.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits (up to three); ``component_id`` is the smallest ``doc_id`` that links
    reach, null only if no linked document has an id.  Documents without words
    share one fingerprint and are linked like others.  Repeated rows give
    repeated rows; other columns are ignored.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")

    @F.pandas_udf(T.LongType())
    def marked(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    spark = docs.sparkSession
    path = new_run_dir(spark, "fingerprints")
    docs.select("doc_id", marked("text").alias("print")).write.parquet(path)
    prints = spark.read.parquet(path)
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(fingerprint_links(distinct.select("print"), max_bits=max_bits))
    rooted = (distinct.join(roots, distinct["print"] == roots["node"], "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return (prints.join(named.select("print", "component_id"), "print")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))


def one_of_each_group(docs: DataFrame, *, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group, with all its columns.

    Of rows that repeat both id and text one stays; different texts under one
    id stay or go together.  A document without an id stays only where no
    document of its group has one, and then one such text stays.
    """
    # Texts without an id get numbers behind all ids.
    key = F.coalesce("doc_id", F.xxhash64("text").bitwiseAND((1 << 62) - 1) + F.lit(1 << 62))
    kept = (near_duplicates(docs.withColumn("doc_id", key), shingle_words=shingle_words, max_bits=max_bits)
            .where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct())
    return docs.join(kept, key == kept["kept_id"], "left_semi").dropDuplicates(["doc_id", "text"])
