"""Comma-separated files read by many tasks each, line breaks in values included.

A line break ends a record only where an even number of quotes stands before it
in the file.  So the quotes of each file block are counted first; then every
task knows whether its block begins inside a value.  Records that lie over two
or more blocks are put together from their parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrule.workspace import stored

# file, block and place say where a part stands; a whole record both starts and ends in its part.
PARTS = "file long, block long, place int, text string, starts boolean, ends boolean"
OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


class BlockReader:
    """Joins the lines of one file block to records, and to parts of records at its ends."""

    def __init__(self, file: int, block: int, inside: bool):
        self.file, self.block, self.place = file, block, 0
        self.inside = self.begun_before = inside  # inside a quoted value
        self.held: list[str] = []
        self.header = block == 0

    def _part(self, text: str, ends: bool) -> tuple:
        self.place += 1
        return self.file, self.block, self.place, text, not self.begun_before, ends

    def read(self, lines: pa.StringArray) -> Iterator[tuple]:
        odd = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False) % 2
        inside = (np.cumsum(odd) + self.inside) % 2 == 1
        for line, still_inside in zip(lines.to_pylist(), inside.tolist()):
            self.held.append(line)
            if not still_inside:
                text, self.held = "\n".join(self.held).removesuffix("\r"), []
                if self.header:
                    self.header = False
                elif text or self.begun_before:
                    yield self._part(text, True)
                self.begun_before = False
        self.inside = bool(inside[-1]) if len(inside) else self.inside

    def finish(self) -> Iterator[tuple]:
        if self.held:
            yield self._part("\n".join(self.held), False)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in PARTS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_()]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    reader = None
    for batch in batches:
        file, block = (batch.column(i).to_numpy() for i in (0, 1))
        first = np.flatnonzero(np.append(True, (np.diff(file) != 0) | (np.diff(block) != 0)))[:batch.num_rows].tolist()
        rows: list[tuple] = []
        for a, b in zip(first, [*first[1:], batch.num_rows]):
            if reader is None or (reader.file, reader.block) != (file[a], block[a]):
                rows += reader.finish() if reader else []
                reader = BlockReader(int(file[a]), int(block[a]), batch.column(2)[a].as_py())
            rows += reader.read(batch.column(3).slice(a, b - a))
        yield as_batch(rows)
    if reader:
        yield as_batch(list(reader.finish()))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the text of each record of the files, without their header lines and blank lines."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = stored(lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
                    .select("file", "block", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside")), "file-blocks")
    any_inside = not blocks.where("inside").isEmpty()
    # One small row for each file block, which holds a hundred megabytes or so.
    parts = lines.join(F.broadcast(blocks), ["file", "block"]).select("file", "block", "inside", "value").mapInArrow(_parts, PARTS)
    whole = parts.where("starts and ends").select(F.col("text").alias("record"))
    if not any_inside:
        return whole
    number = F.sum(F.col("starts").cast("int")).over(Window.partitionBy("file").orderBy("block", "place"))
    cut = (parts.where("not (starts and ends)").withColumn("number", number).groupBy("file", "number")
           .agg(F.array_sort(F.collect_list(F.struct("block", "place", "text"))).alias("parts")))
    return whole.union(cut.select(F.array_join("parts.text", "\n")))


def read_header_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Comma-separated files with a header line each, every column a string exactly as written.

    A value with a comma, quote or line break stands in double quotes, inner
    quotes doubled; no other value holds a quote.  Empty cells are null.
    """
    fields = F.from_csv("record", schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), OPTIONS)
    return read_csv_records(spark, path).select(fields.alias("fields")).select(
        *[F.nullif(F.col("fields")[c], F.lit("")).alias(c) for c in schema.names])
