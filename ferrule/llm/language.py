"""Language identification by compression.

For each language a zstandard compressor knows some text of that language as a
raw-content dictionary.  A text is taken to be in the language whose compressor
makes it smallest.  Only its letters and single spaces between words count.  It
is compressed in short blocks, so that a long text leans on the dictionary
throughout and not on its own beginning.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")
PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("accepted", T.BooleanType())])


def plain_letters(text: str) -> str:
    return NO_LETTERS.sub(" ", text.lower())


def gather_dictionaries(labelled: DataFrame, *, texts_per_language: int = 400,
                        slice_chars: int = 250) -> dict[str, bytes]:
    """Dictionary text by language from rows of ``doc_id``, ``text`` and ``lang``.

    The sample is bounded: ``texts_per_language`` texts, those with the
    smallest hash of id and text, each giving one slice of ``slice_chars``
    characters from a place that the hash picks.  Rows without a language, or
    without text, teach nothing.
    """
    usable = labelled.select("doc_id", "text", "lang").where("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return {}
    draw = F.xxhash64("doc_id", "text")
    # Twice the wanted share of each language passes, and the smallest are then taken.
    passes = reduce(lambda a, b: a | b, [
        (F.col("lang") == lang) & (F.pmod(draw, F.lit(1_000_000)) < int(2_000_000 * texts_per_language / n) + 1)
        for lang, n in counts.items()])
    start = F.pmod(F.shiftright(draw, 20), F.greatest(F.length("text") - slice_chars, F.lit(1))).cast("int") + 1
    rows = (usable.where(passes)
            .select("lang", F.pmod(draw, F.lit(1_000_000)).alias("draw"),
                    F.substring("text", start, F.lit(slice_chars)).alias("part"))
            .orderBy("draw", "part").limit(3 * texts_per_language * len(counts)).collect())
    return {lang: plain_letters("\n".join([r["part"] for r in rows if r["lang"] == lang][:texts_per_language])).encode()
            for lang in sorted(counts)}


class LanguageCompressors:
    """One compressor for each language, built from its dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], *, block_bytes: int = 1024, level: int = 12):
        self.block_bytes = block_bytes
        self.compressors = {}
        for lang, content in dictionaries.items():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            self.compressors[lang] = zstandard.ZstdCompressor(
                dict_data=known, write_content_size=False, write_dict_id=False)

    def sizes(self, text: str) -> dict[str, int]:
        """Compressed size of the whole text under each language's dictionary."""
        raw = plain_letters(text).encode()
        blocks = [raw[i:i + self.block_bytes] for i in range(0, len(raw), self.block_bytes)]
        return {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in self.compressors.items()}

    def predict(self, text: str | None, min_margin: float) -> tuple[str, float, bool]:
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        ranked = sorted((size, lang) for lang, size in self.sizes(text).items())
        margin = 1 - ranked[0][0] / ranked[1][0] if len(ranked) > 1 else 1.0
        return ranked[0][1], margin, margin >= min_margin


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], *, min_margin: float = 0.02,
                       also: tuple[str, ...] = ()) -> DataFrame:
    """``lang_pred``, ``score`` and ``accepted`` for each document.

    ``score`` is the share by which the best language's size is below the
    second best's; where it is under ``min_margin`` the nearest language is
    still named but not ``accepted``.  Ties go to the first name.  Null texts
    and texts without a letter are ``und``.  Every row is judged by its whole
    text alone; repeated and null ids don't matter.  Of other columns those named
    in ``also`` are passed on.
    """
    @F.pandas_udf(PREDICTION)
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = LanguageCompressors(dictionaries)
        for batch in texts:
            yield pd.DataFrame([compressors.predict(t, min_margin) for t in batch], columns=PREDICTION.names)

    return docs.select("doc_id", *also, predict("text").alias("p")).select("doc_id", *also, "p.*")
