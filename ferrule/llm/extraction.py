"""Main text of web pages, by the templates that pages of a host share.

Every element of a page is a token, named by its place: the elements around it
and its number among equal siblings.  Tokens that occur on exactly the same
pages of a host form an equivalence class.  As places are ordered and nested,
so are the tokens of a class, on each of its pages: together they are a
template, and the text that changes from page to page fills its slots.  The main
slot is the innermost element that holds nearly all of that text.

On a page with a main or article element that element tells which slot is meant;
other pages give the text of their host's main slot.  Texts within it stay, also
those that the host's pages share.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrule.llm.html_blocks import HEADINGS, Block, main_blocks, text_blocks

MAIN_SHARE = 0.8  # of the changing text, in the main slot
# Elements that hold a single text rather than an article.
SINGLE = HEADINGS | frozenset("p li dt dd td th tr pre blockquote figcaption caption option".split())
TOKENS = T.StructType([T.StructField("host", T.StringType()), T.StructField("place", T.StringType()),
                       T.StructField("vector", T.LongType()), T.StructField("pages", T.LongType()),
                       T.StructField("chars", T.LongType()), T.StructField("titles", T.LongType()),
                       T.StructField("least", T.LongType()), T.StructField("most", T.LongType())])


def _hash(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts)) - (1 << 63)


def _host(url):
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))


def _around(place: str) -> Iterator[str]:
    """A place and those of all elements around it."""
    while place:
        yield place
        place = place.rpartition("/")[0]


def page_tokens(html: str) -> dict[str, tuple[int, int, int]]:
    """By place: characters of text that may be an article's, those of them in a first heading, and a hash of the text."""
    texts: dict[str, list[Block]] = {}
    for block in text_blocks(html):
        texts.setdefault(block.place, []).append(block)
    found = {place: (0, 0, 0) for own in texts for place in _around(own)}
    for place, blocks in texts.items():
        chars = sum(len(b.text) for b in blocks if not b.outside and not b.wraps and b.linked < 0.9)
        found[place] = chars, chars * (blocks[0].tag == "h1"), _hash(*(b.text for b in blocks))
    return found


def main_slot(elements: list[dict]) -> str | None:
    """The innermost element of a class that holds the changing titles and nearly all of the changing text."""
    places = {e["place"] for e in elements}
    top = [e for e in elements if e["place"].rpartition("/")[0] not in places]
    chars, titles = (sum(e[c] for e in top) for c in ("chars", "titles"))
    holding = [e["place"] for e in elements if chars and e["chars"] >= MAIN_SHARE * chars and e["titles"] == titles
               and e["place"].rpartition("/")[2].partition(".")[0] not in SINGLE]
    return max(holding, key=lambda place: (place.count("/"), place), default=None)


def host_templates(pages: DataFrame, *, min_pages: int = 5) -> DataFrame:
    """``host`` and ``slots``, the places of the main slots of its templates.

    A class needs ``min_pages`` pages.  Hosts whose pages all hold the same texts
    have no slots.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple[str, str], list[int]] = {}
            for host, url, html in zip(*(c.to_pylist() for c in batch.columns)):
                page = _hash(url, html)
                for place, (chars, titles, text) in page_tokens(html).items():
                    s = sums.setdefault((host, place), [0, 0, 0, 0, text, text])
                    s[:] = s[0] ^ page, s[1] + 1, s[2] + chars, s[3] + titles, min(s[4], text), max(s[5], text)
            rows = [(*key, *s) for key, s in sums.items()]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[i] for r in rows], pa.string() if i < 2 else pa.int64()) for i in range(len(TOKENS))
            ], names=TOKENS.names)

    @F.pandas_udf(T.StringType())
    def slot_of(classes: pd.Series) -> pd.Series:
        return pd.Series([main_slot(list(elements)) for elements in classes], dtype=object)

    found = (pages.select(_host("url").alias("host"), "url", "html").where("host != '' and html is not null")
             .mapInArrow(tokens, TOKENS).groupBy("host", "place")
             .agg(F.bit_xor("vector").alias("vector"), *[F.sum(c).alias(c) for c in ("pages", "chars", "titles")],
                  F.min("least").alias("least"), F.max("most").alias("most")))
    # An element whose text never changes adds none to the elements around it.
    changing = F.when((F.col("pages") < min_pages) | (F.col("least") != F.col("most")), 1).otherwise(0)
    parts = F.split("place", "/")
    around = F.transform(F.sequence(F.lit(2), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nested = (found.select("host", F.explode(around).alias("place"), (F.col("chars") * changing).alias("chars"),
                           (F.col("titles") * changing).alias("titles"),
                           F.size(parts).alias("depth"), "vector", "pages")
              .withColumn("own", F.size(F.split("place", "/")) == F.col("depth"))
              .groupBy("host", "place").agg(F.sum("chars").alias("chars"), F.sum("titles").alias("titles"),
                                            F.max(F.when(F.col("own"), F.col("vector"))).alias("vector"),
                                            F.max(F.when(F.col("own"), F.col("pages"))).alias("pages")))
    classes = (nested.where(F.col("pages") >= min_pages).groupBy("host", "vector")
               .agg(F.collect_list(F.struct("place", "chars", "titles")).alias("elements")))
    return (classes.select("host", slot_of("elements").alias("slot")).where("slot is not null")
            .groupBy("host").agg(F.collect_set("slot").alias("slots")))


def main_text(html: str | None, slots: frozenset[str] = frozenset()) -> str:
    """A page's main text: one line for each block, empty if there is none.

    ``slots`` are the main slots of the host's templates; the innermost one that
    the page has counts, unless an element of the page marks its main text.
    """
    blocks = list(text_blocks(html or ""))
    if slots and not any(b.main and not b.outside for b in blocks):
        own = max((place for b in blocks for place in _around(b.place) if place in slots),
                  key=lambda place: place.count("/"), default=None)
        blocks = [b for b in blocks if own is None or own in _around(b.place)]
    return "\n".join(b.text for b in main_blocks(blocks))


def extract_main_text(pages: DataFrame, *, min_pages: int = 5, host_parts: int = 64) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for each page.

    Null or empty html gives an empty text.  Pages without a host in their url
    have no template and are judged by their elements alone.  Repeated rows
    give repeated rows; other columns are ignored.  A host's pages are dealt
    out in ``host_parts`` parts, each with a copy of the slots, so that a large
    host doesn't end up in one task.  Pages travel to their templates compressed.
    """
    @F.pandas_udf(T.BinaryType())
    def packed(html: pd.Series) -> pd.Series:
        pack = zstandard.ZstdCompressor(level=3).compress
        return pd.Series([pack((h or "").encode()) for h in html], dtype=object)

    @F.pandas_udf(T.StringType())
    def extracted(html: pd.Series, slots: pd.Series) -> pd.Series:
        unpack = zstandard.ZstdDecompressor().decompress
        return pd.Series([main_text(unpack(h).decode(), frozenset(s) if s is not None else frozenset())
                          for h, s in zip(html, slots)], dtype=object)

    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(host_parts)).cast("int")
    hosted = pages.select("page_id", "url", packed("html").alias("html"), _host("url").alias("host"), part.alias("part"))
    templates = host_templates(pages, min_pages=min_pages).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(host_parts - 1))))
    return (hosted.join(templates, ["host", "part"], "left")
            .select("page_id", "url", extracted("html", "slots").alias("text")))
