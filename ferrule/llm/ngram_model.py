"""Three-word language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and word triples; a pair counts by the different words before it.  The model is a folder of sorted hash
arrays, which workers memory-map to score texts.  Texts are lower-cased for
A-Z, words end at ASCII white space, and an end token closes every text; it
also stands before the first word.

Pairs lie in cells by their hashes and triples by their middle words, those of
a frequent middle word in many cells.  The number of cells grows with the
tokens.  Between tasks counts travel in packed blocks, one for each cell.

All words that the model doesn't know are one unknown word, which has an even
share of the chance that the discounts keep back.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferrule.llm.hash_arrays import coded_rows, find_rows, mix, pack, rows_at, save_rows, smallest, unpack
from ferrule.llm.shared_files import fresh_name, locate, map_file, save_file
from ferrule.llm.words import word_hashes

END = b"\n"
ADDED = 0.1          # added to every count of the plain unigram score
BYTES_PER_WORD_SHARD = 1 << 28
TOKENS_PER_CELL = 1 << 20
TOKENS_AT_ONCE = 1 << 20
CHARS_AT_ONCE = 1 << 22
# Blocks for a cell, and below cell 0 what is known of each file written: its kind, cell, name and sums.
BLOCKS = pa.schema([("cell", pa.int64()), ("block", pa.binary()), ("kind", pa.string()), ("place", pa.int64()),
                    ("name", pa.string()), ("size", pa.int64()), ("seen", pa.list_(pa.int64()))])
BLOCK_COLUMNS = "cell long, block binary, kind string, place long, name string, size long, seen array<long>"
SCORES = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
                       T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])


def tokens_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts in order, and how many each text has."""
    words = [[*(t or "").encode().lower().split(), END] for t in texts]
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    return np.concatenate([np.zeros(0, dtype=np.uint64), *map(word_hashes, words)]), lengths


def _in_parts(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in lists that end once they hold enough characters."""
    part, chars = [], 0
    for text in texts:
        part.append(text)
        chars += len(text or "")
        if chars >= CHARS_AT_ONCE:
            yield part
            part, chars = [], 0
    if part:
        yield part


def _token_runs(batches: Iterator[pa.RecordBatch], at_least: int) -> Iterator[np.ndarray]:
    """Token hashes of whole texts, many texts together."""
    run, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            for part in _in_parts(batch.column(0).slice(at, 1000).to_pylist()):
                run.append(tokens_of(part)[0])
                size += len(run[-1])
                if size >= at_least:
                    yield np.concatenate(run)
                    run, size = [], 0
    if run:
        yield np.concatenate(run)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first) if len(values) else values


def _merged(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by hash, and where in it each distinct hash begins."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(order)])


def _blocks(cells: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """One packed block for each cell; rows keep their order, in which the first column rises."""
    order = np.argsort(cells.astype(np.uint16) if cells.max(initial=0) < 1 << 16 else cells, kind="stable")
    cells, columns = cells[order], [c[order] for c in columns]
    first = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]])[:len(cells)])
    ends = [*first[1:].tolist(), len(cells)]
    rows = [{"cell": int(cells[i]), "block": pack(*[c[i:j] for c in columns])} for i, j in zip(first.tolist(), ends)]
    return pa.Table.from_pylist(rows, schema=BLOCKS)


def _written(kind: str, place: int, name: str, size: int, counts: np.ndarray) -> pa.Table:
    """What is known of a file: how many of its counts are 1, 2, 3, 4 and more than 2, and their sum."""
    seen = [*[int((counts == c).sum()) for c in (1, 2, 3, 4)], int((counts > 2).sum()), int(counts.sum())]
    row = {"cell": -1 - place, "kind": kind, "place": place, "name": name, "size": size, "seen": seen}
    return pa.Table.from_pylist([row], schema=BLOCKS)


def _by_cell(blocks: DataFrame, save) -> DataFrame:
    """``save(cell, columns)`` for the joined blocks of each cell; facts of files pass unchanged."""
    def run(key: tuple, group: pa.Table) -> pa.Table:
        cell = key[0].as_py()
        return group.cast(BLOCKS) if cell < 0 else save(cell, unpack(group["block"].to_pylist()))

    return blocks.groupBy("cell").applyInArrow(run, BLOCK_COLUMNS)


@dataclass
class Vocabulary:
    """Word hashes in order, in shards by their first bits.

    A word's number is its place by falling count in its shard, times the number
    of shards, plus its shard.  So frequent words have small numbers, which
    pack well.
    """

    folder: str
    names: list[str]
    sizes: list[int]

    def __post_init__(self):
        self.unknown = len(self.names) * max(self.sizes)  # above all other numbers
        none = [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        self.shards = [map_file(f"{self.folder}/{n}") if n else none for n in self.names]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each of the ascending ``hashes``."""
        number, count = np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=np.int64)
        edges = [(i << 64) // len(self.shards) for i in range(len(self.shards))]
        cuts = np.searchsorted(hashes, np.array(edges, dtype=np.uint64)).tolist()
        for shard, (i, j) in enumerate(zip(cuts, [*cuts[1:], len(hashes)])):
            known, places, counts = self.shards[shard]
            if i < j and len(known):
                at = np.minimum(np.searchsorted(known, hashes[i:j]), len(known) - 1)
                place = places[at].astype(np.int64)
                number[i:j] = place * len(self.shards) + shard
                count[i:j] = np.where(known[at] == hashes[i:j], counts[place], 0)
        return np.where(count > 0, number, self.unknown), count


@lru_cache(maxsize=2)
def _vocabulary(folder: str, names: tuple[str, ...], sizes: tuple[int, ...]) -> Vocabulary:
    return Vocabulary(folder, list(names), list(sizes))


@dataclass
class TokenTriples:
    """The tokens of some texts, each with the two tokens before it."""

    number: np.ndarray  # by distinct token: its number in the model, and its count in training
    count: np.ndarray
    end: int            # which distinct token is the end; -1 if none is
    earlier: np.ndarray  # by token: which distinct tokens are the two before it, and which it is
    first: np.ndarray
    second: np.ndarray


def _tripled(vocabulary: Vocabulary, hashes: np.ndarray) -> TokenTriples:
    """Triples that end at the third and all later tokens; two end tokens stand before a text."""
    distinct, at = np.unique(hashes, return_inverse=True)
    number, count = vocabulary.find(distinct)
    end = np.flatnonzero(distinct == word_hashes([END])[0])
    end = int(end[0]) if len(end) else -1  # a piece of a long text may hold none
    first = at[1:-1]
    return TokenTriples(number, count, end, np.where(first == end, end, at[:-2]), first, at[2:])


def _after_ends(hashes: np.ndarray) -> np.ndarray:
    return np.concatenate([word_hashes([END, END]), hashes])


def _count_triples(found: TokenTriples) -> tuple[np.ndarray, ...]:
    """The distinct triples by middle, first and last word, how often each occurs, and the count of its middle word.

    Three places among at most 2^21 distinct tokens fit into one number.
    """
    number, one, place = np.unique(found.number, return_index=True, return_inverse=True)
    place = place.astype(np.uint64)
    triples = place[found.first] << np.uint64(42) | place[found.earlier] << np.uint64(21) | place[found.second]
    triples, n = np.unique(triples, return_counts=True)
    middle, first, last = ((triples >> np.uint64(shift) & np.uint64((1 << 21) - 1)).astype(np.int64)
                           for shift in (42, 21, 0))
    return number[middle], number[first], number[last], n, found.count[one][middle]


def _triple_cells(middle: np.ndarray, hashes: np.ndarray, share: np.ndarray, cell_bits: int) -> np.ndarray:
    """Triples of one middle word share a cell, unless its share of all tokens would fill over a quarter of one.

    Then they are dealt into parts of about that size.
    """
    parts = (1 + 4 * share * (1 << cell_bits)).astype(np.uint64)
    return mix(middle, hashes % parts) >> np.uint64(64 - cell_bits)


def _in_cell(cell: np.ndarray | int, hashes: np.ndarray, cell_bits: int) -> np.ndarray:
    """The hashes with the cell as their first bits."""
    return np.asarray(cell, dtype=np.uint64) << np.uint64(64 - cell_bits) | hashes >> np.uint64(cell_bits)


@dataclass
class ModelFacts:
    """What the arrays don't hold: names of files, sizes and totals."""

    word_names: list[str]
    word_sizes: list[int]
    triple_names: list[str]
    pair_names: list[str]
    stat_names: list[str]
    tokens: int            # tokens and distinct tokens in the training texts
    distinct: int
    triple_discounts: list[float]  # for triples seen once, twice, more often
    discounts: list[float]       # the same for pairs by the number of words before them
    word_discounts: list[float]  # the same for words by the number of words before them
    all_before: int        # sum of these numbers over all words, and what the discounts keep back of it
    kept_back: float


def _discounts(n: list[int]) -> list[float]:
    """Modified Kneser-Ney discounts from how many things were seen one to four times.

    Too few counts, or counts that give no proper discount, give the usual fixed ones.
    """
    if min(n) > 0:
        y = n[0] / (n[0] + 2 * n[1])
        found = [c - (c + 1) * y * n[c] / n[c - 1] for c in (1, 2, 3)]
        if all(0 < d < c for c, d in enumerate(found, 1)):
            return found
    return [0.5, 1.0, 1.5]


def _followed(n: np.ndarray) -> list[np.ndarray]:
    """What a context sums over the things after it: their counts, and how many have 1, 2 and more."""
    return [n, n == 1, n == 2, n > 2]


def fit_ngram_model(texts: DataFrame, folder: str) -> None:
    """Count the column ``text`` and write a model to a new shared folder.

    Null and empty texts count as an end token alone.  No texts give a model
    that knows no word.
    """
    spark = texts.sparkSession
    texts = texts.select("text")
    system, at = locate(folder)
    system.create_dir(at, recursive=True)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    word_bits = 3 + (size // BYTES_PER_WORD_SHARD).bit_length()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _token_runs(batches, 4 * TOKENS_AT_ONCE):
            words, n = np.unique(run, return_counts=True)
            yield from _blocks((words >> np.uint64(64 - word_bits)).astype(np.int64), words, n).to_batches()

    def save_words(shard: int, columns: list[np.ndarray]) -> pa.Table:
        words, n = columns[0].view(np.uint64), columns[1]
        order, first = _merged(words)
        n, name = _sums(n[order], first), fresh_name("words")
        falling = np.argsort(-n, kind="stable")
        places = np.empty(len(n), dtype=np.int64)
        places[falling] = np.arange(len(n))
        save_file(f"{folder}/{name}", words[order][first], smallest(places), smallest(n[falling]))
        return _written("words", shard, name, len(n), n)

    def files(written: DataFrame, label: str) -> dict[str, dict[int, dict]]:
        """Facts of all files by kind and place."""
        written.drop("block").write.parquet(f"{folder}/{label}")
        found = {}
        for row in spark.read.parquet(f"{folder}/{label}").collect():  # one for each file
            found.setdefault(row["kind"], {})[row["place"]] = row
        return found

    word_files = files(_by_cell(texts.mapInArrow(count_words, BLOCK_COLUMNS), save_words), "word_files").get("words", {})
    shards = range(1 << word_bits)
    names = tuple(word_files[i]["name"] if i in word_files else "" for i in shards)
    sizes = tuple(word_files[i]["size"] if i in word_files else 0 for i in shards)
    tokens = sum(r["seen"][-1] for r in word_files.values())
    cell_bits = 1 + (tokens // TOKENS_PER_CELL // 2).bit_length()

    def cells_of(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - cell_bits)).astype(np.int64)

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(folder, names, sizes)
        for run in _token_runs(batches, TOKENS_AT_ONCE):
            run = _after_ends(run)
            for start in range(0, len(run) - 2, TOKENS_AT_ONCE):
                *words, n, count = _count_triples(_tripled(vocabulary, run[start:start + TOKENS_AT_ONCE + 2]))
                cells = _triple_cells(words[0], mix(*words), count / tokens, cell_bits)
                yield from _blocks(cells.astype(np.int64), *words, n).to_batches()

    def save_triples(cell: int, columns: list[np.ndarray]) -> pa.Table:
        *words, n = columns
        hashes = _in_cell(cell, mix(*words), cell_bits)
        order, first = _merged(hashes)
        n, kept = _sums(n[order], first), order[first]
        b, a, c = (w[kept] for w in words)
        name = fresh_name("triples")
        save_rows(f"{folder}/{name}", hashes[kept], cell_bits, n[:, None])
        # Each triple is one more word before its last two, and follows its first two.
        x, y = np.concatenate([a, b]), np.concatenate([b, c])
        hashes = mix(x, y)
        order, first = _merged(hashes)
        none = np.zeros(len(n), dtype=np.int64)
        values = [_sums(np.concatenate(v)[order], first) for v in
                  [(none, none + 1), *[(v.astype(np.int64), none) for v in _followed(n)]]]
        kept = order[first]
        x, y, hashes = x[kept], y[kept], hashes[kept]
        order = np.argsort((x << 32) + y)  # neighbours differ little, so blocks pack well
        return pa.concat_tables([_blocks(cells_of(hashes[order]), x[order], y[order], *[v[order] for v in values]),
                                 _written("triples", cell, name, len(n), n)])

    def save_pairs(cell: int, columns: list[np.ndarray]) -> pa.Table:
        x, y, *values = columns
        hashes = mix(x, y)
        order, first = _merged(hashes)
        values = [_sums(v[order], first) for v in values]
        kept = order[first]
        name = fresh_name("pairs")
        save_rows(f"{folder}/{name}", hashes[kept], cell_bits, np.column_stack(values))
        n = values[0]
        x, y, seen = x[kept][n > 0], y[kept][n > 0], n[n > 0]
        words, at = np.unique(np.concatenate([x, y]), return_inverse=True)
        sums = [np.bincount(at[len(x):], minlength=len(words)),
                *[np.bincount(at[:len(x)], weights=v, minlength=len(words)) for v in _followed(seen)]]
        return pa.concat_tables([_blocks(words % len(shards), words, *[s.astype(np.int64) for s in sums]),
                                 _written("pairs", cell, name, len(n), n)])

    def save_stats(shard: int, columns: list[np.ndarray]) -> pa.Table:
        words, *values = columns
        order, first = _merged(words)
        stats = np.zeros((sizes[shard], len(values)), dtype=np.int64)
        stats[words[order][first] // len(shards)] = np.column_stack([_sums(v[order], first) for v in values])
        name = fresh_name("stats")
        save_file(f"{folder}/{name}", *coded_rows(stats))
        return _written("stats", shard, name, len(stats), stats[:, 0])

    counted = texts.mapInArrow(count_triples, BLOCK_COLUMNS)
    found = files(_by_cell(_by_cell(_by_cell(counted, save_triples), save_pairs), save_stats), "model_files")

    def named(kind: str, places: range) -> list[str]:
        own = found.get(kind, {})
        return [own[i]["name"] if i in own else "" for i in places]

    seen = {kind: [sum(r["seen"][i] for r in found.get(kind, {}).values()) for i in range(6)]
            for kind in ("triples", "pairs", "stats")}
    discounts = {kind: _discounts(n[:4]) for kind, n in seen.items()}
    once, twice, _, _, more, all_before = seen["stats"]
    cells = range(1 << cell_bits)
    facts = ModelFacts(list(names), list(sizes), named("triples", cells), named("pairs", cells), named("stats", shards),
                       tokens, sum(sizes), discounts["triples"], discounts["pairs"], discounts["stats"], all_before,
                       float(np.dot(discounts["stats"], [once, twice, more])))
    with system.open_output_stream(f"{at}/facts.json") as out:
        out.write(json.dumps(asdict(facts)).encode())


class NgramModel:
    """A fitted model, its arrays memory-mapped."""

    def __init__(self, folder: str):
        system, at = locate(folder)
        with system.open_input_stream(f"{at}/facts.json") as source:
            self.facts = f = ModelFacts(**json.loads(source.read()))
        self.vocabulary = Vocabulary(folder, f.word_names, f.word_sizes)
        self.triples, self.pairs, self.stats = (
            [map_file(f"{folder}/{n}") if n else None for n in names]
            for names in (f.triple_names, f.pair_names, f.stat_names))
        self.types = f.distinct + 1  # the unknown word among them

    @staticmethod
    def _discount(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
        return np.array([0.0, *discounts])[np.minimum(counts, 3)]

    def _stats_of(self, numbers: np.ndarray) -> np.ndarray:
        """Sums of each of the words; 0 for the unknown word."""
        out = np.zeros((len(numbers), 5), dtype=np.int64)
        shards = np.where(numbers < self.vocabulary.unknown, numbers % len(self.stats), len(self.stats))
        order = np.argsort(shards)
        cuts = np.searchsorted(shards[order], np.arange(len(self.stats) + 1)).tolist()
        for coded, i, j in zip(self.stats, cuts, cuts[1:]):
            if i < j and coded:
                out[order[i:j]] = rows_at(coded, numbers[order[i:j]] // len(self.stats))
        return out

    def _mixed(self, count: np.ndarray, context: np.ndarray, discounts: list[float], fewer: np.ndarray) -> np.ndarray:
        """Discounted share of each token in its context, and the share kept back spread as with fewer words before."""
        total = context[:, 0]
        return np.where(total > 0, (count - self._discount(count, discounts) + context[:, 1:] @ discounts * fewer)
                        / np.maximum(total, 1), fewer)

    def chances(self, found: TokenTriples) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each token after the one, and after the two before it, the unknown word being one word."""
        f, number = self.facts, found.number
        stats = self._stats_of(number)
        before = stats[:, 0]
        alone = ((before - self._discount(before, f.word_discounts) + f.kept_back / self.types) / f.all_before
                 if f.all_before else np.full(len(before), 1 / self.types))
        a, b, c = number[found.earlier], number[found.first], number[found.second]
        # The pair that ends at a token is the context of the next; the start of a text is a context of its own.
        end = number[[found.end]]
        pairs = find_rows(self.pairs, mix(np.concatenate([a[:1], b, end]), np.concatenate([b[:1], c, end])), 5)
        context = np.where(found.first == found.end, len(pairs) - 1, np.arange(len(c)))
        after_one = self._mixed(pairs[1:-1, 0], stats[found.first, 1:], f.discounts, alone[found.second])
        hashes, cell_bits = mix(b, a, c), len(self.triples).bit_length() - 1
        cells = _triple_cells(b, hashes, found.count[found.first] / max(f.tokens, 1), cell_bits)
        count = find_rows(self.triples, _in_cell(cells, hashes, cell_bits), 1)[:, 0]
        return after_one, self._mixed(count, pairs[context, 1:], f.triple_discounts, after_one)

    def score(self, texts: list[str | None]) -> pd.DataFrame:
        """``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each text."""
        f = self.facts
        hashes, lengths = tokens_of(texts)
        found = _tripled(self.vocabulary, _after_ends(hashes))
        count, chance = found.count[found.second], self.chances(found)[1]
        base = np.log10((count + ADDED) / (f.tokens + ADDED * (f.distinct + 1)))
        starts = np.cumsum(lengths) - lengths
        return pd.DataFrame({"n_tokens": lengths, "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                             "base_score": np.add.reduceat(base, starts),
                             "score": np.add.reduceat(np.log10(chance), starts)})


@lru_cache(maxsize=2)
def load_ngram_model(folder: str) -> NgramModel:
    return NgramModel(folder)


def score_texts(docs: DataFrame, folder: str, *, also: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, token counts, ``base_score``, ``score`` and ``perplexity`` for each document.

    Scores are log10 chances of the whole text with its end token;
    ``base_score`` is that of a plain unigram model.  A null or empty text is
    its end token alone.  Every row is scored for itself, repeated and null ids
    included.  Of other columns those named in ``also`` are passed on.
    """
    @F.pandas_udf(SCORES)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_ngram_model(folder)
        for batch in batches:
            parts = [model.score(part) for part in _in_parts(batch.tolist())]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=SCORES.names)

    return (docs.select("doc_id", *also, scored("text").alias("s")).select("doc_id", *also, "s.*")
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
