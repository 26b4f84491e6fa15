"""Finds credentials in texts with built-in Spark functions only.

Fixed patterns find key assignments, access key ids and long hexadecimal runs.
Other long strings are candidates: the Shannon entropy of a window sliding over
each is kept up from the counts of its characters, and a candidate whose
densest window passes the limit of its character class is reported too, unless
an allow-list pattern explains it.  Spans of the fixed patterns end a candidate,
and where one isn't reported whole, its parts between plain words are judged.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
MIN_ASSIGNED = 8
# Kinds of spans in their order, with the pattern of each.
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
CANDIDATE = r"[A-Za-z0-9+/=_-]{20,}"
# Part of a candidate between plain words, such as those of a path or a name before "=".  Other separators don't
# end a part, as keys may hold them.
PLAIN_WORD = r"(?:[A-Z]?[a-z]{2,}|[A-Z]{3,})[0-9]{0,3}(?![A-Za-z0-9+])"
PART = rf"(?<![A-Za-z0-9+])(?=[A-Za-z0-9+])(?:(?!(?<![A-Za-z0-9+]){PLAIN_WORD})[A-Za-z0-9+/=_-]){{20,}}(?<![/_-])"
ALPHABETS = {"hex_entropy": "0123456789abcdefABCDEF",
             "text_entropy": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-"}
# Strings that look random but aren't secrets: words, plain numbers, UUIDs and samples from manuals.
ALLOWED = (r"^[A-Za-z+/=_-]+$", r"^[0-9+/=_-]+$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"(?i)example|sample|dummy|placeholder|xxxx")
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class EntropyRule:
    """Window length and the entropy limit, in bits, of each character class."""

    window: int = 20
    limits: dict[str, float] = field(default_factory=lambda: {"hex_entropy": 3.0, "text_entropy": 3.7})
    allowed: tuple[str, ...] = ALLOWED


def matches_of(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (start, end, value), in code points, end exclusive."""
    return F.transform(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), lambda found: F.when(
        F.size(found) > 0,
        F.aggregate(
            F.arrays_zip(found.alias("value"), F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap")),
            F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans")),
            lambda state, m: F.struct(
                (state["at"] + F.length(m["gap"]) + F.length(m["value"])).alias("at"),
                F.concat(state["spans"], F.array(F.struct(
                    (state["at"] + F.length(m["gap"])).alias("start"),
                    (state["at"] + F.length(m["gap"]) + F.length(m["value"])).alias("end"),
                    m["value"].alias("value")))).alias("spans")),
            lambda state: state["spans"]))
        .otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>")))[0]


def densest_window(value: Column, alphabet: str, window: int) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` characters in a row.

    One step for each character: it raises the count of the character that
    enters, lowers that of the one that leaves, and corrects the sum of
    c * log2(c) by these two counts alone.
    """
    term = F.array(*[F.lit(c * log2(c) if c else 0.0) for c in range(window + 2)])
    chars = F.split(value, "")

    def step(state: Column, i: Column) -> Column:
        enters = F.instr(F.lit(alphabet), chars[i])
        leaves = F.when(i >= window, F.instr(F.lit(alphabet), chars[F.greatest(i - window, F.lit(0))])).otherwise(0)
        more, less = state["counts"][enters], state["counts"][leaves]
        total = F.when(enters == leaves, state["sum"]).otherwise(
            state["sum"] + term[more + 1] - term[more]
            - F.when(leaves > 0, term[less] - term[F.greatest(less - 1, F.lit(0))]).otherwise(0.0))
        return F.struct(
            F.when(enters == leaves, state["counts"]).otherwise(F.transform(
                state["counts"], lambda c, k: c + (k == enters).cast("int")
                - ((k == leaves) & (k > 0)).cast("int"))).alias("counts"),
            total.alias("sum"),
            F.when(i >= window - 1, F.greatest(state["best"], log2(window) - total / window))
            .otherwise(state["best"]).alias("best"))

    return F.aggregate(F.sequence(F.lit(0), F.length(value) - 1),
                       F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("sum"),
                                F.lit(0.0).alias("best")),
                       step, lambda state: state["best"])


def secret_spans(text: Column, rule: EntropyRule = EntropyRule()) -> Column:
    """Spans (start, rank, kind, end) of a text's secrets, by start and then kind; rank orders the kinds."""
    text = F.coalesce(text, F.lit(""))

    def spans(found: Column, rank: int, kind: str) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    base = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        found = matches_of(text, pattern)
        if kind == "assign":
            found = F.filter(found, lambda m: F.length(F.regexp_extract(m["value"], ASSIGNMENT, 2)) >= MIN_ASSIGNED)
        base.append(spans(found, rank, kind))

    def dense(m: Column) -> Column:
        hexadecimal = m["value"].rlike("^[0-9a-fA-F]+$")
        tests = {kind: densest_window(m["value"], letters, rule.window) >= rule.limits[kind]
                 for kind, letters in ALPHABETS.items()}
        return F.when(hexadecimal, tests["hex_entropy"]).otherwise(tests["text_entropy"])

    def explained(m: Column) -> Column:
        return F.coalesce(*[F.when(m["value"].rlike(p), True) for p in rule.allowed], F.lit(False))

    def suspect(m: Column) -> Column:
        return ~explained(m) & dense(m)

    def parts(m: Column) -> Column:
        return F.transform(F.filter(matches_of(m["value"], PART), suspect), lambda part: F.struct(
            (m["start"] + part["start"]).alias("start"), (m["start"] + part["end"]).alias("end"),
            part["value"].alias("value")))

    def added(known: Column) -> Column:
        rest = F.when(F.size(known) > 0, F.aggregate(known, text, lambda left, k: F.overlay(
            left, F.repeat(F.lit(" "), k["end"] - k["start"]), k["start"] + 1))).otherwise(text)
        found = F.transform(matches_of(rest, CANDIDATE), lambda m: F.when(suspect(m), F.array(m)).otherwise(parts(m)))
        return spans(F.flatten(found), len(PATTERNS), "entropy")

    return F.transform(F.array(F.concat(*base)), lambda known: F.array_sort(F.concat(known, added(known))))[0]


def find_secrets(docs: DataFrame, rule: EntropyRule = EntropyRule()) -> DataFrame:
    """``doc_id`` and ``secrets``, the spans found in each document's whole text.

    Positions count code points.  Null and empty texts hold none.  Every row is
    scanned for itself, repeated and null ids included; other columns are ignored.
    """
    return docs.select("doc_id", secret_spans(F.col("text"), rule).alias("secrets"))


def redact_secrets(docs: DataFrame, rule: EntropyRule = EntropyRule()) -> DataFrame:
    """The documents with every secret in ``text`` replaced by a mark; overlapping spans get one."""
    spans = secret_spans(F.col("text"), rule)
    text = F.transform(F.array(spans), lambda found: F.when(F.size(found) > 0, F.aggregate(
        found, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda state, s: F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] >= state["at"], F.concat(
                state["out"], F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"]), F.lit(REDACTED)))
            .otherwise(state["out"]).alias("out")),
        lambda state: F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))))
        .otherwise(F.col("text")))[0]
    return docs.withColumn("text", text)
