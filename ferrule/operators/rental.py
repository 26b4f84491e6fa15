"""Hourly rental records: validation, category dictionary, encodings, scoring.

Records are the 17 string columns of the hourly CSV.  The eight categorical
columns are numbered by a dictionary fitted on the valid rows (values sorted
as strings, numbered from 0, blocks laid out in field order); a record's
one-hot vector is the concatenation of its blocks followed by the four
weather values.  The dictionary stays a table and is joined to the records, so
a column may have any number of values.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.functions.holdout import DEFAULT_SEED, DEFAULT_TRAIN_FRACTION, in_train
from ferrule.functions.numbers import is_number, is_number_trimmed, to_double
from ferrule.functions.text import split_dropping_trailing
from ferrule.operators.common import numbered
from ferrule.operators.linear import SPARSE
from ferrule.sources.tables import RENTAL_COLUMNS
from ferrule.workspace import stored

CATEGORY_COLUMNS = ("season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit")
NUMERIC_COLUMNS = ("temp", "atemp", "hum", "windspeed")
LABEL_COLUMN = "cnt"
REQUIRED_COLUMNS = CATEGORY_COLUMNS + NUMERIC_COLUMNS + (LABEL_COLUMN,)

# A column's values are broadcast up to this number; beyond it Spark chooses the join.
BROADCAST_VALUES = 100_000


def _first_failure(checks: list[tuple[str, object]]):
    expr = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        expr = F.when(~ok, F.lit(name)).otherwise(expr)
    return expr


def split_valid_rows(records: DataFrame, also: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Valid rows, typed, and the quarantine with the first failing column.

    A row is valid when none of the 13 model columns is null and the four
    weather columns and ``cnt`` read as numbers (surrounding white space
    ignored).  Categorical values are kept exactly as written.  Valid rows keep
    the columns in ``also``.
    """
    checks = []
    for c in REQUIRED_COLUMNS:
        ok = F.col(c).isNotNull()
        if c in NUMERIC_COLUMNS or c == LABEL_COLUMN:
            ok = ok & is_number_trimmed(F.col(c))
        checks.append((c, ok))
    flagged = records.withColumn("failed_column", _first_failure(checks))
    valid = (flagged.where(F.col("failed_column").isNull())
             .select("instant", *also, *CATEGORY_COLUMNS,
                     *[to_double(F.col(c)).alias(c) for c in NUMERIC_COLUMNS],
                     to_double(F.col(LABEL_COLUMN)).alias("label")))
    quarantine = flagged.where(F.col("failed_column").isNotNull()).select(*RENTAL_COLUMNS, "failed_column")
    return valid, quarantine


def valid_rows(records: DataFrame) -> DataFrame:
    return split_valid_rows(records)[0]


def fit_dictionary(valid: DataFrame) -> DataFrame:
    """``(column, value, idx)``: each column's distinct values, sorted, from 0.

    One unpivot for all eight columns and a distinct, of which partial
    aggregation keeps the shuffle at distinct values per partition.  The result
    is written below the session's shared folder.
    """
    values = valid.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS
    ])).alias("p")).select("p.column", "p.value").distinct()
    places = numbered(values, "column", "value", name="idx")
    first = places.groupBy("column").agg(F.min("idx").alias("first"))  # at most one row for each column
    return stored(places.join(F.broadcast(first), "column")
                  .select("column", "value", (F.col("idx") - F.col("first")).alias("idx")), "dictionary")


@dataclass
class Dictionary:
    """A dictionary table, or another with a row for each value, and each column's number of values."""
    table: DataFrame
    sizes: dict[str, int]

    @classmethod
    def from_table(cls, table: DataFrame) -> "Dictionary":
        found = {r["column"]: r["count"] for r in table.groupBy("column").count().collect()}
        return cls(table, {c: found.get(c, 0) for c in CATEGORY_COLUMNS})

    def offsets(self) -> dict[str, int]:
        return {c: sum(list(self.sizes.values())[:i]) for i, c in enumerate(CATEGORY_COLUMNS)}

    @property
    def width(self) -> int:
        return sum(self.sizes.values())

    def look_up(self, rows: DataFrame, entry: str, values: dict[str, Column] | None = None) -> DataFrame:
        """Add ``_<column>``, the table's ``entry`` for the row's value of each column; null if it has none.

        ``values`` says where a column's value comes from, by default from the
        column itself.  Large columns join by value, where Spark splits values
        that many rows share.
        """
        for c in CATEGORY_COLUMNS:
            part = self.table.where(F.col("column") == c).select(F.col("value").alias("_value"), F.col(entry).alias(f"_{c}"))
            part = F.broadcast(part) if self.sizes[c] <= BROADCAST_VALUES else part
            rows = rows.join(part, (values[c] if values else F.col(c)) == F.col("_value"), "left").drop("_value")
        return rows


def offsets_table(dictionary: DataFrame) -> DataFrame:
    """Per column in field order: cardinality, block offset, total width."""
    spark = dictionary.sparkSession
    order = spark.createDataFrame([(c, i) for i, c in enumerate(CATEGORY_COLUMNS)], "column string, position int")
    counts = dictionary.groupBy("column").agg(F.count(F.lit(1)).alias("cardinality"))
    joined = order.join(F.broadcast(counts), "column", "left").withColumn(
        "cardinality", F.coalesce(F.col("cardinality"), F.lit(0)).cast("bigint"))
    w = Window.orderBy("position")
    return (joined.withColumn("offset", F.coalesce(F.sum("cardinality").over(
                w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("bigint"))
                  .withColumn("width", F.sum("cardinality").over(Window.partitionBy()).cast("bigint"))
                  .select("column", "position", "cardinality", "offset", "width"))


def one_hot_vectors(valid: DataFrame, dictionary: Dictionary, also: tuple[str, ...] = ()) -> DataFrame:
    """``(instant, features, label)`` with width + 4 entries for each row whose values are all known."""
    blocks = [F.concat(F.array_repeat(F.lit(0.0), F.col(f"_{c}").cast("int")), F.array(F.lit(1.0)),
                       F.array_repeat(F.lit(0.0), (F.lit(dictionary.sizes[c] - 1) - F.col(f"_{c}")).cast("int")))
              for c in CATEGORY_COLUMNS]
    features = F.concat(*blocks, F.array(*[F.col(c).cast("double") for c in NUMERIC_COLUMNS]))
    return (dictionary.look_up(valid, "idx").select("instant", *also, features.alias("features"), "label")
            .where("features is not null"))


def sparse_vectors(valid: DataFrame, dictionary: Dictionary, also: tuple[str, ...] = ()) -> DataFrame:
    """The same vectors as `one_hot_vectors` by their twelve entries, however wide the dictionary is."""
    offsets = dictionary.offsets()
    positions = [F.col(f"_{c}") + F.lit(offsets[c]) for c in CATEGORY_COLUMNS]
    positions += [F.lit(dictionary.width + i).cast("long") for i in range(len(NUMERIC_COLUMNS))]
    values = [F.lit(1.0)] * len(CATEGORY_COLUMNS) + [F.col(c).cast("double") for c in NUMERIC_COLUMNS]
    features = F.struct(F.array(*positions).alias("positions"), F.array(*values).alias("values")).cast(SPARSE)
    known = ~F.exists("features.positions", lambda p: p.isNull())
    return dictionary.look_up(valid, "idx").select("instant", *also, features.alias("features"), "label").where(known)


@dataclass
class LinearScorer:
    """A fitted linear demand model as one weight for each category value and each numeric column."""
    values: Dictionary
    numeric: list[float]

    @classmethod
    def from_weights(cls, dictionary: Dictionary, weights: DataFrame) -> "LinearScorer":
        """From a dictionary with ``idx`` and the table ``(j, weight)`` fitted on its vectors."""
        offsets = F.create_map(*[F.lit(x) for pair in dictionary.offsets().items() for x in pair])
        table = dictionary.table.withColumn("j", F.col("idx") + offsets[F.col("column")]).join(weights, "j")
        last = weights.where(F.col("j") >= dictionary.width).orderBy("j").collect()  # one for each numeric column
        return cls(Dictionary(stored(table.select("column", "value", "weight"), "value-weights"), dictionary.sizes),
                   [r["weight"] for r in last])

    def predict(self, rows: DataFrame, values: dict[str, Column] | None = None,
                numeric: list[Column] | None = None) -> DataFrame:
        """Add ``prediction``, null where a category value is unknown or a number is missing."""
        terms = [F.col(f"_{c}") for c in CATEGORY_COLUMNS]
        terms += [x * F.lit(w) for x, w in zip(numeric or [F.col(c) for c in NUMERIC_COLUMNS], self.numeric)]
        return (self.values.look_up(rows, "weight", values).withColumn("prediction", reduce(Column.__add__, terms))
                .drop(*[f"_{c}" for c in CATEGORY_COLUMNS]))


def split_ordinal(valid: DataFrame, also: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Twelve plain numbers per row, and rows whose category is not a number."""
    checks = [(c, is_number_trimmed(F.col(c))) for c in CATEGORY_COLUMNS]
    flagged = valid.withColumn("failed_column", _first_failure(checks))
    good = flagged.where(F.col("failed_column").isNull()).select(
        "instant", *also,
        F.array(*[to_double(F.col(c)) for c in CATEGORY_COLUMNS],
                *[F.col(c).cast("double") for c in NUMERIC_COLUMNS]).alias("features"),
        "label")
    bad = flagged.where(F.col("failed_column").isNotNull())
    return good, bad


def ordinal_vectors(valid: DataFrame) -> DataFrame:
    return split_ordinal(valid)[0]


def with_split(df: DataFrame, seed: int = DEFAULT_SEED, train_fraction: float = DEFAULT_TRAIN_FRACTION) -> DataFrame:
    """Train / test by ``instant``: repeated rows share a side."""
    return df.withColumn("in_train", in_train(F.col("instant"), seed, train_fraction))


N_RECORD_FIELDS = 17


def score_records(records: DataFrame, scorer: LinearScorer, line_col: str = "line") -> DataFrame:
    """Score raw comma-separated records: ``status``, ``label``, ``prediction``.

    status is ``field_count`` unless there are exactly 17 parts (trailing
    empty parts not counted), then ``unseen_category`` when a categorical
    part is not in the dictionary (exact match), then ``bad_number`` when a
    weather part or the count is not a number, else ``scored``.  Works on batch
    and streaming DataFrames.
    """
    staged = records.withColumn("_parts", split_dropping_trailing(F.col(line_col), ","))
    p = F.col("_parts")
    category = {c: F.get(p, 2 + i) for i, c in enumerate(CATEGORY_COLUMNS)}
    numeric = [F.get(p, 10 + i) for i in range(len(NUMERIC_COLUMNS))]
    label_part = F.get(p, 16)
    # Without numbers only an unseen category gives no sum.
    staged = scorer.predict(staged, category, [F.lit(0.0)] * len(numeric)).withColumnRenamed("prediction", "_known")
    products = [x.try_cast("double") * F.lit(w) for x, w in zip(numeric, scorer.numeric)]
    status = (F.when(F.size(p) != N_RECORD_FIELDS, F.lit("field_count"))
              .when(F.col("_known").isNull(), F.lit("unseen_category"))
              .when(~reduce(Column.__and__, [is_number(x) for x in [*numeric, label_part]]), F.lit("bad_number"))
              .otherwise(F.lit("scored")))
    scored = F.col("status") == "scored"
    return (staged.withColumn("status", status)
            .withColumn("label", F.when(scored, label_part.try_cast("double")))
            .withColumn("prediction", F.when(scored, reduce(Column.__add__, [F.col("_known"), *products])))
            .drop("_parts", "_known"))
