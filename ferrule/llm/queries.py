"""One function for each corpus operator, over a folder of input tables.

Each applies its operator to a whole table with the parameters used in
production and returns one compact row for each document, page or match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm.centroids import cluster_vectors, with_inertia
from ferrule.llm.decontamination import find_items
from ferrule.llm.extraction import extract_main_text
from ferrule.llm.language import gather_dictionaries, identify_languages
from ferrule.llm.ngram_model import fit_ngram_model, load_ngram_model, score_texts
from ferrule.llm.packing import pack_documents
from ferrule.llm.piece_tokens import code_documents
from ferrule.llm.quality import COUNTS, fit_quality_model, judge_quality
from ferrule.llm.repetition import collapse_repetition, strongest_run
from ferrule.llm.secret_scan import find_secrets
from ferrule.llm.simhash import near_duplicates
from ferrule.llm.token_counts import count_tokens
from ferrule.llm.token_store import read_documents, write_store
from ferrule.llm.tokens import tokenizer_path
from ferrule.sources.tables import read_table
from ferrule.workspace import new_run_dir


def _fold(folds: int):
    """Which of ``folds`` parts a document is in, by its id; documents without an id are in part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the quality verdict of each document, by trees fitted on the table ``labels``."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs, read_table(spark, folder, "labels"))
    return judge_quality(docs, model).select("doc_id", *COUNTS, "base_failed", "kept", "chance")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length."""
    return (extract_main_text(read_table(spark, folder, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return (pack_documents(read_table(spark, folder, "documents"), tokenizer_path())
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    dictionaries = gather_dictionaries(docs.where(_fold(5) != 0))
    held_out = docs.select("doc_id", "text", (_fold(5) == 0).alias("held_out"))
    return identify_languages(held_out, dictionaries, also=("held_out",))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each fixed pattern a document holds, and where all its secrets are."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, read back from a binary store."""
    docs = read_table(spark, folder, "documents")
    store = new_run_dir(spark, "token-store")
    write_store(docs, store, tokenizer_path())
    return read_documents(spark, store, docs).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain an item of the table ``benchmark``, one row for each pair."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log chance of each document under a language model learned from nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    model = new_run_dir(spark, "ngram-model")
    fit_ngram_model(docs.where(_fold(10) != 0), model)
    held_out = docs.select("doc_id", "text", (_fold(10) == 0).alias("held_out"))
    return (score_texts(held_out, model, also=("held_out",))
            .withColumn("train_tokens", F.lit(load_ngram_model(model).facts.tokens).cast("long")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_path())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Number, strongest and checksum of each document's periodic runs, and a checksum of its text without repeats."""
    found = docs.select("doc_id", collapse_repetition("text").alias("found")).select("doc_id", "found.*")
    listed = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    top = F.col("top")
    return found.withColumn("top", strongest_run("runs")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.*",
        F.floor(1000 * top["length"] / top["period"]).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of each vector of the table ``embeddings``, with its distance and the clusters' tightness."""
    return with_inertia(*cluster_vectors(read_table(spark, folder, "embeddings")))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and the text that they decode to, as checksums."""
    coded = code_documents(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
