"""Each operator of this package applied to the tables of one folder.

Every function takes a session and the folder, and reads all rows of its table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import inner_products, language, mixing, packing, page_text, passages, quality, repeats, simhash, token_counts, warc, whitening
from strata.llm.batches import shared_folder
from strata.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file below the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, from which language identification never learns."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its strings of 50 bytes that an earlier one holds."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_bytes", F.aggregate("spans", F.lit(0).cast("long"), lambda s, x: s + x["length"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def remove_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its passages of 50 words that an earlier one holds."""
    found = passages.remove_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", F.aggregate("spans", F.lit(0).cast("long"), lambda s, x: s + x["length"]).alias("n_removed"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, from a model that learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = language.learn(docs.where(~held_out(F.col("doc_id"))))
    return language.identify(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy longest-match token counts, for planning how much text a training run needs."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document lies in sequences of 4096 tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return page_text.extract_text(read_table(spark, folder, "pages"))


def nearest_by_inner_product(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector the ten others with the highest inner products."""
    vectors = inner_products.whole_vectors(read_table(spark, folder, "embeddings"))
    return inner_products.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and read back, equal payloads stored once."""
    return warc.archived(read_table(spark, folder, "pages"), shared_folder(spark)).drop("payload")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that describe each document's text, and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    # Of several broken rules the first is named, and their order follows measured times: equal runs may differ in it.
    return quality.judge(docs, quality.order_rules(docs)).drop("broken_rule")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 3, 1, 2 in turn."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))).drop("runs")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight directions in which they differ most, each of deviation one."""
    vectors = read_table(spark, folder, "embeddings")
    x = F.col("embedding").cast("array<double>")
    # Entries that are undefined or too large for a whole number become null, and their vectors play no part.
    whole = F.transform(x, lambda c: F.when(F.abs(c) < 2.0 ** 41, F.floor(c * 1024) + 100000))
    return whitening.whiten(vectors.select("vec_id", whole.alias("v"))).withColumn("deviation", F.col("deviation").try_cast("long"))
