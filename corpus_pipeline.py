"""From raw documents to packed training sequences, one stage after another.

``STAGES`` names the stages in order. Each takes the session, the documents that the one before
left, and the folder of the input tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language, mixing, packing, queries, repeats, simhash
from strata.llm.batches import shared_folder
from strata.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _each_row_its_own(stage: Stage) -> Stage:
    """``stage`` on documents whose ``doc_id`` is unique and never null; their given ids are put back afterwards.

    Where ids are missing or repeated, the rows are numbered once, in a stored table: in the order
    of their ids, those without one last. So every row is a document of its own."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        unclear = docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
        if unclear.isEmpty():
            return stage(spark, docs, folder)
        path = f"{shared_folder(spark)}/numbered-{uuid.uuid4().hex}"
        # The place keeps rows with equal ids apart, so that sorting can spread them over tasks.
        docs.withColumn("given_id", F.col("doc_id")).withColumn("place", F.monotonically_increasing_id()).sort(
            F.asc_nulls_last("given_id"), "place").drop("place").withColumn(
            "doc_id", F.monotonically_increasing_id()).write.parquet(path)
        return stage(spark, spark.read.parquet(path), folder).withColumn("doc_id", F.col("given_id")).select(docs.columns)

    return run_stage


def _with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` with the texts of ``texts`` (``doc_id, new_text``) in their place, lengths brought up to date."""
    joined = docs.join(texts, "doc_id").withColumn("text", F.col("new_text"))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(docs.columns)


@_each_row_its_own
def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised with enough certainty."""
    model = language.learn(docs.where(~queries.held_out(F.col("doc_id"))))
    accepted = language.identify(docs, model).where("accepted").select("doc_id")
    return docs.join(accepted, "doc_id", "left_semi").select(docs.columns)


@_each_row_its_own
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id."""
    first = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


@_each_row_its_own
def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds.

    Where a cut goes through a character of several bytes, the rest of that character goes too."""
    left = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.size("spans") > 0, F.regexp_replace(left, "�", "")).otherwise(left)
    return _with_text(docs, repeats.remove_repeats(docs).select("doc_id", text.alias("new_text")))


@_each_row_its_own
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """What a mix of the sources takes of each document, repeated where it is taken again.

    A document taken whole once stays as it is; one of which nothing is taken goes."""
    sized = docs.select("doc_id", "source", queries.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(sized).where("taken > 0").select("doc_id", "size", "taken", "runs")
    words = F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1))
    picked = F.concat_ws(" ", F.flatten(F.transform(
        "runs", lambda r: F.slice(F.col("words"), (r["start"] + 1).cast("int"), r["length"].cast("int")))))
    whole = (F.col("taken") % F.col("size") == 0) & (F.col("taken") >= F.col("size"))
    texts = docs.select("doc_id", "text").join(mixed, "doc_id").withColumn(
        "words", F.when(~whole, words)).select("doc_id", F.when(
            whole, F.array_join(F.array_repeat("text", (F.col("taken") / F.col("size")).cast("int")), "\n")).otherwise(picked).alias("new_text"))
    return _with_text(docs, texts)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents' pieces, tokenized and packed into sequences of 4096 tokens."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared folder and read again."""
    root = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
