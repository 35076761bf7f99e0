"""From raw documents to training tokens, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)``. Its result is written
as Parquet and read again as the next stage's documents, so a lost executor or a
stopped run never costs more than one stage. Nulls, empty and repeated rows and
empty tables pass through as the operations behind the stages define.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.language import held_out, label_languages, train_languages
from matchday.llm.mixing import mix_sources
from matchday.llm.near_duplicates import drop_near_duplicates
from matchday.llm.templates import drop_leaks
from matchday.llm.token_files import export_token_ids
from matchday.session import new_run_path
from matchday.sources import read_table

# A text counts as written in a language that holds at least this share of its letters.
LEAST_SHARE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in no one language."""
    model = train_languages(docs.where(~held_out()))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    known = label_languages(rows, model, id_col="row").where(
        (F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SHARE))
    return known.select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold questions of the benchmark."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def weigh_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources weigh more, in random order."""
    return mix_sources(docs).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files in the order of the documents and describe what they hold."""
    placed = docs.withColumn("place", F.monotonically_increasing_id())
    return export_token_ids(placed, order_col="place")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", weigh_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the table ``documents`` of a folder through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_run_path(spark, f"corpus/{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
