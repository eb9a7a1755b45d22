"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the
stage before it kept, and returns them changed or reduced.  ``run`` applies the
stages to the ``documents`` table and stores what each of them returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.mixing import mix_sources
from linetally.llm.near_duplicates import Likeness, without_near_duplicates
from linetally.llm.quality_rules import with_quality_verdict
from linetally.llm.repeated_passages import remove_repeated_passages
from linetally.llm.token_codec import encode_texts
from linetally.session import fresh_path
from linetally.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    judged = with_quality_verdict(docs, read_table(spark, sf_dir, "labels"))
    return judged.where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are alike by 80 percent."""
    return without_near_duplicates(docs, Likeness(percent=80))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words that an earlier one has too."""
    cut = remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by source weight, once, twice or not at all, and shuffled."""
    return mix_sources(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_texts(docs).select("doc_id", "source", "lang", "tokens")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the whole corpus."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
