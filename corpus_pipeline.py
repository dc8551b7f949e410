"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it kept, written as Parquet, so a lost executor costs at most the
stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm import language, line_rules, mixing, near_duplicates, packing
from terrastat.llm.queries import tokenizer_path
from terrastat.session import scratch_path, work_dir


def recognised_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised, by a model of the labelled ones among them."""
    return language.keep_determined(docs, language.fit(docs))


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the line rules, without the lines that fail them."""
    return line_rules.clean_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    work_dir(spark)
    sizes = mixing.document_sizes(docs).checkpoint()
    copies = mixing.mix(sizes).where("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies_taken"))
    repeated = docs.join(copies, "doc_id").withColumn(
        "copy_taken", F.explode(F.sequence(F.lit(1), F.col("copies_taken"))))
    return repeated.select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of the documents in sequences of 2048 tokens."""
    work_dir(spark)
    return packing.pack(packing.token_pieces(docs, tokenizer_path("byte_bpe_50k.json")).checkpoint())


STAGES = [
    ("languages", recognised_languages),
    ("line rules", clean_lines),
    ("near duplicates", one_of_each),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
