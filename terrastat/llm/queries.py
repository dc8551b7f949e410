"""Each operator applied to its whole table, as ``(spark, folder) -> DataFrame``.

Tokenizer files are looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm import (language, lexical_search, line_rules, mixing, near_duplicates, packing,
                           page_text, simhash, token_files, vector_search, whitening)
from terrastat.llm.texts import fold
from terrastat.session import scratch_path, work_dir
from terrastat.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    return line_rules.line_report(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones of three folds in four."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and index what is read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return token_files.token_file_index(spark, path)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of sources by weight takes."""
    work_dir(spark)
    sizes = mixing.document_sizes(read_table(spark, folder, "documents")).checkpoint()
    return mixing.mix(sizes).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, among all."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.search(vectors, vectors.where("vec_id % 20 = 0"), 20)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 tokens."""
    work_dir(spark)
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return packing.pack(pieces.checkpoint())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages")
    return page_text.extract(pages, page_text.fit(pages))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 10)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors along the first components of their covariance, with equal variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the documents it is linked to."""
    return simhash.simhash_components(read_table(spark, folder, "documents"))
