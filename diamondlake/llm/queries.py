"""The operators applied to whole landed tables. Each function takes the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.llm import (blocknames, collocations, decontaminate, langid, licenses, mixing,
                             neardups, substrings, tokencount, tokenfile, topk)
from diamondlake.session import scratch_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    docs = _documents(spark, root)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = langid.train(docs.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    return langid.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred",
                                               "score")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and number of similar documents of every document."""
    return neardups.near_duplicates(_documents(spark, root))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, and read back each one's place, size and checksum."""
    path = scratch_path(spark, "tokens")
    tokenfile.write_tokens(_documents(spark, root), path, tokenizer_file("byte_bpe_50k.json"))
    return tokenfile.read_tokens(spark, path)


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return licenses.scan_licenses(_documents(spark, root))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    return blocknames.exact_duplicates(_documents(spark, root)) \
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every pass of every document in a mix of the sources by temperature."""
    return mixing.mix_sources(_documents(spark, root))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size and number of tokens of every document, against a context of 2048 tokens."""
    return tokencount.count_tokens(_documents(spark, root), tokenizer_file("word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontaminate.find_items(_documents(spark, root),
                                    spark.read.parquet(f"{root}/benchmark.parquet"))


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that stand elsewhere too."""
    return substrings.remove_repeats(_documents(spark, root))


def largest_products(spark: SparkSession, root: str) -> DataFrame:
    """For every 50th embedding, the five others with the largest inner product."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))
                              .cast("double")).alias("vector"))
    return topk.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best collocations of each language among phrases found 100 times or more."""
    return collocations.mine_collocations(_documents(spark, root), 100, 2000)
