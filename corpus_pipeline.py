"""From raw documents to token files: language, near duplicates, benchmark leaks, mix, tokens.

Each stage gets the stored result of the one before it as ``docs``. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondlake.llm import decontaminate, langid, mixing, neardups, tokenfile
from diamondlake.llm.queries import tokenizer_file
from diamondlake.llm.staging import free_name, staged
from diamondlake.session import scratch_path

# Labelled texts reach 1.2 times the usual log probability per letter; 99 in 100 texts of a language
# left out of the training exceed twice.
WORST_FIT = 2.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that no known language explains.

    The languages are those labelled in ``docs``. A language explains a text if its log probability
    per letter is at most ``WORST_FIT`` times that of the middle text labelled so. A text that fits
    several languages stays. Without any label all rows stay.
    """
    if docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).isEmpty():
        return docs
    model = langid.train(docs, tokenizer_file("piece_bpe_32k.model"))
    labelled = docs.select(F.struct("doc_id", "lang").alias("row"), "text")
    found = staged(langid.identify(labelled, model, "row", with_fit=True)
                   .select("row.*", "lang_pred", "fit"), "language-fits")
    usual = found.where("lang = lang_pred").groupBy("lang_pred") \
        .agg(F.percentile_approx("fit", 0.5).alias("usual_fit"))
    rejected_id = free_name(docs, "rejected_id")
    rejected = found.join(F.broadcast(usual), "lang_pred", "left") \
        .where((F.col("lang_pred") == "und") | (F.col("fit") < WORST_FIT * F.col("usual_fit"))) \
        .select(F.col("doc_id").alias(rejected_id))
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col(rejected_id)), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return neardups.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.remove_contaminated(docs,
                                             spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources to even out the mix; none is dropped."""
    return mixing.apply_mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared folder; return each document's place and checksum there."""
    path = scratch_path(spark, "corpus-tokens")
    tokenfile.write_tokens(docs, path, tokenizer_file("byte_bpe_50k.json"))
    return tokenfile.read_tokens(spark, path)


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
