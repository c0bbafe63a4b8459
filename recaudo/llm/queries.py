"""The corpus operators over whole tables: one function (spark, base_dir) per job.

``base_dir`` holds ``documents``, ``labels`` and ``embeddings`` as Parquet, each a file or a
folder of files.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..tables import read_table
from . import bpe, embeddings, licenses, mixing, packing, passages, pseudonyms, quality, simhash, tokens, toxicity


def _tokenizer(folder: str | None, name: str) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that repeat a passage of an earlier one."""
    return passages.drop_repeated_lines(read_table(spark, base_dir, "documents"), removed="removed_lines")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labels."""
    return toxicity.toxicity_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    return embeddings.near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))


def pseudonymised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data.

    The key is the session's ``spark.recaudo.pseudonym.secret``. Without one a random key is
    drawn, and pseudonyms then differ from run to run.
    """
    key = spark.conf.get("spark.recaudo.pseudonym.secret", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymise(read_table(spark, base_dir, "documents"), key.encode()[:64], count="replaced")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash groups of all documents: three-word shingles, at most two differing bits."""
    return simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def token_index(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token files and tells from these where each one lies.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; the default is ``TOKENIZER_DIR``.
    """
    tokenizer = _tokenizer(tokenizer_dir, "word_bpe_49k.json")
    folder = work_dir(spark, "token-files")
    tokens.write_tokens(read_table(spark, base_dir, "documents"), tokenizer, folder)
    return tokens.token_index(spark, folder)


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document names or whose notices it holds."""
    return licenses.scan_licenses(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that the mix by source weights takes of every document."""
    return mixing.mixed_counts(read_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training sequence and the place in it of every document or piece of one."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every document for the quality rules, and whether it passes them."""
    return quality.quality_report(read_table(spark, base_dir, "documents"))


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the token ids of every document, and of the text that they give when decoded.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; the default is ``TOKENIZER_DIR``.
    """
    tokenizer = _tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    encoded = bpe.encode_texts(read_table(spark, base_dir, "documents").select("doc_id", "text"), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), "ids")
    return bpe.decode_ids(encoded, tokenizer).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
