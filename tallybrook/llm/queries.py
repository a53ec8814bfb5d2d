"""Queries that run each corpus operator on a full input table with production parameters."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lit, lower, sha2, size

from tallybrook.llm.core.documents import in_fold, read_corpus
from tallybrook.llm.dedup.exact import Deduplicator
from tallybrook.llm.dedup.near import cluster_near_duplicates
from tallybrook.llm.dedup.passages import find_duplicate_passages
from tallybrook.llm.dedup.shingles import Similarity
from tallybrook.llm.html.examples import generate_example_blocks
from tallybrook.llm.html.extraction import extract_text
from tallybrook.llm.html.tree import train_tree
from tallybrook.llm.language import train_language_profiles
from tallybrook.llm.quality import assess_documents
from tallybrook.llm.scoring.events import score_documents
from tallybrook.llm.scoring.ppm import train_ppm
from tallybrook.llm.scoring.unigram import train_unigram
from tallybrook.llm.tokens import bpe
from tallybrook.llm.tokens.encoding import encode_documents, token_count
from tallybrook.llm.tokens.files import read_token_files, write_token_files
from tallybrook.llm.tokens.packing import split_into_pieces, pack_pieces
from tallybrook.llm.tokens.vocabulary import Vocabulary
from tallybrook.sources.tables import table_path
from tallybrook.storage.workspace import create_scratch_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three quarters of the corpus."""
    documents = read_corpus(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    profiles = train_language_profiles(documents.filter(~col("held_out")))
    return profiles.predict(documents, carry=("doc_id", "held_out"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed boilerplate lines and filter result."""
    return assess_documents(read_corpus(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming exact deduplication from empty state, keeping the largest id per text."""
    source = table_path(data_dir, "documents")
    schema = read_corpus(spark, data_dir).schema
    decisions = Deduplicator(
        spark, source, schema, create_scratch_folder(spark)
    ).catch_up()
    return decisions.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest", "locator"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a decision tree trained on the example blocks."""
    return extract_text(
        read_corpus(spark, data_dir, "pages"),
        train_tree(generate_example_blocks(spark)),
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's PPM and unigram log probability, holding out a seventh from training."""
    documents = read_corpus(spark, data_dir).withColumn("held_out", in_fold(7, 2))
    training = documents.filter(~col("held_out"))
    unigram = train_unigram(training)
    models = {"words": unigram, "bytes": train_ppm(training)}
    return score_documents(documents, models, carry=("doc_id", "held_out")).select(
        "doc_id",
        "held_out",
        col("words.n_events").alias("n_tokens"),
        col("words.n_seen").alias("n_known"),
        lit(unigram.n_tokens).cast("bigint").alias("train_tokens"),
        col("words.log_p").alias("base_score"),
        col("bytes.log_p").alias("score"),
        (-col("bytes.log_p") * math.log2(10) / col("bytes.n_events")).alias(
            "bits_per_byte"
        ),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir), Similarity(words=3, percent=90)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each text and report their positions."""
    return find_duplicate_passages(read_corpus(spark, data_dir))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece when packed into 4096-token sequences."""
    return packing_plan(read_corpus(spark, data_dir))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` into sequences, replacing each piece's token ids with their CRC-32."""
    vocabulary = Vocabulary(documents.sparkSession, WORD_VOCABULARY)
    pieces = split_into_pieces(
        encode_documents(documents, vocabulary, END_ID), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE ids and their decoded text."""
    vocabulary = Vocabulary(spark, BYTE_VOCABULARY)
    encoded = bpe.encode_texts(read_corpus(spark, data_dir), vocabulary).withColumns(
        {
            "n_tokens": size("ids").cast("bigint"),
            "ids_sha256": sha2(concat_ws(",", col("ids").cast("array<string>")), 256),
        }
    )
    decoded = bpe.decode_ids(
        encoded, vocabulary, carry=("doc_id", "n_tokens", "ids_sha256")
    )
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    folder = create_scratch_folder(spark)
    vocabulary = Vocabulary(spark, WORD_VOCABULARY)
    write_token_files(read_corpus(spark, data_dir), vocabulary, folder, END_ID)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        token_count().alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
