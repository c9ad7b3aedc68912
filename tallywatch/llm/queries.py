"""Queries that run each operator on a full table in a data directory and summarise its output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tallywatch.llm import mixing, packing, token_files
from tallywatch.llm.embedding_dedup import near_duplicate_vectors
from tallywatch.llm.jaccard import jaccard_join
from tallywatch.llm.phrase_dedup import remove_repeated_phrases
from tallywatch.llm.quality import QualityClassifier
from tallywatch.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tallywatch.llm.suffix_dedup import remove_repeated_bytes
from tallywatch.llm.tokens import resolve_tokenizer_path
from tallywatch.sources.locations import TemporaryLocation, get_shared_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 4096
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = [3, 1, 2]


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def pack_with_defaults(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's token ids and position."""
    return packing.pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), 1, SEQUENCE_LENGTH
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into sequences and return each piece's position and checksum."""
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER)
    pieces = packing.chunk_documents(
        read(spark, data_dir), tokenizer, 1, SEQUENCE_LENGTH
    )
    checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids", "text_hash")
    return packing.pack(checksums, SEQUENCE_LENGTH)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back and return each document's position and checksum."""
    temp_dir = TemporaryLocation(get_shared_folder(spark) / "tokens")
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER)
    token_files.write_token_files(
        read(spark, data_dir), temp_dir.uri, tokenizer, end_id=2
    )
    temp_dir.remove_on_exit()
    reloaded = token_files.read_token_files(spark, temp_dir.uri)
    return reloaded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return jaccard_join(read(spark, data_dir))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return counts and checksums."""
    return remove_repeated_bytes(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word phrases seen in earlier documents and return counts and checksums."""
    deduplicated = remove_repeated_phrases(read(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of 0.95 or more and keep the first of each group."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def build_default_mix(docs: DataFrame) -> mixing.DataMixture:
    """Sample 1.5 times the corpus with the default weights and at most two epochs per source."""
    documents = mixing.measure_documents(docs)
    return mixing.mix_sources(
        documents, mixing.cyclic_weights(documents, SOURCE_WEIGHTS)
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources and count the words sampled from each document."""
    return mixing.count_sampled_words(build_default_mix(read(spark, data_dir)))


def held_out() -> Column:
    """Return whether a row is in the 20% holdout set, which is excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a classifier to predict ``labels.quality`` from the text and ``n_chars``."""
    labels = read(spark, data_dir, "labels").filter(~held_out())
    labels = labels.select("doc_id", col("quality").alias("label"))
    return QualityClassifier.fit(read(spark, data_dir), labels, metadata=["n_chars"])


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag those that meet the ``MIN_QUALITY`` threshold."""
    docs = read(spark, data_dir)
    score = fit_quality_classifier(spark, data_dir).score(docs)
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets, with counts and a checksum of those matching known patterns."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    pattern_matches = F.filter(
        "spans", lambda span: span["rule"] < len(SECRET_PATTERNS)
    )
    return scan_secrets(read(spark, data_dir)).select(
        "doc_id",
        *[
            count_secrets(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in SECRET_PATTERNS
        ],
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
