"""Queries that run the corpus operators with production settings on tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get

from tierhouse.llm.curriculum import (
    Curriculum,
    Schedule,
    Source,
    with_training_positions,
)
from tierhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tierhouse.llm.encoding import read_tokenizer
from tierhouse.llm.language_id import fit_language_models, identify_language
from tierhouse.llm.minhash_dedup import near_duplicate_groups
from tierhouse.llm.packing import PackingConfig, pack_documents
from tierhouse.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tierhouse.llm.quality_rules import apply_quality_rules, fit_ngram_model
from tierhouse.llm.substring_dedup import remove_repeated_passages
from tierhouse.llm.words import word_count
from tierhouse.runtime import materialize_as_parquet
from tierhouse.sources.inputs import ParquetInput

DOCUMENTS = ParquetInput("documents")
LABELS = ParquetInput("labels")
EMBEDDINGS = ParquetInput("embeddings")

MIN_QUALITY = 0.7
TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# Schedules with mean weights 1, 2 and 3: decaying, constant and ramping up, respectively.
SCHEDULES = ([(0, 1.5), (1, 0.5)], [(0, 2)], [(0, 1.5), (0.5, 3.5), (1, 3.5)])


def rotating_schedules(sources: list[Source]) -> dict[Source, Schedule]:
    """Assign the three schedules to the sources in round-robin order."""
    return {source: SCHEDULES[i % len(SCHEDULES)] for i, source in enumerate(sources)}


CURRICULUM = Curriculum(rotating_schedules, budget=1.0, max_epochs=3)


def default_packing_config(tokenizer_dir: str | None = None) -> PackingConfig:
    """Return the config for 2,048-token sequences. The directory defaults to ``TOKENIZER_DIR``."""
    return PackingConfig(read_tokenizer(TOKENIZER, tokenizer_dir), EOS_TOKEN_ID)


def fit_default_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the kernel quality classifier, holding out 25% of the labelled documents."""
    train_labels = LABELS.read(spark, data_dir).filter(~_is_quality_holdout())
    return fit_quality_model(DOCUMENTS.read(spark, data_dir), train_labels)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping first occurrences, and report what was removed per document."""
    deduped_df = remove_repeated_passages(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.select("doc_id", "text", "removed_chars", "removed_spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, ordered by first use."""
    docs = DOCUMENTS.read(spark, data_dir)
    size_col = word_count("text").alias("size")
    sizes_df = materialize_as_parquet(docs.select("doc_id", "source", size_col))
    positions_df = with_training_positions(sizes_df, CURRICULUM, col("size"))
    return positions_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "positions",
    ).orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", _fold_id(5) == 0)
    predictions_df = identify_language(
        docs, fit_language_models(docs.filter("NOT held_out"))
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "best_language AS lang_pred",
        "confidence AS score",
        "language != best_language AS rejected",
        "cross_entropy",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9 and its group's representative."""
    return find_near_duplicate_vectors(EMBEDDINGS.read(spark, data_dir), cosine=0.9)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    chunks_df = pack_documents(
        DOCUMENTS.read(spark, data_dir), default_packing_config()
    )
    checksummed_df = chunks_df.withColumn("ids_crc32", crc32("ids"))
    return checksummed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and whether it passes the rules and the n-gram model."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    model = fit_ngram_model(docs, LABELS.read(spark, data_dir))
    return apply_quality_rules(docs, model).drop("text")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (at least 75% overlap in 5-word shingles)."""
    return near_duplicate_groups(DOCUMENTS.read(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label and holdout flag."""
    scored_df = score_quality(
        DOCUMENTS.read(spark, data_dir), fit_default_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    held_out = _is_quality_holdout().alias("held_out")
    return scored_df.select("doc_id", held_out, "score", predicted)


def _is_quality_holdout() -> Column:
    return _fold_id(4) == 2


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
