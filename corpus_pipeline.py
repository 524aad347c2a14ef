"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last preserve their input schema, so any stage can be rerun independently from the previous
stage's Parquet files. See each operator's documentation for how it handles edge cases.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tierhouse.llm import queries
from tierhouse.llm.curriculum import mix_sources
from tierhouse.llm.minhash_dedup import drop_near_duplicates
from tierhouse.llm.packing import pack_documents, with_phases
from tierhouse.llm.quality_classifier import drop_low_quality
from tierhouse.llm.rows import pack_row, unpack_row
from tierhouse.llm.substring_dedup import remove_repeated_passages
from tierhouse.llm.words import word_count
from tierhouse.runtime import build_session, new_work_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    model = queries.fit_default_quality_model(spark, sf_dir)
    return drop_low_quality(docs, model, queries.MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group.

    Rows with a null id or no words are not grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified text. All other rows pass through unchanged, including
    those with null or empty text.
    """
    cleaned_df = remove_repeated_passages(docs.select(pack_row(), "doc_id", "text"))
    n_chars = expr("if(removed_chars > 0, length(text), row.n_chars)")
    retained_df = cleaned_df.filter("removed_chars = 0 OR text != ''")
    return unpack_row(retained_df, {"text": col("text"), "n_chars": n_chars})


def follow_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, up to three times each, and sort into training order.

    A null source is treated as a separate source. Documents with no words are never sampled.
    """
    keyed_df = docs.select(
        pack_row(), "doc_id", "source", word_count("text").alias("size")
    )
    return unpack_row(mix_sources(keyed_df, queries.CURRICULUM, col("size")), {})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, including duplicates.

    Sequence ids follow the input order at phase granularity. Null or empty text is encoded as a
    single end-of-document token.
    """
    packing_config = queries.default_packing_config()
    phased_df = with_phases(
        docs.select("doc_id", "text"), packing_config.pool_documents
    )
    return pack_documents(phased_df, packing_config, phase=col("phase"))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", follow_curriculum),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage's result is written to a new subdirectory of ``output`` named after the stage, then
    read back by the next stage. ``output`` defaults to a path in the session's shared directory.
    """
    output = output or new_work_path(spark, "corpus")
    docs = queries.DOCUMENTS.read(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder, which gets one table per stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
