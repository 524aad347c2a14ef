import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, expr

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    make_labelled_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

PASSAGE = TextGenerator(7).text(8)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a corpus with junk text, near duplicates (ids 1000+) and a shared passage (ids 2000+)."""
    path = tmp_path_factory.mktemp("corpus")
    docs, labels = make_labelled_documents(spark, 300, seed=1)
    edit_exprs = ("doc_id + 1000", "text || ' More.'", "lang", "source", "n_chars + 6")
    near_duplicates_df = docs.filter("doc_id < 20").selectExpr(*edit_exprs)
    shared_passage_df = documents(
        spark, [f"{TextGenerator(n).text()}\n{PASSAGE}" for n in (20, 21)], [2000, 2001]
    )
    corpus = docs.union(near_duplicates_df).union(shared_passage_df)
    corpus = corpus.withColumn("source", expr("if(doc_id % 7 < 5, 'a', 'b')"))
    corpus.write.parquet(f"{path}/documents.parquet")
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_consumes_previous_stage_output(spark, folder, tmp_path):
    pieces = collect_rows(corpus_pipeline.run(spark, folder, str(tmp_path)))
    filtered, deduplicated, cleaned, mixed = (
        pq.read_table(tmp_path / name).to_pandas()
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:4]
    )
    high_quality_ids = {
        doc_id for doc_id in (*range(300), *range(1000, 1020)) if doc_id % 5
    }
    assert set(filtered.doc_id) == high_quality_ids | {2000, 2001}
    assert set(deduplicated.doc_id) == set(filtered.doc_id) - set(range(1000, 1020))
    assert set(cleaned.doc_id) == set(deduplicated.doc_id)
    assert set(cleaned.text) - set(deduplicated.text) == {TextGenerator(21).text()}
    assert (cleaned.n_chars == cleaned.text.str.len()).all()

    assert list(mixed) == ["doc_id", "text", "lang", "source", "n_chars"]
    word_counts = mixed.text.str.split().str.len().groupby(mixed.source).sum()
    assert word_counts["b"] / word_counts["a"] == pytest.approx(2, abs=0.05)
    assert sorted(piece["doc_id"] for piece in pieces if not piece["start"]) == sorted(
        mixed.doc_id
    )


@pytest.mark.usefixtures("as_if_large")
def test_sequences_follow_input_file_order(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.orderBy("doc_id").write.parquet(f"{tmp_path}/sorted")
    pieces = corpus_pipeline.pack_sequences(
        spark, spark.read.parquet(f"{tmp_path}/sorted"), folder
    )
    ranks = pieces.select("doc_id", "sequence_id").toArrow().to_pandas().rank()
    assert ranks.doc_id.corr(ranks.sequence_id) > 0.95


def test_sequences_follow_training_order_regardless_of_file_layout(
    spark, folder, tmp_path
):
    ordered_df = spark.read.parquet(f"{folder}/documents.parquet").orderBy(
        desc("doc_id")
    )
    ordered_df.coalesce(1).write.parquet(f"{tmp_path}/one")
    ordered_df.write.option("maxRecordsPerFile", 23).parquet(f"{tmp_path}/many")
    single_file_df, multi_file_df, unmaterialized_df = (
        corpus_pipeline.pack_sequences(spark, docs, folder).drop("ids")
        for docs in (
            *map(spark.read.parquet, (f"{tmp_path}/one", f"{tmp_path}/many")),
            ordered_df,
        )
    )
    ranks = single_file_df.toArrow().to_pandas().rank()
    assert ranks.doc_id.corr(ranks.sequence_id) < -0.95
    assert_same_rows(multi_file_df, single_file_df)
    assert_same_rows(unmaterialized_df, single_file_df)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    texts = [
        *EDGE_CASE_TEXTS,
        TextGenerator(1).text(5000),
        *[TextGenerator(2).text()] * 3,
    ]
    docs = with_clashing_columns(documents(spark, texts, ids=[*range(12), 11, None]))
    result = stage(spark, docs, folder)
    rows = collect_rows(result)
    assert 11 in {row["doc_id"] for row in rows}
    if name != "packing":
        assert result.dtypes == docs.dtypes
        assert {row[column] for row in rows for column in docs.columns[5:]} == {"own"}
    assert stage(spark, docs.limit(0), folder).collect() == []
