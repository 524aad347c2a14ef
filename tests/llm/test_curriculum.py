import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_rows, run_duckdb_sql
from tierhouse.llm import queries
from tierhouse.llm.crosscheck import SOURCE_TARGETS_SQL
from tierhouse.llm.curriculum import (
    Curriculum,
    allocate_capped_shares,
    mix_sources,
    with_training_positions,
)
from tierhouse.llm.words import word_count


def test_redistributes_excess_until_no_cap_is_exceeded():
    shares = allocate_capped_shares(
        100, np.array([1.0, 2, 3, 0]), np.array([99.0, 40, 10, 99])
    )
    assert shares.tolist() == [50, 40, 10, 0]


def test_source_mix_matches_sql_targets(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    result = queries.source_mix(spark, sf_dir)
    assert_same_rows(
        result.drop("taken", "positions"), run_duckdb_sql(sf_dir, SOURCE_TARGETS_SQL)
    )
    mix = result.toArrow().to_pandas()
    assert (mix.taken <= 3 * mix["size"]).all()
    for (_, target), source in mix.groupby(["source_size", "target"]):
        assert abs(source.taken.sum() - target) <= source["size"].max() / 2


@pytest.mark.usefixtures("as_if_large")
def test_mix_follows_schedules_regardless_of_partitioning(spark):
    source_expr = "if(id % 6 = 0, 'late', 'early') AS source"
    docs = spark.range(6000).selectExpr("id AS doc_id", source_expr, "1 + id % 7 AS n")
    schedules = {"early": [(0, 2), (1, 0)], "late": [(0, 0), (0.5, 1), (1, 2)]}
    curriculum = Curriculum(schedules, max_epochs=4, lane_size=500)
    mix, repartitioned_mix = (
        mix_sources(df, curriculum, col("n")).toArrow().to_pandas()
        for df in (docs, docs.repartition(3))
    )
    assert mix.equals(repartitioned_mix)
    assert mix.position.is_monotonic_increasing
    assert np.allclose(mix.position, mix.n.cumsum() - mix.n / 2, atol=7)

    decile = (10 * mix.position // (mix.n.sum() + 7)).astype(int)
    late_sizes = mix.n * (mix.source == "late")
    late_share = late_sizes.groupby(decile).sum() / mix.n.groupby(decile).sum()
    assert np.allclose(late_share, np.arange(0.05, 1, 0.1), atol=0.01)


def test_sizing_and_sampling_handle_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 100_000, "a b", "a b", "no id", "left out"]
    ids = [*range(11), 11, 11, None, 12]
    docs = with_clashing_columns(
        documents(spark, texts, ids, source=[None] * 14 + ["unlisted"])
    )
    curriculum = Curriculum({None: [(0, 1)]}, budget=9, max_epochs=2)
    result = collect_rows(with_training_positions(docs, curriculum, word_count("text")))

    assert len(result) == len(texts)
    for row in result:
        assert row["size"] == len(words_of(row["text"]))
        assert len(row["positions"]) == (
            2 if row["size"] and row["source"] is None else 0
        )
        assert row["lane"] == row["row"] == "own"
    assert (
        collect_by_id(mix_sources(docs, curriculum, word_count("text")))[11]["size"]
        == "own"
    )
    assert (
        mix_sources(docs.limit(0), queries.CURRICULUM, word_count("text")).count() == 0
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="weights"):
        with_training_positions(
            documents(spark, ["a"]), Curriculum({None: [(0, -1)]}), lit(1)
        )
