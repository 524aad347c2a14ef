"""Tests for the JDBC source and the dashboard job, using Spark's embedded Derby database."""

import json
import uuid

import pytest

from tests.support import assert_same_rows, get_final_plan
from tierhouse.sources.inputs import CATALOG, RUNS
from tierhouse.sources.run_log import SchedulerDatabase


@pytest.fixture(scope="module")
def url(spark, messy_dir, tmp_path_factory) -> str:
    log_file = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_file))
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    runs_df = RUNS.read(spark, messy_dir)
    catalog_df = CATALOG.read(spark, messy_dir)
    for table, df in {
        "dag_run": runs_df,
        "dag": catalog_df,
        "no_runs": runs_df.limit(0),
    }.items():
        df.toDF(*map(str.upper, df.columns)).write.jdbc(jdbc_url, table)
    return jdbc_url


def test_runs_and_catalog_round_trip_through_jdbc(spark, messy_dir, url):
    database = SchedulerDatabase(url, connections=3)
    assert database.runs(spark).rdd.getNumPartitions() == 3
    assert_same_rows(database.runs(spark), RUNS.read(spark, messy_dir))
    assert_same_rows(database.catalog(spark), CATALOG.read(spark, messy_dir))


def test_filters_are_pushed_down(spark, url):
    plan = get_final_plan(
        SchedulerDatabase(url).runs(spark).filter("id < 100").select("dag_id")
    )
    assert "*LessThan(ID,100)" in plan


def test_reads_empty_run_log(spark, url):
    assert SchedulerDatabase(url, run_table="no_runs").runs(spark).count() == 0


def test_repr_omits_connection_options():
    # This is a dummy password.
    assert "hunter" not in repr(SchedulerDatabase("jdbc:none", {"password": "hunter"}))
