"""Tests for checkpoint directory resolution and cleanup of intermediate files."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokehouse import folders, workspace
from tests.support import column


def make_stub_session(master, conf):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///checkpoints/"}
    )
    assert workspace.get_checkpoint_dir(session) == "hdfs:///checkpoints"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_stub_session(master, {}))


def test_iteration_state_retains_only_latest_step(spark):
    state = workspace.IterationState(spark, "test")
    first_df, _ = state.step(spark.range(3), total=F.sum("id"))
    first_file = first_df.inputFiles()[0]
    second_df, metrics = state.step(
        first_df.withColumn("id", col("id") * 2), total=F.sum("id")
    )
    assert (sorted(column(second_df, "id")), metrics) == ([0, 2, 4], {"total": 6})
    assert not folders.exists(spark, first_file)


def test_scratch_cleans_up_only_its_own_files_on_error(spark):
    with pytest.raises(ZeroDivisionError), workspace.scratch(
        spark, "test"
    ) as materialize_step:
        step_df = materialize_step(spark.range(3), "numbers")
        step_file = step_df.inputFiles()[0]
        result_df = workspace.materialize(step_df, "test")
        raise ZeroDivisionError
    assert not folders.exists(spark, step_file)
    assert sorted(column(result_df, "id")) == [0, 1, 2]
