"""Test intermediate result storage and concurrent job execution."""

from unittest.mock import Mock

import pytest

from orderlake import OrderLakeError
from orderlake.session import run_concurrently
from orderlake.sources.jdbc import create_embedded_database
from orderlake.workspace import SHARED_FOLDER_SETTING, materialize, get_shared_root


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    """Return a mock of a SparkSession with remote executors."""
    context = Mock(master="yarn", getCheckpointDir=Mock(return_value=None))
    return Mock(
        sparkContext=context,
        conf={"spark.sql.warehouse.dir": "file:/local", **settings},
    )


def test_materialize_writes_to_configured_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(spark.conf.get(SHARED_FOLDER_SETTING) in path for path in files)


def test_shared_root_does_not_fall_back_to_local_folder_on_cluster():
    assert (
        get_shared_root(mock_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///x/"}))
        == "hdfs:///x"
    )
    with pytest.raises(OrderLakeError, match=SHARED_FOLDER_SETTING):
        get_shared_root(mock_cluster_session({}))


def test_embedded_database_is_rejected_on_cluster():
    with pytest.raises(OrderLakeError, match="all executors can reach"):
        create_embedded_database(
            mock_cluster_session({SHARED_FOLDER_SETTING: "/shared"})
        )


def test_job_failure_is_raised_after_other_jobs_finish(spark):
    failing_job = Mock(side_effect=ValueError("broken"))
    other_job = Mock()
    with pytest.raises(ValueError, match="broken"):
        run_concurrently(spark, [failing_job, other_job])
    other_job.assert_called_once()
