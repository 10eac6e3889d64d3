from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from pixelmill.plans.features import assemble_features
from pixelmill.sources.keyed import KeyedTable
from pixelmill.sources.models import load_model, model_to_dataframe, read_model
from pixelmill.sources.outputs import (
    list_committed_versions,
    get_latest_version,
    publish,
)
from pixelmill.sources.storage import (
    materialize,
    require_disjoint_paths,
    scratch_folder,
    shared_folder,
)
from pixelmill.sources.tables import create_small_dataframe
from pixelmill.training import network
from tests.support.tables import assert_rows


def test_readers_see_latest_committed_version(spark, tmp_path):
    output_path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_latest_version(spark, output_path)
    for num_rows in (1, 2):
        with publish(spark, output_path) as version:
            version.write("rows", spark.range(num_rows))
    with pytest.raises(InterruptedError), publish(spark, output_path) as version:
        version.write("rows", spark.range(3))
        raise InterruptedError
    assert_rows(get_latest_version(spark, output_path).read("rows"), [(0,), (1,)])


def test_lists_committed_versions_as_history_grows(spark, tmp_path):
    versions = []
    for _ in range(20):
        assert list_committed_versions(spark, str(tmp_path)) == versions
        assert list_committed_versions(spark, str(tmp_path), last=2) == versions[-2:]
        with publish(spark, str(tmp_path)) as version:
            versions.append(version)


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), publish(spark, str(tmp_path)), publish(
        spark, str(tmp_path)
    ) as first_committed:
        pass
    assert list_committed_versions(spark, str(tmp_path)) == [first_committed]


@pytest.mark.parametrize("row_bytes", [None, 1000])
def test_keyed_table_keeps_latest_records_after_replay_and_compaction(
    spark, tmp_path, row_bytes
):
    schema = "key string, at int, value string"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], ["at"], row_bytes, max_commits=2
    )
    assert table.read().isEmpty()
    first_batch = [("a", 2, "kept"), ("a", 1, "older"), ("b", 1, "replaced")]
    second_batch = [("a", 0, "late"), ("c", 1, "new")]
    for batch in (first_batch, second_batch, first_batch, [("b", 5, "newer")]):
        table.append(table.winners(create_small_dataframe(spark, batch, schema)))
    assert_rows(table.read(), [("a", 2, "kept"), ("b", 5, "newer"), ("c", 1, "new")])


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 5
    )
    with scratch_folder(spark, "test") as scratch_dir:
        materialized_df.write.parquet(scratch_dir)
        assert Path(scratch_dir).parent == checkpoint_dir
    assert not Path(scratch_dir).exists()


def test_compaction_deletes_old_commits_from_current_run_only(spark, tmp_path):
    previous_run_table, current_run_table = (
        KeyedTable(spark, str(tmp_path), "id long, at long", ["id"], ["at"])
        for _ in range(2)
    )
    previous_run_table.append(spark.range(2).selectExpr("id", "0L AS at"))
    current_run_table.append(spark.range(1).selectExpr("id", "1L AS at"))
    snapshot_df = current_run_table.read()
    current_run_table.compact()
    assert dict(snapshot_df.collect()) == {0: 1, 1: 0}
    current_run_table.compact()
    assert [
        Path(version.folder).exists()
        for version in list_committed_versions(spark, str(tmp_path))
    ] == [True, False, True, True]
    assert dict(previous_run_table.read().collect()) == {0: 1, 1: 0}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


@pytest.mark.parametrize(
    "output", ["/data/in", "file:///data/in/out", "/data", "/data/x/../in"]
)
def test_rejects_output_path_overlapping_source(spark, output):
    require_disjoint_paths(spark, ["/data/in"], "/data/in2")
    with pytest.raises(ValueError, match="overlaps"):
        require_disjoint_paths(spark, ["/data/in"], output)


def test_model_round_trips_through_dataframe(spark):
    original = network.build_network((8, 8, 3), tiles=(2, 3), filters=[4], units=[5])
    original.weights[:] = np.arange(len(original.weights))
    loaded = load_model(
        model_to_dataframe(spark, original, "small"), "small", (8, 8, 3)
    )
    assert loaded.layers == original.layers
    np.testing.assert_array_equal(loaded.weights, original.weights)


@pytest.mark.parametrize(
    ("name", "shape", "complaint"),
    [
        ("colour_conv", (64, 64, 1), "does not fit"),
        ("colour_conv", (256, 256, 3), "does not fit"),
        ("thumb_linear", (64, 64, 3), "does not fit"),
        ("unheard_of", (64,), "no saved model"),
    ],
)
def test_rejects_incompatible_or_missing_model(spark, sample, name, shape, complaint):
    with pytest.raises(ValueError, match=complaint):
        read_model(spark, sample.file("model_layers"), name, shape)


def test_rejects_model_too_large_to_broadcast(spark, sample, monkeypatch):
    monkeypatch.setattr(network, "MAX_WEIGHTS", 100)
    with pytest.raises(ValueError, match="exceeds"):
        read_model(spark, sample.file("model_layers"), "thumb_linear", (64,))
