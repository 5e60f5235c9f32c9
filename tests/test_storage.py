from pathlib import Path
from types import SimpleNamespace

import pytest

from riderisk.plans.concurrency import run_concurrently
from riderisk.storage.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    scratch_scope,
    stage,
)
from riderisk.storage.tables import Table, overwrite_table, get_or_create_table
from tests.support import frame


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    scratch_root = Path(spark.conf.get(CHECKPOINT_SETTING))
    outer_table = stage(spark.range(3), "outside")
    paths_before = set(scratch_root.iterdir())
    with scratch_scope(spark):
        run_concurrently(spark, *[lambda: stage(spark.range(3), "inside")] * 2)
        assert len(set(scratch_root.iterdir()) - paths_before) == 2
    assert set(scratch_root.iterdir()) == paths_before
    assert outer_table.rows == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_table_reports_uncompressed_size(spark):
    table = stage(
        frame(spark, "id int, name string", [(1, "é" * 5000), (2, None)]), "names"
    )
    assert (table.rows, table.bytes) == (2, 10_000 + 2 * 24)
    assert Table(table.frame.selectExpr("struct(*) AS nested")).bytes > 10_000


def test_get_or_create_reuses_table_and_overwrite_replaces_it(spark, tmp_path):
    other_table = overwrite_table(spark.range(5), str(tmp_path), "other")
    assert get_or_create_table(spark.range(1), str(tmp_path), "ids").rows == 1
    assert get_or_create_table(spark.range(2), str(tmp_path), "ids").rows == 1
    assert overwrite_table(spark.range(3), str(tmp_path), "ids").rows == 3
    assert other_table.rows == 5
