"""Tests for the lifecycle of intermediate tables in the shared folder."""

import pytest

from delaylab.workspace import materialize, scratch_scope


def labels(folder):
    return sorted(entry.name.split("-")[1] for entry in folder.iterdir())


def test_scratch_scope_removes_only_its_own_tables(spark, shared_folder):
    before_df = materialize(spark.range(3), "before")
    with scratch_scope():
        materialize(before_df, "outer")
        with scratch_scope():
            materialize(before_df, "inner")
        assert labels(shared_folder) == ["before", "outer"]
    assert materialize(before_df, "after").count() == 3
    assert labels(shared_folder) == ["after", "before"]


def test_scratch_scope_removes_tables_on_failure(spark, shared_folder):
    with pytest.raises(RuntimeError), scratch_scope():
        materialize(spark.range(3), "failed")
        raise RuntimeError("The step failed")
    assert labels(shared_folder) == []
