"""Where checkpoints go."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from adyield.session import checkpoint_dir


def session(master: str, **settings: str) -> SimpleNamespace:
    named = {name.replace("_", "."): value for name, value in settings.items()}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: named.get(key, default)), sparkContext=SimpleNamespace(master=master))


def test_a_cluster_must_name_a_shared_checkpoint_folder():
    assert checkpoint_dir(session("yarn", spark_checkpoint_dir="hdfs:///shared")) == "hdfs:///shared"
    assert checkpoint_dir(session("local[2]", spark_sql_warehouse_dir="/tmp/w")) == "/tmp/w/_checkpoints"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session("spark://host:7077", spark_sql_warehouse_dir="/tmp/w"))
