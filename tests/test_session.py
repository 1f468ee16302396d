"""Test shared directory setup and execution when workers cannot import the package."""

import os
import subprocess
import sys
from types import SimpleNamespace

import pytest

import matchledger
from matchledger.session import (
    CHECKPOINT_SETTING,
    build_session,
    new_scratch_dir,
    get_shared_dir,
)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_dir(spark, "raw")
    second = new_scratch_dir(spark, "raw")
    assert first != second
    assert first.startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_existing_config_overrides_defaults(configure):
    configure({"spark.sql.session.timeZone": "Europe/Lisbon"})
    conf = build_session().conf
    assert conf.get("spark.sql.session.timeZone") == "Europe/Lisbon"
    assert conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
