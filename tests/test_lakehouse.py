"""Named tables brought up to date in several sessions."""

import os
import subprocess
import sys

import pytest
from shelfwise.plans import gold
from shelfwise.sources.tables import read_table
from shelfwise.streaming.lakehouse import Lakehouse

VIEWS = {"baseline_snapshots": gold.baseline_snapshots, "current_inventory": gold.current_inventory,
         "latest_store_transaction": gold.latest_store_transaction, "transaction_history": gold.transaction_history}


def _view(name, silver):
    return VIEWS[name](silver.snapshots if name == "baseline_snapshots" else silver)


def test_a_table_that_is_not_ours_is_left_alone(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS taken_bronze")
    spark.sql("CREATE OR REPLACE VIEW taken_bronze.stores AS SELECT 1 AS a")
    with pytest.raises(ValueError, match="choose another prefix"):
        Lakehouse(spark, str(tmp_path), prefix="taken")
