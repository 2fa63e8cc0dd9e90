"""Sessions that nobody configured."""

import os
import subprocess
import sys
from pathlib import Path

import tarmac

FIRST_QUERY = """
import sys
from pyspark.sql import SparkSession
from tarmac.plans.itineraries import all_itineraries
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
print("trips:", all_itineraries(spark, sys.argv[1]).count())
"""


def test_first_query_works_without_a_checkpoint_setting(sf001, scratch):
    env = os.environ | {"SPARK_CONF_DIR": scratch, "PYTHONPATH": str(Path(tarmac.__file__).parents[1])}
    run = subprocess.run([sys.executable, "-c", FIRST_QUERY, sf001], env=env, capture_output=True, text=True)
    assert "trips: " in run.stdout, run.stderr[-2000:]
