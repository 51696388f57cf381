"""Test task distribution for the JVM BART sampler."""

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose
from ridecast.operators.blocks import distribute_tasks
from ridecast.operators.recipe import nominal


def test_shards_are_not_replicated_when_parallelism_is_sufficient(spark):
    tasks_df = distribute_tasks(
        spark.range(3).selectExpr("int(id) AS number"), "number", 3, 4, enough=4
    )
    assert tasks_df.rdd.glom().map(len).collect() == [4, 4, 4]
