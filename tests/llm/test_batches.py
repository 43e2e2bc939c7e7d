"""Batches of long texts on their way to Python."""

from __future__ import annotations

import numpy as np

from quarry.llm.batches import BATCH_BYTES, BATCH_SETTING, map_batches


def batch_sizes(rows):
    def sizes(batches):
        for batch in batches:
            yield batch.from_pydict({"n": [batch.num_rows], "size": [batch.nbytes]})

    return np.array(map_batches(rows, sizes, "n long, size long").collect())


def test_long_texts_arrive_in_small_batches(spark):
    own = spark.newSession()
    longest = 6 << 20
    rows = own.range(0, 5000, 1, 1).selectExpr("id", f"repeat('a', if(id = 7, {longest}, 4000)) AS text")
    n, size = batch_sizes(rows).T
    assert n.sum() == 5000
    assert size.max() < BATCH_BYTES + longest + 10_000
    assert np.sort(size)[-2] < BATCH_BYTES + 10_000


def test_a_limit_of_the_session_stays(spark):
    own = spark.newSession()
    own.conf.set(BATCH_SETTING, "1000000")
    n, size = batch_sizes(own.range(0, 1000, 1, 1).selectExpr("id", "repeat('a', 4000) AS text")).T
    assert n.sum() == 1000
    assert size.max() < 1_010_000
    assert own.conf.get(BATCH_SETTING).startswith("1000000")
