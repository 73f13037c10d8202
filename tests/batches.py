"""Watching the Arrow batches that Spark and its Python workers exchange."""

import contextlib
from unittest import mock

SMALL_BATCH_BYTES = 2 * 1024**2
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextlib.contextmanager
def only_small_batches(spark, name):
    """Expect the block to run the Arrow function ``name``, with small batches in and out."""
    frames = type(spark.range(0))
    setting = spark.conf.get(BATCH_SETTING)
    original = frames.mapInArrow
    small = spark.sparkContext.accumulator(0)
    large = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            (small if batch.nbytes <= SMALL_BATCH_BYTES else large).add(1)
            yield batch

    def watched(rows, function, schema):
        if function.__name__ != name:
            return original(rows, function, schema)
        return original(
            rows, lambda batches: counted(function(counted(batches))), schema
        )

    with mock.patch.object(frames, "mapInArrow", watched):
        yield
    assert large.value == 0 and small.value > 0
    assert spark.conf.get(BATCH_SETTING) == setting
