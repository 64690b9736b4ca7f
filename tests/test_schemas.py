"""Every job keeps timestamps zone-less, as the exports are server wall clock."""

import os

from pyspark.sql import types as T

from loadscope.__main__ import jobs


def _zoned(dtype) -> bool:
    if isinstance(dtype, T.TimestampType):
        return True
    if isinstance(dtype, T.StructType):
        return any(_zoned(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _zoned(dtype.elementType)
    return False


def test_no_job_returns_zoned_timestamps(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    zoned = [name for name, fn in sorted(jobs().items())
             if any(_zoned(f.dataType) for f in fn(spark, tables).schema.fields)]
    assert zoned == []
