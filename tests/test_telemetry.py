"""Feed validation against a pandas brute force over the files in their stored order."""

import os

import pandas as pd
import pyarrow.parquet as pq

from loadscope.sources import telemetry


def _expected(path: str, feed: str) -> list[tuple]:
    df = pq.read_table(path).to_pandas()
    bad = pd.Series(False, index=df.index)
    for c in telemetry.REQUIRED[feed]:
        bad |= df[c].isna()
    for c in telemetry.COUNTER_COLUMNS[feed]:
        bad |= df[c].fillna(0) < 0
    for c in telemetry.TIME_COLUMNS[feed]:
        bad |= (df[c] > df["poll_ts"]).fillna(False)
    dup = df.astype(str).duplicated(keep="first")
    return [(feed, i + 1, not b, bool(d)) for i, (b, d) in enumerate(zip(bad, dup))]


def test_validation_matches_brute_force(spark, data_root):
    tables = os.path.join(data_root, "odd")
    report = telemetry.read_telemetry(spark, tables)
    got = sorted((r.feed, r.row_number, r.valid, r.duplicate) for r in report.collect())
    expected = sorted(row for feed in telemetry.FEEDS
                      for row in _expected(os.path.join(tables, f"{feed}.parquet"), feed))
    assert got == expected
