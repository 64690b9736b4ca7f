"""Poll-by-poll deltas against a plain loop, with action times that stand still, go backwards or are missing."""

import datetime as dt
import random

from loadscope.operators import usage as U

START = dt.datetime(2026, 3, 2, 22)


def test_fold_matches_a_loop_over_stored_rows(spark):
    rng = random.Random(6)
    polls = {s: [START + dt.timedelta(minutes=10 * i + rng.randrange(5)) for i in range(40)] for s in ("s1", "s2")}
    totals = []
    for server, table, chance in [("s1", "a", 1.0), ("s1", "b", 0.5), ("s2", "a", 0.8)]:
        for ts in polls[server]:
            if rng.random() < chance:
                acted = rng.choice([None, ts, ts - dt.timedelta(minutes=rng.randrange(40))])
                totals.append((server, "d", table, ts, acted, rng.randrange(1, 200)))
    expected = []
    for key in {row[:3] for row in totals}:
        stored = []
        for server, _, _, ts, acted, total in sorted((r for r in totals if r[:3] == key), key=lambda r: r[3]):
            place = polls[server].index(ts)
            older = [s for s in stored if s[0] is not None and place and s[0] < polls[server][place - 1]]
            delta = total - (max(older)[1] if older else 0)
            if delta > 0:
                stored.append((acted, total))
                expected.append((*key, ts, acted, total, delta))
    frame = spark.createDataFrame(totals, "server_name string, database_name string, table_name string, "
                                          "poll_ts timestamp_ntz, last_action_time timestamp_ntz, total long")
    seen = [(s, ts, polls[s][i - 1] if i else None) for s in polls for i, ts in enumerate(polls[s])]
    got = U.deltas_per_poll(frame, spark.createDataFrame(seen, "server_name string, poll_ts timestamp_ntz, prev_poll timestamp_ntz"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
