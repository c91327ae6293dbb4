"""Bursts of made-up changes, streamed hour after hour with restarts, against a replay."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from keyed_export.files import join
from keyed_export.streaming import RefreshNotices

SCHEMA = "change_id long, op string, LocNbr long, DeptNbr long, SkuUpcNbr long, ingest_ts timestamp"
START = datetime(2025, 1, 1, tzinfo=timezone.utc)
GAP = timedelta(minutes=10)


def replay(feed):
    groups = defaultdict(list)
    for change_id, op, a, b, v, at in set(feed):
        if None not in (a, b, v) and op and op.strip().upper() in ("I", "D"):
            groups[a, b].append((at, change_id, v))
    bursts = set()
    for group, changes in groups.items():
        burst = []
        for change in [*sorted(changes), (None, None, None)]:
            if burst and (change[0] is None or change[0] - burst[-1][0] >= GAP):
                bursts.add((*group, burst[0][0], burst[-1][0], len(burst), len({v for _, _, v in burst})))
                burst = []
            burst.append(change)
    return bursts


def test_bursts_survive_restarts_and_state_is_forgotten(spark, scratch):
    rng = random.Random(3)
    feed = [
        (i, rng.choice(["I", "d ", "D", "U", None]), 1, rng.choice([1, 2, None]), rng.randrange(4), START + timedelta(seconds=rng.randrange(6 * 3600)))
        for i in range(300)
    ]
    # Exactly the gap apart, one microsecond less, and a burst that spans an hour's end.
    for i, (group, offset) in enumerate([(7, GAP), (8, GAP - timedelta(microseconds=1)), (9, timedelta(minutes=9))]):
        at = START + timedelta(hours=1, minutes=55)
        feed += [(1000 + 2 * i, "I", group, 1, 5, at), (1001 + 2 * i, "I", group, 1, 5, at + offset)]
    feed += rng.choices(feed, k=40)
    stream = RefreshNotices(spark, join(scratch, "state"))
    kept = []
    for hours in ((0, 1), (1, 2), (2, 5), (5, 6), (6, 7)):
        low, high = (START + timedelta(hours=h) for h in hours)
        rows = [change for change in feed if low <= change[-1] < high]
        rng.shuffle(rows)
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(join(scratch, "landing"))
        stream.start(spark.readStream.schema(SCHEMA).parquet(join(scratch, "landing"))).awaitTermination()
        delivered = [change for change in feed if change[-1] < high]
        got = stream.notices().collect()
        assert {(*r[:2], *(t.astimezone(timezone.utc) for t in r[2:4]), *r[4:]) for r in got} == replay(delivered)
        assert len(got) == len(replay(delivered))
        kept.append(spark.read.format("statestore").load(stream.checkpoint).count())
    # Change ids are kept for an hour or two, not for the whole feed.
    assert max(kept) < len(set(feed)) / 2
