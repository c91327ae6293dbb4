"""Applying the change feed, checked against a brute-force replay."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

from keyed_export.operators import changes

# A made-up catalog and change feed for the test, with repeated, late and malformed changes.
SNAPSHOT = [(1, 1, 5), (1, 1, 5), (1, 1, 6), (2, 2, 7), (3, 3, 8)]
T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
FEED = [
    (10, "I", 1, 1, 9, T0),
    (11, " d", 1, 1, 5, T0 + timedelta(hours=1)),
    (11, " d", 1, 1, 5, T0 + timedelta(hours=1)),
    (12, "i", 1, 1, 5, T0),
    (13, "D", 2, 2, 7, T0 + timedelta(hours=2)),
    (14, "I", 2, 2, 7, T0 + timedelta(hours=2)),
    (15, "U", 3, 3, 8, T0),
    (16, None, 3, 3, 8, T0),
    (17, "", 3, 3, 8, T0),
    (18, "D", None, 3, 8, T0),
    (19, "D", 3, 3, 8, T0 - timedelta(hours=1)),
    (20, "I", 4, 4, 1, T0),
    (21, "D", 4, 4, 1, T0),
]
FEED_SCHEMA = "change_id long, op string, LocNbr long, DeptNbr long, SkuUpcNbr long, commit_ts timestamp"


def replay(snapshot, feed):
    latest = {}
    for cid, op, a, b, v, ts in feed:
        norm = op.strip().upper() if op is not None else None
        if None in (a, b, v) or norm not in ("I", "D"):
            continue
        key = (a, b, v)
        if key not in latest or (ts, cid) > latest[key][:2]:
            latest[key] = (ts, cid, norm)
    after = Counter(r for r in snapshot if r not in latest)
    after.update({k: 1 for k, d in latest.items() if d[2] == "I"})
    return Counter(snapshot), after


def frames(spark):
    snap = spark.createDataFrame(SNAPSHOT, "LocNbr long, DeptNbr long, SkuUpcNbr long")
    return snap, spark.createDataFrame(FEED, FEED_SCHEMA)


def test_apply_matches_replay(spark):
    snap, feed = frames(spark)
    _, expected = replay(SNAPSHOT, FEED)
    assert Counter(tuple(r) for r in changes.apply_changes(snap, feed).collect()) == expected


def test_quarantine_lists_each_bad_change_once(spark):
    _, feed = frames(spark)
    got = sorted(tuple(r) for r in changes.quarantine(feed).collect())
    assert got == [(15, "U", "bad op"), (16, None, "bad op"), (17, "", "bad op"), (18, "D", "null key")]


def test_deltas_per_code_and_group(spark):
    snap, feed = frames(spark)
    before, after = replay(SNAPSHOT, FEED)
    keys = set(before) | set(after)
    expected = {k: (before[k], after[k]) for k in keys if before[k] != after[k]}
    got = {tuple(r)[:3]: (r["n_before"], r["n_after"], r["change"]) for r in changes.code_delta(snap, feed).collect()}
    assert {k: v[:2] for k, v in got.items()} == expected
    assert got[(1, 1, 9)][2] == "added" and got[(1, 1, 5)][2] == "removed"
    groups = {(r[0], r[1]): (r[2], r[3], r[4]) for r in changes.changed_groups(snap, feed).collect()}
    assert groups == {(1, 1): (3, 2, "changed"), (3, 3): (1, 0, "emptied")}


def test_order_of_delivery_does_not_matter(spark):
    snap, _ = frames(spark)
    shuffled = spark.createDataFrame(list(reversed(FEED)), FEED_SCHEMA).repartition(5)
    _, expected = replay(SNAPSHOT, FEED)
    assert Counter(tuple(r) for r in changes.apply_changes(snap, shuffled).collect()) == expected


def test_heavily_repeated_rows_expand_in_pieces(spark):
    snap = spark.createDataFrame([(1, 1, 5)] * 23 + [(1, 1, 6)], "LocNbr long, DeptNbr long, SkuUpcNbr long")
    feed = spark.createDataFrame([], FEED_SCHEMA)
    delta = changes.triple_delta(snap, feed)
    got = Counter(tuple(r) for r in changes.expand_rows(delta, "n_after", max_repeats=4).collect())
    assert got == Counter({(1, 1, 5): 23, (1, 1, 6): 1})
