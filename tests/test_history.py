"""Catalog history, missed days, prices, slices and overlaps against brute-force versions.

Catalogs, change feeds and prices are made up for the tests, with repeated
deliveries, ties on commit time, unusable operations and null numbers.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest

from keyed_export.functions.dates import run_start
from keyed_export.operators import history, overlap, prices, slices
from keyed_export.plans.export import export_dated_counts

START = datetime(2025, 1, 1, tzinfo=timezone.utc)
TRIPLE = "LocNbr long, DeptNbr long, SkuUpcNbr long"
FEED = f"change_id long, op string, {TRIPLE}, commit_ts timestamp"


def made_up(seed: int):
    """A small catalog and a feed in which most changes hit the same few triples."""
    rng = random.Random(seed)
    triples = [(a, b, v) for a in (1, 2) for b in (1, 11) for v in (5, 40, 7)]
    catalog = [rng.choice([*triples, (1, None, 5), (None, None, None)]) for _ in range(12)]
    feed = []
    for change_id in range(90):
        op = rng.choice(["I", "D", " i", "d ", "U", None])
        triple = rng.choice([*triples, (1, 1, None)])
        feed.append((change_id, op, *triple, START + timedelta(minutes=rng.randrange(40))))
    feed += rng.choices(feed, k=20)
    rng.shuffle(feed)
    return catalog, feed


def usable(feed):
    """Distinct usable changes in the order in which they take effect."""
    kept = {(t, i, op.strip().upper(), (a, b, v)) for i, op, a, b, v, t in feed if op and None not in (a, b, v)}
    return sorted(change for change in kept if change[2] in "ID")


def replayed_periods(catalog, feed):
    opened, periods = dict.fromkeys(catalog), Counter()
    decided = {(key, at): op for at, _, op, key in usable(feed)}
    for (key, at), op in sorted(decided.items(), key=lambda item: item[0][1]):
        if op == "I" and key not in opened:
            opened[key] = at
        elif op == "D" and key in opened:
            periods[*key, opened.pop(key), at] += 1
    periods.update((*key, at, None) for key, at in opened.items())
    return periods


def utc(value):
    return value and value.astimezone(timezone.utc)


@pytest.mark.parametrize("seed", range(3))
def test_periods_match_a_replay(spark, seed):
    catalog, feed = made_up(seed)
    got = history.validity_periods(spark.createDataFrame(catalog, TRIPLE), spark.createDataFrame(feed, FEED)).collect()
    assert Counter((*r[:3], utc(r[3]), utc(r[4])) for r in got) == replayed_periods(catalog, feed)


def test_prices_of_new_codes_match_a_replay(spark):
    catalog, feed = made_up(7)
    changes = [(*key[:2], at, i, i * 10) for at, i, op, key in usable(feed) if op == "D" and key[0] == 1]
    columns = "LocNbr long, DeptNbr long, effective_ts timestamp, price_change_id long, price_cents long"
    expected = Counter()
    for (a, b, v, since, _), n in replayed_periods(catalog, feed).items():
        if since:
            known = [(at, i, cents) for x, y, at, i, cents in changes if (x, y) == (a, b) and at <= since]
            expected[a, b, v, since, *(max(known)[:0:-1] if known else (None, None))] += n
    periods = history.validity_periods(spark.createDataFrame(catalog, TRIPLE), spark.createDataFrame(feed, FEED))
    priced = spark.createDataFrame(changes * 2, columns)
    for seconds in (60, 600):
        got = prices.price_joined_codes(periods, priced, seconds).collect()
        assert Counter((*r[:3], utc(r[3]), *r[4:]) for r in got) == expected
    codes = spark.createDataFrame([(1, 1, 5), (1, 1, 5), (2, 1, 5)], TRIPLE)
    last = max((at, i, cents) for x, y, at, i, cents in changes if (x, y) == (1, 1))
    assert [(*r[:5], utc(r[5])) for r in prices.price_codes(codes, priced).collect()] == [(1, 1, 5, last[2], last[1], last[0])]


def test_codes_are_priced_without_sorting_them(spark):
    codes = spark.range(3).selectExpr("id AS LocNbr", "id AS DeptNbr", "id AS SkuUpcNbr")
    changes = spark.range(3).selectExpr(
        "id AS LocNbr", "id AS DeptNbr", "timestamp_seconds(id) AS effective_ts", "id AS price_change_id", "id AS price_cents"
    )
    plan = prices.price_codes(codes, changes)._jdf.queryExecution().sparkPlan().toString()
    per_code = [line for line in plan.splitlines() if "Aggregate(" in line and "SkuUpcNbr" in line]
    assert per_code and not any("SortAggregate" in line for line in per_code)


def test_missed_days_hold_the_catalog_of_their_start(spark, scratch):
    catalog, _ = made_up(1)
    catalog = [row for row in catalog if None not in row]
    midnight = run_start("20250102")
    assert midnight == datetime(2025, 1, 2, 5, tzinfo=timezone.utc)
    feed = [(1, "I", 9, 9, 1, midnight - timedelta(microseconds=1)), (2, "D", 9, 9, 1, midnight), (3, "I", 8, 8, 1, midnight)]
    counts = history.counts_at(
        spark.createDataFrame(catalog, TRIPLE),
        spark.createDataFrame(feed, FEED),
        {date: run_start(date) for date in ("20250101", "20250102", "20250103")},
    )
    manifest = export_dated_counts(counts, scratch)
    extra = {"20250101": [], "20250102": [(9, 9, 1)], "20250103": [(8, 8, 1)]}
    expected = {}
    for date, rows in extra.items():
        groups = defaultdict(list)
        for a, b, v in [*catalog, *rows]:
            groups[a, b].append(v)
        for (a, b), codes in groups.items():
            expected[f"{date}/{a}_{b}.csv"] = ",".join(map(str, (a, b, *sorted(codes)))) + "\n"
    assert {r["path"]: r["n_bytes"] for r in manifest.collect()} == {path: len(line) for path, line in expected.items()}
    for path, line in expected.items():
        with open(f"{scratch}/{path}") as file:
            assert file.read() == line


@pytest.mark.parametrize("rows", [0, 3, 100, 257])
def test_slices_match_numbered_rows(spark, rows):
    rng = random.Random(rows)
    data = sorted((rng.randrange(3), rng.choice([1, 1, 1, 11]), rng.randrange(5)) for _ in range(rows))
    expected = defaultdict(list)
    for place, (a, b, _) in enumerate(data):
        expected[a, b].append(place * 100 // rows)
    rng.shuffle(data)
    got = slices.group_slices(spark.createDataFrame(data, TRIPLE), 100).collect()
    assert {(r[0], r[1]): r[2:] for r in got} == {key: (len(s), len(set(s))) for key, s in expected.items()}


def test_overlaps_match_all_pairs(spark):
    rng = random.Random(5)
    data = [(rng.randrange(2), rng.randrange(4), rng.choice([7, rng.randrange(12)])) for _ in range(60)] + [(1, None, 7), (1, 1, None)]
    codes = defaultdict(set)
    for a, b, v in data:
        if None not in (a, b, v):
            codes[a, b].add(v)
    expected = {
        (*x, *y): (len(codes[x] & codes[y]), len(codes[x] & codes[y]) / min(len(codes[x]), len(codes[y])))
        for x, y in combinations(sorted(codes), 2)
        if codes[x] & codes[y]
    }
    assert {tuple(r[:4]): tuple(r[4:]) for r in overlap.overlapping_groups(spark.createDataFrame(data, TRIPLE)).collect()} == expected
