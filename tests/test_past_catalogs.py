"""Past catalogs, stale periods and the bucketed current catalog against plain Python.  All records are made up."""

import datetime as dt
import os
import random
from collections import Counter

import pytest

from tablecensus.model import STAGED_SCHEMA
from tablecensus.operators.as_of import catalog_as_of
from tablecensus.operators.history import merge_latest
from tablecensus.operators.staleness import freshness_reach, stale_periods, stale_together
from tablecensus.plans.buckets import read_buckets, update_buckets
from tablecensus.plans.history import current_schema
from tablecensus.sources.files import list_folders

START = dt.datetime(2024, 1, 1)


def history(seed, n=300, tables=6):
    draw = random.Random(seed)
    rows = []
    for _ in range(n):
        at = START + dt.timedelta(hours=12 * draw.randrange(700))
        updated = draw.choice([None, "soon", (at - dt.timedelta(days=draw.randrange(90))).isoformat(sep=draw.choice("T ")),
                               (at - dt.timedelta(days=draw.randrange(20))).date().isoformat()])
        rows.append((draw.randrange(20), at, draw.choice(["db", "DB"]), f"{draw.choice(['', 'public.', 's.a.'])}t{draw.randrange(tables)}",
                     draw.choice([None, 5]), updated, [("c", "int")]))
    return rows + rows[:20]


@pytest.mark.parametrize("seed", [1, 2])
def test_records_in_force_at_any_times(spark, seed):
    rows = history(seed)
    rows += [(99, START, "db", "tie", 1, None, []), (99, START, "db", "tie", 2, None, [])]
    times = [START + dt.timedelta(days=d) for d in (-5, 0, 0, 3, 31, 90, 91, 200, 340, 900)]
    got = catalog_as_of(spark.createDataFrame(rows, STAGED_SCHEMA).repartition(4), times)
    expected = set()
    for t in times:
        for table in {r[2:4] for r in rows}:
            seen = [r for r in rows if r[2:4] == table and r[1] <= t]
            best = max((r[:2] for r in seen), default=None)
            expected |= {(t, *table, *r[:2], r[4]) for r in seen if r[:2] == best}
    assert Counter(tuple(r)[:6] for r in got.collect()) == Counter(expected)
    assert catalog_as_of(spark.createDataFrame(rows, STAGED_SCHEMA), []).collect() == []


def plain_periods(rows, days):
    """Walks through every half day."""
    kept, last = {}, START
    for _, at, db, name, _, updated, _ in rows:
        try:
            until = dt.datetime.fromisoformat(updated) + dt.timedelta(days=days)
        except (TypeError, ValueError):
            continue
        schema, _, table = name.partition(".") if "." in name else ("public", ".", name)
        kept.setdefault((db.lower(), schema, table), []).append((at, until))
        last = max(last, at)
    found = []
    for table, records in kept.items():
        moments = sorted({m for pair in records for m in pair if m >= min(records)[0]} | {min(records)[0]})
        since = None
        for m in moments:
            fresh = any(a <= m < u for a, u in records)
            if since is None and not fresh and m <= last:
                since = m
            elif since is not None and fresh:
                found.append((*table, since, m))
                since = None
        if since is not None:
            found.append((*table, since, None))
    return found, last


@pytest.mark.parametrize("seed,days", [(3, 30), (4, 10), (5, 0)])
def test_stale_periods_and_their_overlaps(spark, seed, days):
    rows = history(seed)
    periods = stale_periods(freshness_reach(spark.createDataFrame(rows, STAGED_SCHEMA).repartition(4), days)).checkpoint()
    expected, last = plain_periods(rows, days)
    assert sorted(map(tuple, periods.collect()), key=str) == sorted(expected, key=str)
    together = stale_together(periods, spark.createDataFrame([(last,)], "t timestamp_ntz")).collect()
    overlaps = []
    for schema in {p[:2] for p in expected}:
        spans = [(a, b or last) for *key, _, a, b in expected if tuple(key) == schema]
        moments, count = sorted({m for span in spans for m in span}), 0
        for m in moments:
            now = sum(a <= m < b for a, b in spans)
            if now != count:
                if count >= 2:
                    overlaps[-1][3] = m
                if now >= 2:
                    overlaps.append([*schema, m, None, now])
                count = now
    assert sorted(map(list, together), key=str) == sorted(overlaps, key=str)


def test_an_update_rewrites_only_its_buckets(spark, scratch):
    def records(run, names):
        return spark.createDataFrame([(run, START, "db", n, run, None, []) for n in names], STAGED_SCHEMA).select(*current_schema().names)

    def state(manifest):
        return {r.table_name: r.run_id for r in read_buckets(spark, manifest, current_schema()).collect()}

    names = [f"t{i}" for i in range(50)]
    one, two, three = (os.path.join(scratch, f"m{i}") for i in range(3))
    key = ["database_name", "table_name"]
    update_buckets(records(2, names), key, merge_latest, root=scratch, previous=None, manifest=one, buckets=16)
    update_buckets(records(3, ["t1", "new"]).unionByName(records(1, ["t2"])), key, merge_latest, root=scratch, previous=one, manifest=two)
    assert state(one) == dict.fromkeys(names, 2)
    assert state(two) == dict.fromkeys(names, 2) | {"t1": 3, "new": 3}
    assert sorted(len(list_folders(spark, os.path.join(scratch, d))) for d in list_folders(spark, scratch) if d.startswith("data-"))[0] <= 3
    update_buckets(records(3, []), key, merge_latest, root=scratch, previous=two, manifest=three)
    assert state(three) == state(two)
