"""Trips under way at once and trips that could share, against plain Python."""

import datetime as dt
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from tripflow.operators import overlaps

START = dt.datetime(2024, 1, 30, 22)
SCHEMA = (
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, "
    "fare_amount double, src_year int, src_month int"
)


def _made_up(seed, n, minutes):
    """Random trips around midnight and the end of a month; some lack a time or a zone."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        pickup = START + dt.timedelta(minutes=draw.randrange(minutes), microseconds=draw.choice([0, 0, 1]))
        dropoff = pickup + dt.timedelta(minutes=draw.choice([-5, 0, 1, 20, 90, 1500]))
        rows.append((pickup, draw.choice([dropoff] * 9 + [None]), draw.choice([1, 1, 2, None]), 3, float(i), 2024, 1))
    return rows + [(None, START, 1, 3, 0.0, 2024, 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_peaks_equal_counting_at_every_instant(spark, seed):
    rows = _made_up(seed, 80, 60 * 30)
    found = overlaps.peak_under_way({"yellow": spark.createDataFrame(rows, SCHEMA)}).collect()
    trips = [(p, d) for p, d, *_ in rows if p and d and d > p and (p.year, p.month) == (2024, 1)]
    expected = {}
    for day in {p.date() for p, _ in trips}:
        midnight = dt.datetime.combine(day, dt.time())
        instants = {midnight} | {t for trip in trips for t in trip if t.date() == day}
        under_way = {t: sum(p <= t < d for p, d in trips) for t in instants}
        peak = max(under_way.values())
        expected[day] = (peak, min(t for t, n in under_way.items() if n == peak))
    assert {r.date: (r.peak_trips, r.peak_at) for r in found} == expected
    assert len(found) == len(expected)


def _most_pairs(times, wait):
    """The largest matching, by trying every partner of the first trip and leaving it out."""

    @cache
    def best(left):
        if len(left) < 2:
            return 0
        first, rest = left[0], left[1:]
        pairs = [1 + best(rest[:i] + rest[i + 1:]) for i, t in enumerate(rest) if t - first <= wait]
        return max([best(rest), *pairs])

    return best(tuple(sorted(times)))


@pytest.mark.parametrize("minutes", [0, 5, 40])
def test_pairs_equal_the_largest_matching(spark, minutes):
    wait, rows = dt.timedelta(minutes=minutes), _made_up(3, 34, 60 * 5)
    found = overlaps.shareable_pairs(spark.createDataFrame(rows + rows[:9], SCHEMA).repartition(5), wait).collect()
    routes = {}
    for pickup, _, zone, to, *_ in set(rows):
        if pickup and zone and pickup.month == 1:
            routes.setdefault((2024, 1, zone, to), []).append(pickup)
    expected = {route: (len(times), _most_pairs(times, wait)) for route, times in routes.items()}
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected


def test_empty_tables_have_no_peaks_and_no_pairs(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert overlaps.peak_under_way({"yellow": nothing}).isEmpty()
    assert overlaps.shareable_pairs(nothing).isEmpty()


def test_signed_zeros_are_one_trip(spark):
    row = (START, START, 1, 3, 0.0, 2024, 1)
    trips = spark.createDataFrame([row, row], SCHEMA).withColumn("fare_amount", F.when(F.rand(1) < 0.5, 0.0).otherwise(-0.0))
    assert overlaps.shareable_pairs(trips).first().trips == 1
