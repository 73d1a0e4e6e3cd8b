"""Periods of steady delay level against a trial of every split."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np

from bronzewing.operators.change_points import best_starts, delay_change_points


def every_split(flights, delayed, least, price):
    """Brute force: (total, number of periods, starts) of the best split."""
    days, found = len(flights), []
    for k in range(days // least + 1):
        for inner in itertools.combinations(range(1, days), k):
            edges = [0, *inner, days]
            if k and min(b - a for a, b in itertools.pairwise(edges)) < least:
                continue
            total = 0.0
            for a, b in itertools.pairwise(edges):
                n, late = sum(flights[a:b]), sum(delayed[a:b])
                total += late * (n - late) / n + price
            found.append((round(total, 8), len(edges) - 1, edges[:-1]))
    return min(found)[2]


def test_splits_match_a_trial_of_all(spark):
    pick = random.Random(1)
    for case in range(60):
        flights = [pick.randrange(1, 9) for _ in range(pick.randrange(1, 15))]
        share = [pick.choice([0.1, 0.9])] * 6 + [pick.choice([0.1, 0.9])] * 9
        delayed = [sum(pick.random() < share[d] for _ in range(n)) for d, n in enumerate(flights)]
        price = pick.choice([0.0, 0.1, 1.0, 3.0]) if case % 3 else 0.5
        assert best_starts(np.array(flights), np.array(delayed), 3, price) == every_split(flights, delayed, 3, price)


def test_a_lasting_shift_is_found_and_a_bad_day_is_not(spark):
    # Made-up flights: late shares of 10% and, from day 60, 40%; on day 20 all are late.
    rows = []
    for day in range(100):
        date = dt.date(2023, 1, 1) + dt.timedelta(days=day)
        late = 20 if day == 20 else 8 if day >= 60 else 2
        rows += [(date, "JFK", "LGA" if day < 30 else "LAX", 0.0, None, int(k < late)) for k in range(20)]
        rows += [(date, "JFK", "LAX", 1.0, 0.0, 1), (None, "JFK", "LAX", 0.0, 0.0, 1), (date, "SFO", "LAX", 0.0, 0.0, 1)]
    bronze = spark.createDataFrame(rows, "FlightDate date, ORIGIN string, DEST string, CANCELLED double, DIVERTED double, is_delayed_15 int")
    found = sorted(delay_change_points(bronze).collect())
    assert [(r.airport, r.period, r.flights) for r in found] == [("JFK", 1, 1200), ("JFK", 2, 800), ("LGA", 1, 600)]
    assert found[1].first_date == dt.date(2023, 3, 2) and found[0].last_date == dt.date(2023, 3, 1)
    assert math.isclose(found[1].rate_change, 0.4 - 138 / 1200) and found[0].rate_change is None
