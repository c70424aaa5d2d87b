"""Customer names by period; the customers and names are made up for the test."""

import datetime as dt
import itertools
import random

from strata.plans.customer_dimension import CustomerDimension

SCHEMA = "customer_id int, customer_name string, load_time timestamp"


def expected(rows):
    out = set()
    for customer, group in itertools.groupby(sorted(set(rows), key=lambda r: (r[0], r[2], r[1])), key=lambda r: r[0]):
        by_time = {r[2]: r[1] for r in group}
        starts = [t for last, t in zip([None, *by_time], by_time) if last is None or by_time[last] != by_time[t]]
        out |= {(customer, t, by_time[t], end) for t, end in zip(starts, [*starts[1:], None])}
    return out


def test_any_order_of_runs_gives_the_same_periods(spark, scratch):
    rng = random.Random(2)
    day = dt.datetime(2022, 1, 1)
    rows = [(rng.randrange(5), rng.choice(["Ann", "ann", "Bo"]), day + dt.timedelta(rng.randrange(12))) for _ in range(70)]
    for order in range(2):
        rng.shuffle(rows)
        root = f"{scratch}/{order}"
        for start in range(0, 70, 30):
            assert CustomerDimension(spark, root).add(spark.createDataFrame(rows[start:start + 30], SCHEMA))
            assert {tuple(r) for r in CustomerDimension(spark, root).table().collect()} == expected(rows[:start + 30])
        dimension = CustomerDimension(spark, root)
        commits = dimension.log.number
        assert not dimension.add(spark.createDataFrame(rows[:9] * 2, SCHEMA)) and dimension.log.number == commits
        assert dimension.table().count() == len(expected(rows))
