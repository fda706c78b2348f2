import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from marginmill.operators.joins import as_of_join, interval_join
from tests.support import make_df


def test_as_of_join_returns_value_effective_on_event_date(spread_out):
    rng = random.Random(2)
    days = [date(2023, 11, 1) + timedelta(n) for n in range(150)]
    changes = {
        "daily": days[20:90],
        "rare": rng.sample(days, 3),
        "once": days[70:71],
        "never": [],
    }
    history = [
        (key, day, day.toordinal())
        for key, change_dates in changes.items()
        for day in change_dates
    ]
    events = [(key, day) for key in (*changes, None) for day in days]
    joined_rows = as_of_join(
        make_df(spread_out, events, "key string, day date"),
        make_df(spread_out, history, "key string, valid_from date, value int"),
        "key",
        "day",
        "value",
    ).collect()
    assert len(joined_rows) == len(events)
    for key, day, value in joined_rows:
        assert value == max(
            (change.toordinal() for change in changes.get(key, ()) if change <= day),
            default=None,
        )


def test_interval_join_handles_intervals_much_shorter_and_longer_than_bin_size(
    spread_out,
):
    boundaries = [0, 1, 2, 5, 400_000, 400_001, 400_010]
    intervals = list(zip(boundaries, boundaries[1:]))
    points = [
        0,
        1,
        2,
        4,
        5,
        196_610,
        196_611,
        196_612,
        399_999,
        400_000,
        400_009,
        400_010,
    ]
    joined_df = interval_join(
        make_df(spread_out, [(point,) for point in points], "point bigint"),
        make_df(spread_out, intervals, "start bigint, end bigint"),
        F.lit(3),
    )
    expected = [
        (point, start, end)
        for point in points
        for start, end in intervals
        if start <= point < end
    ]
    assert sorted(map(tuple, joined_df.collect())) == expected
