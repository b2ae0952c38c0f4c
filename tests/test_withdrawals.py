"""Withdrawn ratings and the history of ratings against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from neighbourly.operators import profiles
from neighbourly.sources import feed
from neighbourly.streaming.withdrawal_stream import StandingRatings

EVENTS = "event_id long, user_id string, item_label string, rating_text string, rated_at timestamp, received_at timestamp, channel string"
RETRACTIONS = "retraction_id long, user_id string, item_id string, retracted_at timestamp, received_at timestamp"
DAY = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)


def _day(n):
    return DAY + dt.timedelta(days=n)


def _made_up(seed=5):
    """Made-up submissions (some twice, some unreadable) and withdrawals, with
    many equal times."""
    rng = random.Random(seed)
    events = [(i, f"u{rng.randrange(6)}", f"{rng.randrange(5)}: T", rng.choice("12345?"), _day(rng.randrange(12)), _day(20), "web") for i in range(200)]
    events += events[:30]
    asked = [(i, f"u{rng.randrange(8)}", rng.choice([None, *"0123456"]), _day(rng.randrange(12)), _day(1)) for i in range(25)]
    return events, asked


def _history(events, asked):
    rows = {e[0]: (e[0], e[1], e[2].split(":")[0], float(e[3]), e[4]) for e in events if e[3] != "?"}.values()
    out = []
    for event_id, user, item, rating, at in rows:
        later = [(t, i) for i, u, m, _, t in rows if (u, m) == (user, item) and (t, i) > (at, event_id)]
        following = min(later)[0] if later else None
        gone = min((t for _, u, m, t, _ in asked if u == user and m in (None, item) and t >= at), default=None)
        ends = [t for t in (following, gone) if t is not None]
        reason = None if not ends else "retracted" if gone is not None and (following is None or following >= gone) else "rerated"
        out.append((event_id, user, item, rating, at, min(ends) if ends else None, reason))
    return sorted(out)


def _utc(row):
    return tuple(x.astimezone(dt.timezone.utc) if isinstance(x, dt.datetime) else x for x in row)


@pytest.fixture(scope="module")
def tables(spark):
    events, asked = _made_up()
    return spark.createDataFrame(events, EVENTS).repartition(5), spark.createDataFrame(asked, RETRACTIONS).repartition(3)


def test_drift_from_first_to_current_ratings(tables):
    lines = {}
    for _, user, item, rating, at, *_ in sorted(_history(*_made_up()), key=lambda r: (r[4], r[0])):
        lines.setdefault(user, {}).setdefault(item, []).append(rating)
    expected = {}
    for user, movies in lines.items():
        moved = [r[-1] - r[0] for r in movies.values() if len(r) > 1]
        expected[user] = (len(movies), len(moved), pytest.approx(sum(moved) / len(moved)), pytest.approx(sum(map(abs, moved)) / len(moved)))
    got = profiles.user_rating_drift(feed.valid_submissions(tables[0])).collect()
    assert {r.user_id: tuple(r)[1:] for r in got} == expected


def test_streams_in_any_interleaving_give_the_standing_ratings(spark, tables):
    """Ratings and withdrawals arrive in random pieces, some of them twice."""
    events, asked = _made_up()
    rng = random.Random(2)
    state = StandingRatings(spark, tempfile.mkdtemp(), buckets=4)
    pieces = [(events[i::3], []) for i in range(3)] + [([], asked[i::2]) for i in range(2)]
    rng.shuffle(pieces)
    for some, withdrawn in [*pieces, pieces[1]]:
        state.apply(spark.createDataFrame(some, EVENTS), spark.createDataFrame(withdrawn, RETRACTIONS))
    assert sorted(r.event_id for r in state.current().collect()) == [r[0] for r in _history(events, asked) if r[5] is None]


def test_a_small_batch_leaves_other_buckets_alone(spark, tables):
    events, asked = tables
    state = StandingRatings(spark, tempfile.mkdtemp(), buckets=16)
    state.apply(events, asked)
    before = state.ratings.folders()
    one = [(999, "u1", "3: T", "4", _day(30), _day(31), "web")]
    state.apply(spark.createDataFrame(one, EVENTS), asked.limit(0))
    after = state.ratings.folders()
    assert sum(before.get(b) != after[b] for b in after) == 1
    assert state.current().where("event_id = 999").count() == 1
