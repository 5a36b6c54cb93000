"""Work sessions: rules by hand, and the stream against all activities at once in any order, repeated batches included."""

import os
import random

from daytally.streaming import sessions
from tests.helpers import activities, sorted_rows

MINUTE = 60_000


def rows(*spans):
    return [("e", user, "ACTIVE", start * MINUTE, end * MINUTE) for user, start, end in spans]


def test_a_pause_ends_a_session(spark):
    kept = rows(("u", 0, 10), ("u", 40, 50), ("u", 5, 100), ("u", 131, 131), ("u", 131, 120), ("u", 161, 162), ("v", 40, 41))
    just_more = [("e", "w", "ACTIVE", 0, 0), ("e", "w", "ACTIVE", 30 * MINUTE, 30 * MINUTE), ("e", "w", "ACTIVE", 60 * MINUTE + 1, 60 * MINUTE + 1)]
    assert sorted_rows(sessions.sessions_of(activities(spark, kept + just_more))) == [
        ("u", 0, 100 * MINUTE, 3), ("u", 131 * MINUTE, 162 * MINUTE, 3), ("v", 40 * MINUTE, 41 * MINUTE, 1),
        ("w", 0, 30 * MINUTE, 2), ("w", 60 * MINUTE + 1, 60 * MINUTE + 1, 1),
    ]


def made_up_batches():
    rng = random.Random(2)
    spans = [(rng.choice("uvw"), start, start + rng.randint(-5, 50)) for start in (rng.randint(-3000, 6000) for _ in range(240))]
    spans += spans[:9]
    # The last batch joins two sessions across midnight, so that the later day loses its only one.
    return [spans[i::4] for i in range(4)] + [[("x", 14390, 14399), ("x", 14440, 14450)], [("x", 14399, 14441)]]


def test_sessions_are_right_after_every_batch_and_when_one_is_repeated(spark, scratch):
    folder, so_far = os.path.join(scratch, "sessions"), []
    assert sessions.read_sessions(spark, folder).collect() == []
    for i, batch in enumerate(made_up_batches()):
        so_far += batch
        for _ in range(2):
            sessions.add_to_sessions(activities(spark, rows(*batch)), folder, i)
        assert sorted_rows(sessions.read_sessions(spark, folder)) == sorted_rows(sessions.sessions_of(activities(spark, rows(*so_far))))


def test_sessions_of_users_are_not_broadcast(spark, scratch, monkeypatch):
    plans, write = [], sessions.materialize

    def noted(session, rows, name):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(session, rows, name)

    monkeypatch.setattr(sessions, "materialize", noted)
    for i, batch in enumerate(made_up_batches()[:2]):
        sessions.add_to_sessions(activities(spark, rows(*batch)), os.path.join(scratch, "sessions"), i)
    assert "SortMergeJoin" in plans[-1] and not any("Broadcast" in plan for plan in plans)
