import datetime as dt
import random

from tidewater.operators.intervals import in_force


def test_matches_brute_force(spark):
    rng = random.Random(2)
    moment = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 90))
    periods = []
    for device in "abc":
        edges = sorted({moment() for _ in range(12)})
        periods += [(device, i, a, b) for i, (a, b) in enumerate(zip(edges, [*edges[1:], None]))]
    periods.append(("b", 99, dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 1)))  # never in force
    events = [(i, rng.choice("aaaaabd"), moment()) for i in range(400)] + [(400, None, moment()), (401, "c", periods[-3][2])]
    want = []
    for i, device, at in events:
        held = [p for p in periods if p[0] == device and p[2] <= at and (p[3] is None or at < p[3])]
        want.append((i, held[0][1] if held else None))
    ev = spark.createDataFrame(events, "id long, device string, at timestamp_ntz")
    pe = spark.createDataFrame(periods, "device string, version long, since timestamp_ntz, until timestamp_ntz")
    for days in (1, 7, 365):
        got = in_force(ev, pe, ["device"], "at", "since", "until", bucket_days=days)
        assert sorted((r["id"], r["version"]) for r in got.collect()) == want
    assert in_force(ev.where("id < 0"), pe, ["device"], "at", "since", "until").count() == 0
