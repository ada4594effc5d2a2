"""Events against a brute-force version that compares all pairs of spikes."""

import datetime as dt
import itertools
import random

from viewtide.plans.events import trending_events


def _brute_force(spikes, categories, most_percent):
    titles, carried, of = {}, {}, {}
    for project, title, names in categories:
        titles.setdefault(project, set()).add(title)
        for name in names:
            if name is not None:
                carried.setdefault((project, name), set()).add(title)
    for (project, name), having in carried.items():
        if len(having) * 100 <= len(titles[project]) * most_percent:
            for title in having:
                of.setdefault((project, title), set()).add(name)
    event = list(range(len(spikes)))
    for (i, a), (j, b) in itertools.combinations(enumerate(spikes), 2):
        near = a[0] == b[0] and abs((dt.date.fromisoformat(a[2]) - dt.date.fromisoformat(b[2])).days) <= 1
        if near and (a[1] == b[1] or of.get(a[:2], set()) & of.get(b[:2], set())):
            old, new = event[j], event[i]
            event = [new if e == old else e for e in event]
    rows = []
    for e in set(event):
        own = [s for s, of_event in zip(spikes, event) if of_event == e]
        lead = min(own, key=lambda s: (-s[3], s[2], s[1]))
        days = [s[2] for s in own]
        rows.append((*lead[:3], min(days), max(days), len({s[1] for s in own}), len(own), sum(s[3] for s in own)))
    return sorted(rows)


def test_events_equal_brute_force(spark):
    # Made-up spikes over ten weeks; one category is too common to link anything.
    rng = random.Random(5)
    categories = [(p, f"T{i}", [f"c{i % 25}", "common", None]) for p in ("p", "q") for i in range(60)] + [("p", "T1", ["c7"])]
    keys = {(rng.choice("pq"), f"T{rng.randrange(70)}", str(dt.date(2024, 2, 1) + dt.timedelta(rng.randrange(70)))) for _ in range(150)}
    spikes = [(*key, rng.randrange(1, 9) * 100) for key in sorted(keys)]
    found = trending_events(
        spark.createDataFrame(spikes, "project string, article string, date string, views bigint"),
        spark.createDataFrame(categories, "project string, title string, categories array<string>"),
        most_percent=10,
    )
    want = _brute_force(spikes, categories, 10)
    assert sorted(map(tuple, found.collect())) == want
    assert 1 < len(want) < len(spikes)
