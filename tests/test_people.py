"""Central people against following the walker step by step in numpy, on made-up casts."""

import random

import numpy as np
import pytest

from starkit.catalog import RAW_TITLES_SCHEMA
from starkit.operators import people
from starkit.operators.clean import clean_titles
from starkit.operators.people import central_people, title_people
from starkit.plans.inputs import star_of


def follow(casts, jump=0.15):
    names = sorted({p for c in casts for p in c})
    place = {p: k for k, p in enumerate(names)}
    step = np.zeros((len(names), len(names)))
    titles = {p: sum(p in c for c in casts) for p in names}
    for cast in casts:
        for a in cast:
            for b in cast:
                step[place[a], place[b]] += 1 / titles[a] / len(cast)
    score = np.full(len(names), 1 / len(names))
    for _ in range(400):
        score = jump / len(names) + (1 - jump) * score @ step
    return {p: (titles[p], score[place[p]]) for p in names}


def test_scores_equal_those_of_the_walker(spark):
    rng = random.Random(6)
    everybody = [f"Person {k}" for k in range(60)]
    casts = [{"Hub", *rng.sample(everybody, rng.randint(0, 5))} for _ in range(60)] + [set(rng.sample(everybody, 3)) for _ in range(20)] + [{"Alone"}]
    rows = []
    for k, cast in enumerate(casts):
        director, *actors = sorted(cast)
        listed = ", ".join([*actors, director.upper()]) if k % 3 else ", ".join(actors) or None
        rows.append((f"s{k}", "Movie", None, director, listed, *[None] * 7))
    rows += [("s1000", "Movie", None, None, "UNKNOWN, not specified", *[None] * 7), rows[0]]
    star = star_of(clean_titles(spark.createDataFrame(rows, RAW_TITLES_SCHEMA)), "central_people")
    got = {r.person.title(): (r.titles, r.score) for r in central_people(title_people(star)).collect()}
    expected = follow(casts)
    assert got.keys() == expected.keys()
    assert sum(s for _, s in got.values()) == pytest.approx(1, rel=1e-6)
    for person, (titles, score) in expected.items():
        assert got[person] == (titles, pytest.approx(score, rel=1e-5)), person


def test_nobody(spark):
    assert central_people(spark.createDataFrame([], "show_id string, folded string, person string")).collect() == []


def test_links_are_worked_on_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(people, "LINKS_PER_BLOCK", 40)
    rng = random.Random(7)
    casts = [{"hub", *(f"person {k}" for k in rng.sample(range(50), rng.randint(1, 4)))} for _ in range(60)] + [{"alone"}]
    links = [(f"s{k}", p, p.title()) for k, cast in enumerate(casts) for p in cast]
    got = central_people(spark.createDataFrame(links, "show_id string, folded string, person string")).collect()
    assert {r.person.lower(): (r.titles, pytest.approx(r.score, rel=1e-5)) for r in got} == follow(casts)
