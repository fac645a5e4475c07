"""Near names against a comparison of all pairs, on made-up names."""

import random

from starkit.operators.spelling import near_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(members):
    out = set()
    for k, (dim, a, n) in enumerate(members):
        for other, b, m in members[k + 1 :]:
            x, y = a.lower(), b.lower()
            longer = max(len(x), len(y))
            if dim == other and abs(len(x) - len(y)) * 8 <= longer and (d := distance(x, y)) * 8 <= longer:
                first, second = ((a, n), (b, m)) if (-n, x) < (-m, y) else ((b, m), (a, n))
                out.add((dim, *first, *second, d))
    return out


def test_same_as_comparing_all_pairs(spark):
    rng = random.Random(3)
    names = {"aaaaaaaa", "aaaaaaa", "aaaaaaaaab", "aaaaaaaaaaaaaaaa", "aaaaaaaaaaaaaabb", "abababab", "babababa", "short", "shirt", "Élodie Ñandú", "Elodie Ñandú",
             "smile 😀 twice", "smile 😀 twize", "", "x" * 40, "x" * 35}
    for _ in range(250):
        name = " ".join("".join(rng.choice(["an", "bo", "ki", "lee", "mar", "ta"]) for _ in range(rng.randint(1, 5))) for _ in range(2))
        names.add(name)
        for _ in range(2):
            other = list(name)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(other))
                other[at : at + rng.randint(0, 1)] = rng.choice(["", "e", "q"])
            names.add("".join(other))
    unique = {n.lower(): n for n in sorted(names)}
    members = [(rng.choice(["director", "director", "actor"]), n, rng.randint(1, 4)) for n in sorted(unique.values())]
    found = near_names(spark.createDataFrame(members, "dimension string, member string, titles long"))
    assert found.columns == ["dimension", "member", "titles", "suspect", "suspect_titles", "distance"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) > 100
    assert set(rows) == all_pairs(members)


def test_no_names(spark):
    assert near_names(spark.createDataFrame([], "dimension string, member string, titles long")).collect() == []
