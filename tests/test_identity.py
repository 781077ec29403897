"""People with several rider ids against a comparison of all pairs; riders are made up for the test."""

import random

from spokewise.operators.linking import linked_groups
from spokewise.plans.identity import rider_persons

SCHEMA = "riderid long, first_name string, last_name string, email string, phone_num string, cc_num string, dob string"


def typos(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def smallest(ids, links):
    group = {k: k for k in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    firsts, lasts = ["Ana", "Añá", "Maria", "Jo", "J", ""], ["Li", "Lopez", "Lópezz", "O", "de la Cruz", "Smithson"]

    def misspelt(name):
        letters = list(name)
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randrange(2)] = rng.choice(["", "x", "é"])
        return "".join(letters)

    rows = []
    for k in range(260):
        first, last = misspelt(rng.choice(firsts)), misspelt(rng.choice(lasts))
        some = lambda values: rng.choice([None, "", *values])
        rows.append(
            (k % 240, rng.choice([first, first.upper(), None if k % 9 == 0 else first]), last, some(["a@x ", " A@X", "b@x"]) if k % 3 else f"{k}@y",
             "000" if k % 3 == 0 else f"p{k}", some([str(n) for n in range(60)]), some(["2000-01-01"]) if k % 7 == 0 else None)
        )
    plain = lambda text: text.strip(" ").lower() if text else text
    named = [(r[0], plain(f"{r[1]} {r[2]}"), {(c, plain(v)) for c, v in enumerate(r[3:]) if v and plain(v)}) for r in rows if r[1] is not None and r[2] is not None]
    links = [(a[0], b[0]) for i, a in enumerate(named) for b in named[:i] if a[2] & b[2] and typos(a[1], b[1]) <= 2]
    got = {r.riderid: r.person_id for r in rider_persons(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert got == smallest({r[0] for r in rows}, links)
    assert 20 < len(set(got.values())) < 200


def test_long_chains(spark):
    ids = list(range(300))
    random.Random(2).shuffle(ids)
    links = list(zip(ids, ids[1:200], strict=False)) + list(zip(ids[200:], ids[201:], strict=False)) + [(5, 5)]
    got = {r.id: r.group_id for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == smallest(ids, links)
