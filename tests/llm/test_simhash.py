"""Fingerprints and their components against brute force, on texts and numbers made up for the tests."""

import random

import pytest
import xxhash

from spokewise.llm import simhash
from spokewise.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(numbers, distance):
    root = {n: n for n in numbers}
    find = lambda n: n if root[n] == n else find(root[n])
    for a in numbers:
        for b in numbers:
            if a < b and (a ^ b).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in numbers}


def test_documents_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(0, None), (1, ""), (2, "\n"), (3, "One"), (4, "one two"), (5, "É é  A\x00b " + "z" * 5000)]
    base = [f"w{rng.randrange(90)}" for _ in range(400)]
    for i in range(6, 90):
        words = base.copy() if i % 2 else [f"W{rng.randrange(90)}" for _ in range(rng.randrange(200))]
        for _ in range(i % 3):
            words[rng.randrange(len(words) or 1) : 1] = ["edit"]
        rows.append((i, "\t".join(words)))
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert all(len(r.fingerprint) == 16 for r in got.values())
    roots = plain_components(set(prints.values()), 3)
    first = {}
    for i, p in sorted(prints.items()):
        first.setdefault(roots[p], i)
    assert {i: r.component_id for i, r in got.items()} == {i: first[roots[p]] for i, p in prints.items()}


@pytest.mark.parametrize("part", [10_000, 7])
def test_close_numbers_are_all_connected(spark, part):
    rng = random.Random(part)
    numbers = {rng.getrandbits(64) for _ in range(150)}
    for centre in list(numbers)[:12]:
        for _ in range(12):
            near = centre
            for _ in range(rng.randrange(1, 6)):
                near ^= 1 << rng.randrange(64)
            numbers.add(near)
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    df = spark.createDataFrame([(signed(n),) for n in numbers], "fingerprint long")
    links = simhash.close_links(df, 3, part).collect()
    assert all(((r.a ^ r.b) & ((1 << 64) - 1)) for r in links)
    want = plain_components(numbers, 3)
    got = {r.node & ((1 << 64) - 1): r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    for a in numbers:
        for b in numbers:
            if a < b:
                assert (want[a] == want[b]) == (a in got and b in got and got[a] == got[b])


@pytest.mark.parametrize("count", [1, 10**5, 10**9, 10**13])
def test_every_close_pair_shares_a_key(count):
    rng = random.Random(count)
    masks = simhash.block_masks(count, 3)
    for _ in range(300):
        flips = sum({1 << rng.randrange(64) for _ in range(3)})
        assert any(not flips & m for m in masks)


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(61)} | {k: 100 for k in range(100, 160)}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
