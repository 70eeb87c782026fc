import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.llm import simhash
from starmart.llm.components import components


def expected_print(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {n: root(n) for n in nodes}


def test_like_all_pairs(documents):
    rows = documents.where("doc_id is not null")
    prints = {r.doc_id: expected_print(r.text, 3) for r in rows.collect()}
    least = least_reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = simhash.near_duplicates(documents).collect()
    assert len(got) == documents.count()
    for r in got:
        if r.doc_id is not None:
            assert (int(r.fingerprint, 16), len(r.fingerprint), r.component_id) == (prints[r.doc_id], 16, least[r.doc_id])
        assert r.fingerprint != "0" * 16 or r.component_id == least[next(i for i in prints if not prints[i])]


@pytest.mark.parametrize("paired", [32, 2, 1])
@pytest.mark.parametrize("distance", [1, 2])
def test_links_connect_all_near_prints(spark, monkeypatch, paired, distance):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    r, prints = random.Random(5), set()
    for _ in range(30):
        x = r.getrandbits(64)
        for _ in range(12):
            prints.add(x)
            for _ in range(r.randint(1, 3)):
                x ^= 1 << r.randrange(64)
    prints |= {0b0011, 0b0001, 0b0000, 0b0100}
    prints = dict(enumerate(sorted(prints, key=lambda x: x ^ 0b0001)))
    table = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in prints.items()], "first_id long, fingerprint long")
    links = simhash.near_links(table, distance)
    assert all((prints[a] ^ prints[b]).bit_count() <= distance for a, b in links.collect())
    least = least_reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= distance)
    found = {r.node: r.component for r in components(links).collect()}
    assert {n: found.get(n, n) for n in prints} == least


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(1000, 1100)] + [(3, 1050), (5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain + star + chain, "a long, b long")).collect()}
    assert all(got[i] == 100 for i in range(101, 141)) and all(got[i] == 3 for i in [7, *range(1000, 1100)]) and 5 not in got
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_no_rows(no_documents):
    assert simhash.near_duplicates(no_documents).select(F.max("component_id")).first()[0] is None
