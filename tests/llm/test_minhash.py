import random
import re

import numpy as np
import pytest

from starmart.llm import minhash


def shingle_set(text, size=2):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(docs):
    """Smallest doc_id reachable from each row, by comparing all pairs."""
    sets = [shingle_set(t) for _, t in docs]
    names = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and names[i] != names[j]:
                old, new = names[i], names[j]
                names = [new if n == old else n for n in names]
    ids = [min((d for (d, _), n in zip(docs, names) if n == name and d is not None), default=None) for name in names]
    return sorted(((d, len(s), c, d == c) for (d, _), s, c in zip(docs, sets, ids)), key=str)


def test_like_all_pairs(documents):
    docs = [(r.doc_id, r.text) for r in documents.collect()]
    assert sorted((tuple(r) for r in minhash.near_duplicates(documents).collect()), key=str) == groups(docs)


@pytest.mark.parametrize("span, place", [(4096, 1 << 16), (3, 200)])
def test_full_buckets_lose_no_link(spark, monkeypatch, span, place):
    """Chains of made-up texts, each with a few words changed: neighbours are near, ends are not."""
    monkeypatch.setattr(minhash, "SPAN", span)
    monkeypatch.setattr(minhash, "PLACE", place)
    r, docs = random.Random(3), []
    for _ in range(6):
        text = [str(r.randrange(10 ** 6)) for _ in range(60)]
        for _ in range(25):
            docs.append((len(docs), " ".join(text)))
            for _ in range(r.choice([1, 2, 3, 4])):
                text[r.randrange(60)] = str(r.randrange(10 ** 6))
    docs += [(1000 + i, docs[7][1]) for i in range(40)]
    r.shuffle(docs)
    got = minhash.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == groups(docs)


def test_sketches_fill_and_agree_as_often_as_sets_do():
    draw = np.random.default_rng(1)
    for size in (1, 3, 40, 2000):
        shared, a, b = (draw.integers(0, 2 ** 63, n, np.uint64) for n in (4 * size, size, size))
        left, right = minhash.sketches([np.concatenate((shared, a)), np.concatenate((shared, b))])
        assert (left != minhash.EMPTY).all() and abs((left == right).mean() - 2 / 3) < 0.2


def test_long_texts_in_slices(monkeypatch):
    text = " ".join(str(i * i) for i in range(5000)).encode() + b" \n"
    whole = minhash.shingles(text, 2)
    monkeypatch.setattr(minhash, "SLICE", 17)
    assert (minhash.shingles(text, 2) == whole).all() and len(whole) == 4999


def test_no_rows(no_documents):
    assert minhash.near_duplicates(no_documents).count() == 0


def test_near_copies_below_the_limit_are_seldom_compared_in_full(spark, monkeypatch):
    """Made-up copies of one text, each with its own changes: like the original, not quite like each other."""
    compared, confirm = [], minhash.confirmed

    def counted(pairs, *rest):
        links = confirm(pairs, *rest)
        compared.append((pairs.count(), links.count()))
        return links

    monkeypatch.setattr(minhash, "confirmed", counted)
    r, docs = random.Random(5), []
    first = [str(r.randrange(10 ** 6)) for _ in range(150)]
    for i in range(120):
        text = list(first)
        for place in r.sample(range(150), r.choice([11, 12, 13])):
            text[place] = str(r.randrange(10 ** 6))
        docs.append((i, " ".join(text)))
    got = minhash.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == groups(docs)
    pairs, links = compared[1]
    assert pairs <= links + 20
