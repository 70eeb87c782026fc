import hashlib
import re
import zlib
from collections import Counter
from math import floor, log

import pytest

from starmart.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, longest, buckets):
    def hashed(text):
        return [zlib.crc32(g.encode()) % buckets for g in grams(text, longest)[1]]

    s, t = Counter(b for _, x in docs for b in hashed(x)), Counter(b for x in target for b in hashed(x))
    S, T = sum(s.values()), sum(t.values())
    gain = [floor(1000 * log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        found = hashed(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score, len(grams(text, 1)[0]) >= 20))
    fit = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(fit[:percent * len(fit) // 100])}
    return sorted(((*r[:4], ranks.get(id(r))) for r in rows), key=str)


@pytest.mark.parametrize("longest, buckets, percent, part", [(1, 10_000, 10, 1 << 20), (3, 50, 60, 100), (2, 1000, 100, 1)])
def test_like_a_plain_count(spark, documents, monkeypatch, longest, buckets, percent, part):
    docs = [(r.doc_id, r.text) for r in documents.collect()]
    target = [docs[3][1], None, "One two, three", "", docs[5][1]]
    table = spark.createDataFrame([(t, "made up") for t in target], "text string, n_words string")
    monkeypatch.setattr(resampling, "SLICE", part)
    patterns = [resampling.spans(n + 1) for n in range(longest)]
    for _, text in docs:
        _, found = resampling.scanned((text or "").encode().translate(resampling.FOLDED), patterns, buckets)
        assert sorted(found.tolist()) == sorted(zlib.crc32(g.encode()) % buckets for g in grams(text, longest)[1])
    got = resampling.resample(documents, table, percent=percent, longest=longest, buckets=buckets)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(docs, target, percent, longest, buckets)


def test_draws_texts_like_the_target(spark):
    """Texts and target are made up: only the second half of the texts speaks of the target's matter."""
    docs = spark.createDataFrame([(i, ("wheat barley oats rye " if i >= 500 else "iron copper zinc lead ") * 6) for i in range(1000)],
                                 "doc_id long, text string")
    target = spark.createDataFrame([("barley and oats, wheat or rye",)] * 20, "text string")
    drawn = resampling.resample(docs, target).where("rank is not null").collect()
    assert sorted(r.rank for r in drawn) == list(range(1, 101)) and sum(r.doc_id >= 500 for r in drawn) > 80


def test_no_rows(no_documents, documents):
    assert resampling.resample(no_documents, documents).count() == 0
    assert resampling.resample(documents, no_documents).count() == documents.count()
