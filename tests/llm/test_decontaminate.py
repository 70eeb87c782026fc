import hashlib
import re

import pytest

from starmart.llm import decontaminate


def fold(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, size):
    words, hit, names = fold(text), set(), set()
    for name, item in items:
        item = fold(item)
        for i in range(max(1, len(item) - size + 1)):
            window = item[i:i + size]
            for at in range(len(words) - len(window) + 1) if window else ():
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    names.add(name)
    listed = sorted(str(n) for n in names if n is not None)
    return len(words), len(hit), len(listed), hashlib.sha256(",".join(listed).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("block", [200_000, 7])
def test_like_direct_search(spark, documents, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK", block)
    texts = [r.text for r in documents.orderBy("doc_id").collect() if r.text]
    part = lambda t, a, b: " ".join(t.split()[a:b])
    items = [(10, part(texts[3], 5, 30)), (9, part(texts[5], 0, 14).upper().replace(" ", " -- ")), (2, "One"), (3, "stop it s"),
             (4, None), (5, "?!"), (None, part(texts[6], 3, 15)), (6, part(texts[7], 0, 9) + " other"), (7, "Élan über ñandú ß 漢字"),
             (9, part(texts[5], 0, 14)), (11, "words that no document has in this order at all, ever")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_contamination(documents, table)
    rows = sorted(map(tuple, got.collect()), key=str)
    assert rows == sorted(((r.doc_id, *expected(r.text, items, 10)) for r in documents.collect()), key=str)
    assert sum(r[-1] for r in rows) > 6


def test_no_rows(spark, documents, no_documents):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_contamination(documents, items).where("contaminated").count() == 0
    assert decontaminate.find_contamination(no_documents, items).count() == 0
