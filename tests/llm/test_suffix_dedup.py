import pytest

from starmart.llm import suffix_dedup
from starmart.llm.workspace import stored


def expected(rows: list[tuple[int | None, str | None]], width: int) -> dict:
    """All windows in order; texts with equal doc_id go by the operator's own order."""
    seen, out = set(), {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - width + 1):
            if data[i:i + width] in seen:
                gone[i:i + width] = [True] * width
            seen.add(data[i:i + width])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc, text] = bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans
    return out


def check(docs, width):
    rows = sorted({(r.doc_id, r.text) for r in docs.collect()}, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    wanted = expected(rows, width)
    got = suffix_dedup.remove_repeats(docs.withColumn("given", docs.text), width).select("row.*", "kept", "n_bytes", "n_removed", "n_spans")
    got = got.toDF(*[f"c{i}" for i in range(len(got.columns))]).collect()
    assert len(got) == docs.count()
    for r in got:
        assert (bytes(r[-4]), *r[-3:]) == wanted[r[0], r[-5]]


@pytest.mark.parametrize("width", [20, 100])
def test_like_all_windows(documents, width):
    check(documents, width)


def test_long_texts_in_parts_and_several_buckets(documents, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 9000)
    check(documents, 50)


def test_slices_of_one_text():
    import numpy as np

    data = np.frombuffer(("some text that repeats itself " * 30_000).encode(), np.uint8)
    parts = list(suffix_dedup.segments(data, 100))
    assert len(parts) == 2 and sum(int(c.sum()) for _, c, *_ in parts) == len(data) - 99


def test_texts_are_shuffled_once_and_not_stored_between(documents, monkeypatch, capsys):
    tables = []

    def noted(df, label):
        tables.append(df)
        return stored(df, label)

    monkeypatch.setattr(suffix_dedup, "stored", noted)
    found = suffix_dedup.remove_repeats(documents)
    found.collect()
    found.explain()
    assert "ReusedExchange" in capsys.readouterr().out
    assert tables and not any(kind == "binary" for table in tables for _, kind in table.dtypes)


def test_no_rows(no_documents):
    assert suffix_dedup.remove_repeats(no_documents).count() == 0
