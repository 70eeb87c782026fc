import hashlib
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm import fill_middle
from starmart.llm.fill_middle import TokenList

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, percent=50):
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    start, middle, end = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(start), len(middle), f"<S>{end}<P>{start}<M>{middle}"
    return len(tokens), "psm", len(start), len(middle), f"<P>{start}<S>{end}<M>{middle}"


@pytest.mark.parametrize("text", ["", " ", "a", " a", "a ", "é\t\n漢字 😀  x ", "\x0b\x0c b", "one two " * 3000])
def test_every_rank_of_the_token_list(text):
    tokens, found = TOKEN.findall(text), TokenList(text.encode())
    assert found.size == len(tokens)
    for rank in range(0, len(tokens) + 1, max(1, len(tokens) // 500)):
        before = "".join(tokens[:rank])
        if tokens:
            assert found.before(rank) == (len(before), len(before.encode()))


@pytest.mark.parametrize("percent", [50, 100])
def test_like_plain_cutting_and_back(spark, documents, percent):
    extra = [(500 + i, t) for i, t in enumerate(["a <P> b", "<M>", "<", "<S", "P> <S x <M", "  ", "a\r\nb"] * 4)]
    docs = documents.select("doc_id", "text", F.lit("x").alias("form"), F.lit("y").alias("output"))
    docs = docs.unionByName(spark.createDataFrame(extra, "doc_id long, text string"), allowMissingColumns=True)
    got = fill_middle.fill_in_middle(docs, percent=percent).withColumn("restored", fill_middle.restored()).collect()
    told = sorted(((r.doc_id, *expected(r.doc_id, r.text or "", percent), r.text or "") for r in docs.collect()), key=str)
    assert sorted((tuple(r) for r in got), key=str) == told
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_rows(no_documents):
    assert fill_middle.fill_in_middle(no_documents).withColumn("text", fill_middle.restored()).count() == 0
