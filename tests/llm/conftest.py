import random

import pytest

#: Rows are made up for the tests: nulls, empty and blank texts, copies, near copies and repeated rows.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, part string, shard string, score string, kept string"


def words(seed: int, n: int, syllables: str = "tha ing ou re on er ti st") -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices(syllables.split(), k=r.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="session")
def documents(spark):
    texts = [" ".join(words(i, 40 + 9 * i)) for i in range(12)]
    long = " ".join(words(99, 6000))
    near = texts[3].split()
    near[20] = "changed"
    texts += [texts[0], texts[0] + "!", " ".join(near), None, "", " \n\t ", "Élan über ñandú ß 漢字 😀 x²", "don't stop: it's 1,234.5%",
              long, long[5000:9000] + texts[5], "a" * 300, "ab" * 180, "One", "Σίσυφος İstanbul éte b"]
    rows = [(i * 3, t, "en" if i % 2 else None, "made up", len(t or ""), "x", "y", "z", None) for i, t in enumerate(texts)]
    rows += [rows[4], (None, texts[2], None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCS)
