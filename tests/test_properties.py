"""Properties of the normalisers over generated text: idempotence, agreement
with plain-Python statements of the rules, and canonical UUID round trips."""

import re
import uuid as _uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart import functions as sf

texts = st.lists(st.text(alphabet="0123456789 ()+-x.?aB\t", max_size=14), min_size=1, max_size=40)


def run(spark, values, *fns):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return df.select(*[fn(F.col("v")).alias(f"c{i}") for i, fn in enumerate(fns)]).collect()


@settings(max_examples=15, deadline=None)
@given(texts)
def test_identifier_rule_and_idempotence(spark, values):
    rows = run(spark, values, sf.normalize_identifier)
    for v, (got,) in zip(values, rows):
        kept = re.sub(r"[^A-Za-z0-9 \t\n\x0b\f\r]", "", v).strip(" \t\n\x0b\f\r")
        want = (kept.lstrip("0") or "0") if re.fullmatch(r"[0-9]+", kept) else None
        assert got == want
    again = run(spark, [r[0] for r in rows if r[0] is not None] or ["1"], sf.normalize_identifier)
    assert all(a[0] == b for a, b in zip(again, [r[0] for r in rows if r[0] is not None]))


@settings(max_examples=15, deadline=None)
@given(texts)
def test_phone_rule_and_idempotence(spark, values):
    rows = run(spark, values, sf.normalize_phone)
    for v, (got,) in zip(values, rows):
        assert got == re.sub(r"[^0-9]", "", v.replace("(0)", ""))
    again = run(spark, [r[0] for r in rows], sf.normalize_phone)
    assert [a[0] for a in again] == [r[0] for r in rows]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.uuids(), min_size=1, max_size=20), st.data())
def test_uuid_forms_round_trip(spark, ids, data):
    forms = []
    for u in ids:
        h = u.hex
        style = data.draw(st.sampled_from(["plain", "upper", "braced", "bare", "groups4"]))
        if style == "plain":
            forms.append(str(u))
        elif style == "upper":
            forms.append(str(u).upper())
        elif style == "braced":
            forms.append("{" + str(u) + "}")
        elif style == "bare":
            forms.append(h.upper())
        else:
            forms.append("-".join(h[i:i + 4] for i in range(0, 32, 4)))
    rows = run(spark, forms, sf.canonical_uuid)
    assert [r[0] for r in rows] == [str(_uuid.UUID(u.hex)) for u in ids]
