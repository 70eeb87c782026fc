import os
from itertools import product

import numpy as np
import pytest

from starmart.llm import language_id as li

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_forward_pass_sums_all_segmentations():
    pieces = li.Pieces(["ab", "abc", "bc", "ca"], "abc")
    chances = np.where(pieces.is_piece, np.random.default_rng(0).random(len(pieces.is_piece)), 0)[:, None]

    def chance(piece):
        node = 1
        for c in piece:
            node = pieces.children[node][pieces.codes.get(c, 1)]
        return chances[node, 0]

    for word in ("a", "abc", "abcab", "xabca"):
        total = 0
        for cuts in product([0, 1], repeat=len(word) - 1):
            parts = [""]
            for c, cut in zip(word, (0, *cuts)):
                parts = [*parts, c] if cut else [*parts[:-1], parts[-1] + c]
            total += np.prod([chance(p) for p in parts])
        codes, starts, lengths = pieces.words(word)
        assert li.word_probabilities(pieces, chances, codes, starts, lengths)[0, 0] == pytest.approx(total)


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = li.train(docs.where(~li.held_out()), li.vocabulary_pieces(FILE))
    kept = docs.where(li.held_out() & docs.lang.isNotNull())
    right = li.identify(kept, model).where("lang_pred = row.lang").count()
    assert right >= 0.97 * kept.count()


def test_languages_with_long_texts_only_are_learned(spark):
    """Made-up languages of which one has nothing but texts longer than a passage."""
    docs = [(i, " ".join(["wort"] * (9000 if i % 2 else 30)), "long" if i % 2 else "short") for i in range(20)]
    docs = [(i, t.replace("wort", "zebra") if lang == "short" else t, lang) for i, t, lang in docs]
    model = li.train(spark.createDataFrame(docs, "doc_id long, text string, lang string"), li.vocabulary_pieces(FILE))
    assert [x for x, _ in model.score(["wort wort", "zebra"])] == ["long", "short"]


def test_odd_texts_and_long_ones(documents, no_documents, monkeypatch):
    model = li.train(documents, li.vocabulary_pieces(FILE))
    got = li.identify(documents, model).collect()
    assert len(got) == documents.count()
    for r in got:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.row.text or "")) and 0 <= r.score <= 1
    whole = model.score([r.row.text or "" for r in got])
    monkeypatch.setattr(li, "SLICE", 100)
    assert [x for x, _ in model.score([r.row.text or "" for r in got])] == [x for x, _ in whole]
    assert {r.lang_pred for r in li.identify(documents, li.train(no_documents, [])).collect()} == {"und"}
    assert li.identify(no_documents, model).count() == 0
