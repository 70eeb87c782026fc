import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starmart.llm.packing import WordTokenizer, pack

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_every_token_once(documents):
    tokenizer = Tokenizer.from_file(FILE)
    ids = lambda t: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
    pieces = pack(documents, FILE, 64).collect()
    places = defaultdict(list)
    for p in pieces:
        places[p.sequence_id].append((p.offset, p.length))
    for n, spans in places.items():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end == 64 or n == max(places)
    found = Counter((p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces)
    texts = defaultdict(list)
    for r in documents.collect():
        texts[r.doc_id].append(ids(r.text))
    for (doc, start, length, crc, total), _ in found.items():
        assert any(len(x) == total and zlib.crc32(x[start:start + length].tobytes()) == crc for x in texts[doc])
    assert sum(p.length for p in pieces) == sum(len(x) for xs in texts.values() for x in xs)


def test_words_like_the_whole_text():
    tokenizer, own = Tokenizer.from_file(FILE), WordTokenizer(FILE)
    texts = ["Hello, WORLD!! it's we'll  x²y 12 3a b", "Straße, ÉTÉ é Σίσυφος. ΟΔΟΣ İi ǅ", "漢字かな 한국어 ไทย हिन्दी", "…—«quoted» (a)[b]{c}|~ <|endoftext|>", "\x1c\x85  \n\t", "naïve-naïve, œuvre."]
    for text in texts:
        assert own.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_no_rows(no_documents):
    assert pack(no_documents, FILE).count() == 0


def test_ids_of_single_characters_and_mixed_words():
    """Every character up to U+2FFF in a word, and made-up mixtures of letters, digits, marks and special tokens."""
    whole, fast = Tokenizer.from_file(FILE), WordTokenizer(FILE)
    r = random.Random(4)
    texts = [f"a{chr(c)}b {chr(c)}" for c in range(1, 0x3000)]
    texts += ["".join(r.choices("aBc dé'st,.“!|<>19ΣΏ\t漢-", k=r.randint(1, 30))) for _ in range(5000)]
    texts += ["x<|endoftext|>y", "It's HE'LL '", "", "<|startoftext|>", " \n"]
    ids, edges = fast.encode(pa.array(texts))
    for text, a, b in zip(texts, edges, edges[1:]):
        assert ids[a:b].tolist() == whole.encode(text, add_special_tokens=False).ids, ascii(text)
