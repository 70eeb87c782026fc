"""Pack tokenized documents into fixed-length training sequences.

All documents are laid end to end and cut every ``length`` tokens.  The first
pass tokenizes and counts the tokens before each document in its partition; the
second adds up the partitions' totals, which places every document.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.workspace import for_python, stored

#: Letters with ASCII punctuation behind them, without the apostrophe.
PLAIN_WORD = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")
#: Letters whose lower case depends on their place or takes two characters.
SPECIAL = re.compile("[Σİ]|[^\x00-˿Ͱ-׿]")
#: White space that parts words.
GAPS = np.isin(np.arange(256), [0x09, 0x0A, 0x0D, 0x20])
#: No token holds bytes of both kinds, ASCII letters and digits (1) and most ASCII
#: punctuation (2); the others can belong to a contraction, a special token or a longer character.
KINDS = np.array([1 if chr(b).isalnum() else 2 if b > 32 and chr(b) not in "'|" else 0 for b in range(127)] + [0] * 129)
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Words, and word parts as the vocabulary sees them, that each worker remembers.
WORDS, PARTS = 2_000_000, 200_000
#: Texts tokenized together.
TEXTS = 1000
#: A random code for each byte, and an odd number whose powers stand for places in a word.
CODES, BASE = np.random.default_rng(3).integers(0, 2 ** 64, 256, np.uint64), np.uint64(0x9E3779B97F4A7C15)


class WordTokenizer:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers.

    For a vocabulary that drops white space, no token spans two words, so each
    distinct word is tokenized once and its ids are copied to all its places.
    Known words are kept as 64-bit hashes in sorted arrays, which take a tenth of
    the memory of a dictionary.  Words of letters
    and punctuation go straight to the vocabulary's merges; all others through
    the full tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self._forget()
        self.parts: dict[str, bytes] = {}
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        self.letters = {b: 256 + i for i, b in enumerate(rest)}

    def _part(self, part: str) -> bytes:
        known = self.parts.get(part)
        if known is None:
            spelled = part.encode().decode("latin-1").translate(self.letters)
            known = np.array([t.id for t in self.model.tokenize(spelled)], "<u4").tobytes()
            if len(self.parts) >= PARTS:
                self.parts.clear()
            self.parts[part] = known
        return known

    def _word(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if plain and plain[1].isalpha() and not SPECIAL.search(word) and unicodedata.is_normalized("NFC", word):
            return self._part(plain[1].lower()) + (self._part(plain[2]) if plain[2] else b"")
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _forget(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.begins = self.sizes = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember the ids of new words, given in the order of their hashes."""
        found = [self._word(word) for word in words]
        sizes = np.fromiter(map(len, found), np.int32, len(found)) // 4
        place, begins = np.searchsorted(self.known, hashes), len(self.ids) + np.cumsum(sizes) - sizes
        self.known = np.insert(self.known, place, hashes)
        self.begins, self.sizes = np.insert(self.begins, place, begins), np.insert(self.sizes, place, sizes)
        self.ids = np.concatenate((self.ids, np.frombuffer(b"".join(found), "<u4")))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start and end."""
        texts = texts.fill_null("")
        edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]]
        edges = edges - edges[0]
        # One place more than bytes: texts end there, and words end where they do.
        solid, parted = np.append(~GAPS[data], False), np.ones(len(data) + 1, bool)
        parted[1:] = ~solid[:-1]
        parted[1:-1] |= KINDS[data[:-1]] + KINDS[data[1:]] == 3
        parted[edges] = True
        starts = np.flatnonzero(solid & parted)
        if not len(starts):
            return np.zeros(0, "<u4"), np.zeros(len(edges), np.int64)
        letters = np.flatnonzero(solid)
        first = np.searchsorted(letters, starts)
        lengths = np.diff(first, append=len(letters))
        nth = np.arange(len(letters)) - np.repeat(first, lengths)
        powers = np.multiply.accumulate(np.full(lengths.max(), BASE))
        hashes = np.add.reduceat(CODES[data[letters]] * powers[nth], first)

        distinct, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if len(self.known) + new.sum() > WORDS:
            self._forget()
            new[:] = True
        content = data.tobytes()
        self._learn(distinct[new], [content[a:a + n].decode() for a, n in zip(starts[one[new]].tolist(), lengths[one[new]].tolist())])
        place = np.searchsorted(self.known, distinct)
        counts = self.sizes[place][which].astype(np.int64)
        ends = np.concatenate(([0], np.cumsum(counts)))
        ids = self.ids[np.repeat(self.begins[place][which] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, edges)]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One for each worker, which keeps its words from task to task."""
    return WordTokenizer(path)


def tokenized(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Token ids of each document, and the tokens before it in its partition."""
    end = np.array([end_id], "<u4").tobytes()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, before = word_tokenizer(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                rows = batch.slice(at, TEXTS)
                found, edges = tokenizer.encode(rows.column(1))
                ids = [found[a:b].tobytes() + end for a, b in pairwise(edges.tolist())]
                counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(ids, pa.binary()), pa.array(counts), pa.array(starts),
                     pa.array(np.full(len(ids), part, np.int32))], ["doc_id", "ids", "doc_tokens", "before", "part"])

    return for_python(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        each, "doc_id long, ids binary, doc_tokens long, before long, part int")


def pack(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut all documents, laid end to end, into sequences of ``length`` tokens.

    ``vocabulary`` is a tokenizer file that drops white space.  Each document's
    ids are followed by ``end_id``; only the last sequence can be short.  Returns
    a row for each piece of a document: doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id and offset (its place in the sequence).  Null and
    empty texts are a single ``end_id``; repeated rows are packed each time.
    """
    placed = stored(tokenized(docs, vocabulary, end_id), "tokens")
    totals = placed.groupBy("part").agg(F.max(F.col("before") + F.col("doc_tokens")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    # One row per partition of the input: small at any size of the corpus.
    laid = placed.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("before"))

    def piece(sequence):
        low = F.greatest(sequence * length, F.col("first"))
        high = F.least((sequence + 1) * length, F.col("first") + F.col("doc_tokens"))
        start = low - F.col("first")
        ids = F.substring("ids", (start * 4 + 1).cast("int"), ((high - low) * 4).cast("int"))
        return F.struct(start.alias("start"), (high - low).alias("length"), F.crc32(ids).alias("ids_crc32"),
                        F.col("doc_tokens"), sequence.alias("sequence_id"), (low - sequence * length).alias("offset"))

    sequences = F.sequence(F.expr(f"first div {length}"), F.expr(f"(first + doc_tokens - 1) div {length}"))
    return laid.select("doc_id", F.explode(F.transform(sequences, piece)).alias("piece")).select("doc_id", "piece.*")
