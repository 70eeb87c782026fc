"""Language identification by unigram pieces, summed over all segmentations.

Every language has its own probabilities for the pieces of a public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, taken by a
forward pass; a text's is the product over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.suffix_dedup import Hashes
from starmart.llm.workspace import for_python

#: Longest stretch of letters scored as one word; longer ones are cut.
WORD = 32
#: Letters told apart; rarer ones count as one letter.
ALPHABET = 250
#: Rows learned from for each language, and the characters taken from each: longer
#: texts give a passage of that length.
SAMPLE_ROWS, SAMPLE_CHARS = 400, 20_000
ROUNDS = 4
#: Code points scored at once.
SLICE = 1 << 18


def vocabulary_pieces(path: str) -> list[str]:
    """The lower-cased letter-only pieces of a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).replace("▁", "").lower() for i in range(model.get_piece_size())}
    return sorted(filter(str.isalpha, pieces))


class Pieces:
    """A trie of pieces over a small alphabet; node 0 is dead, node 1 the root."""

    def __init__(self, pieces: list[str], letters: str):
        self.letters = letters
        self.codes = {c: i for i, c in enumerate(letters, 2)}
        nodes = [np.zeros(len(letters) + 2, np.int32) for _ in range(2)]
        is_piece = [False, False]
        for piece in [[i] for i in range(1, len(letters) + 2)] + [[self.codes.get(c, 1) for c in p] for p in pieces]:
            node = 1
            for code in piece:
                if not nodes[node][code]:
                    nodes[node][code] = len(nodes)
                    nodes.append(np.zeros(len(letters) + 2, np.int32))
                    is_piece.append(False)
                node = nodes[node][code]
            is_piece[node] = True
        self.children, self.is_piece = np.stack(nodes), np.array(is_piece)

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Letter codes of the text, and the start and length of its words."""
        codes = symbol_table(self.letters)[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        edges = np.flatnonzero(np.diff(codes > 0, prepend=False, append=False))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        cuts = (lengths + WORD - 1) // WORD
        nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        starts = np.repeat(starts, cuts) + nth * WORD
        return codes, starts, np.minimum(np.repeat(lengths, cuts) - nth * WORD, WORD)

    def distinct_words(self, text: str) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...], np.ndarray]:
        """The text's letter codes with starts and lengths of its distinct words, the
        longest first; starts and lengths of all words; and which distinct word each is."""
        codes, starts, lengths = self.words(text)
        _, first, which = np.unique(Hashes(codes.astype(np.uint8)).of(starts, lengths), return_index=True, return_inverse=True)
        order = np.argsort(-lengths[first], kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        first = first[order]
        return (codes, starts[first], lengths[first]), (starts, lengths), place[which]


@cache
def symbol_table(letters: str) -> np.ndarray:
    """Code of every code point: 0 no letter, 1 a rare letter, then ``letters``."""
    table = np.zeros(0x110000, np.int32)
    codes = {c: i for i, c in enumerate(letters, 2)}
    for point in range(0x110000):
        if (c := chr(point)).isalpha():
            table[point] = codes.get(c.lower(), 1)
    return table


def reaching(lengths: np.ndarray) -> np.ndarray:
    """How many words, sorted by falling length, have at least 0, 1, ... letters."""
    return np.searchsorted(-lengths, -np.arange(WORD + 2), side="right")


def steps(pieces: Pieces, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """Yield (start, piece length, words, nodes) for all pieces in the words,
    which must be sorted by falling length."""
    reach = reaching(lengths)
    for start in range(int(lengths[0]) if len(lengths) else 0):
        own = np.arange(reach[start + 1])
        node = np.ones(len(own), np.int32)
        for size in range(1, WORD - start + 1):
            own = own[:np.searchsorted(own, reach[start + size])]
            node = pieces.children[node[:len(own)], codes[starts[own] + start + size - 1]]
            own, node = own[node > 0], node[node > 0]
            if not len(own):
                break
            yield start, size, own, node


def word_probabilities(pieces: Pieces, chances: np.ndarray, codes, starts, lengths) -> np.ndarray:
    """Forward pass: each word's probability, for each column of ``chances``."""
    kinds, reach = chances.shape[1], reaching(lengths)
    total = np.empty((len(lengths), kinds))
    forward = {0: np.ones((len(lengths), kinds))}
    done = 0
    for start, size, own, node in steps(pieces, codes, starts, lengths):
        if start > done:
            forward.pop(done)
            done = start
        end = start + size
        if end not in forward:
            forward[end] = np.zeros((reach[end], kinds))
        forward[end][own] += forward[start][own] * chances[node]
        if size == 1:  # all pieces that end here have been added once their last letter starts one
            total[:len(own)] = forward[end]
    return total


def learn(pieces: Pieces, texts: list[str]) -> np.ndarray:
    """Piece probabilities that make the texts likely, by expectation maximisation."""
    parts, begin = [], 0
    for text in (t[at:at + SLICE] for t in texts for at in range(0, len(t), SLICE)):
        (codes, starts, lengths), _, which = pieces.distinct_words(text)
        parts.append((codes, starts + begin, lengths, np.bincount(which, minlength=len(starts))))
        begin += len(codes)
    codes, starts, lengths, times = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, times = starts[order], lengths[order], times[order]
    reach = reaching(lengths)
    chances = np.where(pieces.is_piece, 1.0, 0.0)
    chances /= chances.sum()
    for _ in range(ROUNDS):
        forward = [np.ones(n) if not i else np.zeros(n) for i, n in enumerate(reach)]
        for start, size, own, node in steps(pieces, codes, starts, lengths):
            forward[start + size][own] += forward[start][own] * chances[node]
        whole = np.ones(len(lengths))
        for here in forward:  # longer words are overwritten until their end
            whole[:len(here)] = here
        backward = [(lengths[:n] == i) / whole[:n] for i, n in enumerate(reach)]
        counts = np.full(len(chances), 0.01)
        for start, size, own, node in reversed(list(steps(pieces, codes, starts, lengths))):
            after = chances[node] * backward[start + size][own]
            counts += np.bincount(node, forward[start][own] * after * times[own], len(chances))
            backward[start][own] += after
        chances = np.where(pieces.is_piece, counts, 0.0)
        chances /= chances.sum()
    return np.where(pieces.is_piece, np.maximum(chances, 1e-8), 0.0)


class LanguageModel:
    """Scores texts in all learned languages."""

    def __init__(self, pieces: Pieces, languages: list[str], chances: np.ndarray):
        self.pieces, self.languages, self.chances = pieces, languages, chances

    def score(self, texts: list[str]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its posterior probability."""
        if not self.languages:
            return [("und", 0.0)] * len(texts)
        logs, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for owners, joined in self._slices(texts):
            distinct, (starts, lengths), which = self.pieces.distinct_words(joined)
            log = np.log(word_probabilities(self.pieces, self.chances, *distinct))[which]
            owner = owners[1][np.searchsorted(owners[0], starts, side="right") - 1]
            letters += np.bincount(owner, lengths, len(texts)).astype(np.int64)
            for k in range(len(self.languages)):
                logs[:, k] += np.bincount(owner, log[:, k], len(texts))
        best = logs.argmax(axis=1)
        share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        return [(self.languages[b], float(s)) if n else ("und", 0.0) for b, s, n in zip(best, share, letters)]

    @staticmethod
    def _slices(texts: list[str]) -> Iterator[tuple[tuple[np.ndarray, np.ndarray], str]]:
        """Texts joined to stretches of about ``SLICE`` characters, with each part's owner."""
        parts, begun, size = [], [], 0
        for i, text in enumerate(texts):
            at = 0
            while at < len(text) or not at:
                end = min(len(text), at + SLICE)
                while end < len(text) and end > at + SLICE // 2 and text[end - 1].isalpha():
                    end -= 1
                parts.append(text[at:end])
                begun.append((size, i))
                size += end - at + 1
                at = max(end, 1)
                if size >= SLICE:
                    yield tuple(np.array(begun).T), "\n".join(parts)
                    parts, begun, size = [], [], 0
        if parts:
            yield tuple(np.array(begun).T), "\n".join(parts)


def train(labelled: DataFrame, pieces: list[str]) -> LanguageModel:
    """Learn piece probabilities for each value of ``lang``.

    Uses a passage of up to ``SAMPLE_ROWS`` rows a language (doc_id, text, lang),
    picked by a hash of doc_id: first in many groups, then among those picked, so
    no task sees all rows of a language.
    """
    fit = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    pick = F.xxhash64("doc_id")
    picked = fit.select("doc_id", "lang", F.pmod(pick, F.lit(256)).alias("part"))
    for group in (["lang", "part"], ["lang"]):
        turn = F.row_number().over(Window.partitionBy(*group).orderBy(pick, "doc_id"))
        picked = picked.withColumn("turn", turn).where(F.col("turn") <= SAMPLE_ROWS).drop("turn")
    begin = F.pmod(pick, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    passage = F.substring("text", begin.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")
    texts = fit.select("doc_id", "lang", passage).join(F.broadcast(picked.drop("part")), ["doc_id", "lang"], "left_semi")
    letters = (texts.select(F.explode(F.split(F.lower("text"), "")).alias("letter"))
               .groupBy("letter").count().orderBy(F.desc("count"), "letter").limit(4 * ALPHABET).collect())
    alphabet = "".join(sorted([r.letter for r in letters if len(r.letter) == 1 and r.letter.isalpha()][:ALPHABET]))

    def fitted(group: pa.Table) -> pa.Table:
        model = Pieces(pieces, alphabet)
        return pa.table({"lang": group["lang"][:1], "chances": [learn(model, group["text"].to_pylist())]})

    rows = for_python(texts.select("lang", "text")).groupBy("lang").applyInArrow(
        fitted, "lang string, chances array<double>").orderBy("lang").collect()
    chances = np.array([r.chances for r in rows]).T if rows else np.zeros((0, 0))
    return LanguageModel(Pieces(pieces, alphabet), [r.lang for r in rows], np.ascontiguousarray(chances))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``lang_pred`` and ``score``.

    Texts that are null or have no letter, and all texts if no language was
    learned, get ``und`` and 0.  Equal likelihoods go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    given = docs.select(F.struct("*").alias("row"))
    text = docs.columns.index("text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                found = shared.value.score([t or "" for t in rows.column(0).flatten()[text].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                    ["row", "lang_pred", "score"])

    schema = T.StructType([given.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return for_python(given).mapInArrow(each, schema)


def held_out(folds: int = 5):
    """Whether a document is kept back from learning, by the CRC-32 of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == 0
