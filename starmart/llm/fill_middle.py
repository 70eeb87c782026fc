"""Fill-in-the-middle texts, cut between tokens whose places a skip list finds.

A text is cut twice and its parts are put in another order behind markers, so
that a model learns to write what belongs between a beginning and an end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.workspace import for_python

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: A lane has about one link for so many links of the lane below.
STRIDE = 4


class TokenList:
    """An indexable skip list over the tokens of a UTF-8 text.

    A token is white space and all that follows it up to the next white space;
    white space at the end is a token of its own.  Each link of a lane carries
    how many tokens, code points and bytes it passes.  Lane 0 passes one token at
    a time; each lane above starts its links at a random choice of places.
    """

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        solid = ~SPACE[codes]
        starts = np.concatenate(([0], np.flatnonzero(solid[:-1] & ~solid[1:]) + 1))[:len(data)]
        self.size = len(starts)
        self.lanes: list[tuple[np.ndarray, np.ndarray]] = []
        if not self.size:
            return
        points = np.add.reduceat((codes & 0xC0) != 0x80, starts, dtype=np.int64)
        widths = np.stack([np.ones_like(points), points, np.diff(starts, append=len(data))])
        below, draw = np.arange(self.size + 1), np.random.default_rng(self.size)
        while True:
            self.lanes.append((below, widths))
            links = widths.shape[1]
            if links <= STRIDE:
                return
            chosen = np.concatenate(([0], np.flatnonzero(draw.random(links - 1) * STRIDE < 1) + 1))
            below, widths = np.append(chosen, links), np.add.reduceat(widths, chosen, axis=1)

    def before(self, rank: int) -> tuple[int, int]:
        """Code points and bytes before the token with this rank, counted from 0."""
        place, passed = 0, np.zeros(3, np.int64)
        for below, widths in reversed(self.lanes):
            while place < widths.shape[1] and passed[0] + widths[0, place] <= rank:
                passed += widths[:, place]
                place += 1
            place = below[place]
        return int(passed[1]), int(passed[2])


def drawn(seed: int, key: Column, nth: int) -> Column:
    """The nth of eight unsigned 32-bit numbers that seed and key decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * nth + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Rearrange ``percent`` of the texts of ``docs`` (doc_id, text) around a middle.

    Returns doc_id, ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars``
    and ``output``.  ``suffix_first`` percent of the rearranged texts have the form
    ``spm``: suffix, prefix, middle; the others are ``psm``: prefix, suffix, middle.
    All else stays as it is (``plain``, without lengths): empty texts, and those
    that contain a marker, as they couldn't be told apart again.  A null text is
    empty.  Rows of equal doc_id draw the same numbers, as do all without one.
    """
    text, key = F.coalesce("text", F.lit("")), F.col("doc_id")
    marked = F.lit(False)
    for marker in MARKERS:
        marked |= F.contains(text, F.lit(marker))
    plain = marked | (text == "") | (drawn(seed, key, 2) % 100 >= percent)
    form = F.when(plain, "plain").when(drawn(seed, key, 3) % 100 < suffix_first, "spm").otherwise("psm")
    given = docs.select(key.cast("long").alias("doc_id"), text.cast("binary").alias("data"), form.alias("form"),
                        drawn(seed, key, 0).alias("one"), drawn(seed, key, 1).alias("other"))
    p, s, m = (marker.encode() for marker in MARKERS)

    def rearranged(data: bytes, form: str, one: int, other: int) -> tuple[int, int | None, int | None, bytes]:
        tokens = TokenList(data)
        if form == "plain":
            return tokens.size, None, None, data
        low, high = sorted((one % (tokens.size + 1), other % (tokens.size + 1)))
        (chars, at), (end_chars, end) = tokens.before(low), tokens.before(high)
        if form == "psm":
            output = b"".join((p, data[:at], s, data[end:], m, data[at:end]))
        else:
            output = b"".join((s, data[end:], p, data[:at], m, data[at:end]))
        return tokens.size, chars, end_chars - chars, output

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                found = zip(*map(rearranged, *(rows.column(i).to_pylist() for i in range(1, 5))))
                n, prefix, middle, output = (pa.array(x, kind) for x, kind in zip(found, kinds))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), n, rows.column(2), prefix, middle, output],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return for_python(given).mapInArrow(
        each, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    ).withColumn("output", F.col("output").cast("string"))


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` made an output of."""
    def part(marker: str) -> Column:
        rest = F.split_part(F.col(output), F.lit(marker), F.lit(2))
        for end in MARKERS:
            rest = F.split_part(rest, F.lit(end), F.lit(1))
        return rest

    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))
