"""Main text of web pages from the density of text along tag paths.

All text blocks of a page with the same path from the root are judged together:
articles have paths whose blocks are long and well punctuated, whereas menus and
notices have many short ones.  Parts named like menus or notices are left out
first, unless the page's article lies in them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.workspace import for_python

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that set text apart; all others run on within a block.
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary
table tbody td tfoot th thead title tr ul""".split())
HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Parts that hold no article text, by tag.
ASIDE = frozenset("""aside audio button canvas datalist dialog fieldset footer head header iframe menu nav noscript
object script select style svg template textarea title video""".split())
#: Parts that seldom hold any, by a word of class, id or role; forms count as named ``form``.
ASIDE_NAMES = frozenset("""ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment commentlist
comments consent cookie cookies copyright discussion disqus feedback footer gdpr header login masthead menu modal
navbar nav navigation newsletter notice overlay pager pagination popup promo promoted promotion recommended related
replies reply respond responses search share sharing sidebar signup skip social sponsor sponsored subscribe teaser
toolbar widget complementary contentinfo""".split())
#: Those of them whose text can be longer than the article beside it.
OTHER_TEXT = frozenset("""ad ads adsense advert advertisement advertising comment commentlist comments consent cookie
cookies copyright discussion disqus feedback gdpr newsletter promo promoted promotion recommended related replies reply
respond responses sponsor sponsored teaser""".split())
#: Tags closed by the start of another one, as their end tags may be left out.
ENDS = {"p": BLOCK, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
        "tr": frozenset(["tr", "tbody"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
        "option": frozenset(["option"]), "head": frozenset(["body"])}
PUNCTUATION = re.compile(r"[,.;:!?…、。，；：！？،؛؟।]")
#: A tag that the page ends in.
UNFINISHED = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
#: Share of the strongest path's weight that a path needs.
THRESHOLD = 0.1


class Part(NamedTuple):
    """An element that may be left out for its ``names``, or a main or article element."""

    tag: str
    names: frozenset[str]
    #: Number of the part around it; part 0 is the page.
    around: int


class Piece(NamedTuple):
    """Text of one block that lies in the same parts."""

    block: int
    path: int
    text: str
    inside: int


class Path(NamedTuple):
    """A tag path: its last block tag and the number of the path before that.
    Path 0 is empty, and paths have larger numbers than those they continue."""

    tag: str
    parent: int
    depth: int


class Open(NamedTuple):
    """An open element: whether its text is left out, its tag path and its part."""

    tag: str
    hidden: bool
    path: int
    inside: int


class BlockReader(HTMLParser):
    """Collects the text outside the ``ASIDE`` elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks = 0
        self.pieces: list[Piece] = []
        self.parts = [Part("", frozenset(), 0)]
        self.paths = [Path("", 0, 0)]
        self.numbers: dict[tuple[int, str], int] = {}
        self.open = [Open("", False, 0, 0)]
        self.text: list[tuple[int, str]] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...`` ends at the next ``>``, however it goes on."""
        return self.parse_bogus_comment(i)

    def flush(self) -> None:
        if self.text:
            path = self.open[-1].path
            for inside, told in groupby(self.text, lambda x: x[0]):
                self.pieces.append(Piece(self.blocks, path, "".join(t for _, t in told), inside))
            self.blocks += 1
        self.text = []

    def _close(self, at: int) -> None:
        if any(element.tag in BLOCK for element in self.open[at:]):
            self.flush()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append((self.open[-1].inside, " "))
        if tag in BLOCK:
            self.flush()
            for at in range(len(self.open) - 1, 0, -1):
                if tag in ENDS.get(self.open[at].tag, ()):
                    self._close(at)
                    break
                if self.open[at].tag in BLOCK:
                    break
        if tag not in VOID:
            told = {k: (v or "").lower() for k, v in attrs}
            names = ASIDE_NAMES.intersection(re.findall("[a-z]+", " ".join(told.get(k, "") for k in ("class", "id", "role"))))
            centre = "main" if told.get("role") == "main" else tag
            outer = self.open[-1]
            hidden, inside, path = "hidden" in told or tag in ASIDE, outer.inside, outer.path
            if centre in ("html", "body", "article", "main"):
                hidden, names = False, frozenset()
            elif tag == "form":
                names |= {"form"}
            if names or centre in ("article", "main"):
                self.parts.append(Part(centre, names, inside))
                inside = len(self.parts) - 1
            if tag in BLOCK:
                path = self.numbers.setdefault((outer.path, tag), len(self.paths))
                if path == len(self.paths):
                    self.paths.append(Path(tag, outer.path, self.paths[outer.path].depth + 1))
            self.open.append(Open(tag, hidden or outer.hidden, path, inside))

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                return self._close(at)
            if tag not in BLOCK and self.open[at].tag in BLOCK:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.text.append((self.open[-1].inside, data))


def outside_named_parts(reader: BlockReader) -> list[tuple[int, str]]:
    """The blocks that no name sets aside.

    Names don't count for what lies around the page's main or article element.
    In that element, or in a page without one, a name doesn't count either if
    parts so named hold most of the punctuation, as layouts name their columns and
    text boxes like that.  Comments, notices and the like are weighed only if next
    to nothing else is punctuated.
    """
    parts, pieces = reader.parts, reader.pieces

    def inherited(skipped: frozenset[int] | set[int] = frozenset()) -> list[frozenset[str]]:
        """The names of each part and of all around it, but for skipped parts."""
        found = [frozenset()]
        for i, part in enumerate(parts[1:], 1):
            outer = found[part.around]
            found.append(outer if i in skipped or part.names <= outer else outer | part.names)
        return found

    points = [len(PUNCTUATION.findall(p.text)) for p in pieces]
    names = inherited()
    own = [p if OTHER_TEXT.isdisjoint(names[piece.inside]) else 0 for p, piece in zip(points, pieces)]
    if sum(own) < THRESHOLD * sum(points):
        own = points
    every, held = [0] * len(parts), [0] * len(parts)
    for piece, p, q in zip(pieces, points, own):
        every[piece.inside] += p
        held[piece.inside] += q
    named = [0] * len(parts)
    for i in range(len(parts) - 1, 0, -1):
        every[parts[i].around] += every[i]
        held[parts[i].around] += held[i]
    for i, part in enumerate(parts[1:], 1):
        named[i] = named[part.around] + bool(parts[part.around].names)
    held = [p if part.tag == "main" else q for part, p, q in zip(parts, every, held)]
    centres = [i for i, part in enumerate(parts) if part.tag in ("main", "article") and held[i]]
    centre = min(centres, default=0, key=lambda i: (parts[i].tag != "main", named[i], -held[i]))
    around, outer = set(), centre
    while outer:
        outer = parts[outer].around
        around.add(outer)
    within = [not centre]
    for i, part in enumerate(parts[1:], 1):
        within.append(i == centre or within[part.around])
    of_part = inherited(around)
    names = [of_part[p.inside] for p in pieces]
    central = [within[p.inside] for p in pieces]
    weights = [q * c for q, c in zip(own, central)]
    if not any(weights):
        weights = [p * c for p, c in zip(points, central)]
    share = defaultdict(int)
    for n, w in zip(names, weights):
        for name in n:
            share[name] += w
    usual = {name for name, w in share.items() if 2 * w > sum(weights)}
    shown = [piece for piece, n, c in zip(pieces, names, central) if not (n - usual if c else n)]
    blocks = []
    for _, told in groupby(shown, lambda p: p.block):
        told = list(told)
        if text := " ".join("".join(p.text for p in told).split()):
            blocks.append((told[0].path, text))
    return blocks


def path_weights(blocks: list[tuple[int, str]]) -> dict[int, float]:
    """Weight of each path: its text length and its punctuation, each per block,
    smoothed over neighbouring blocks and multiplied."""
    sums = defaultdict(lambda: [0, 0, 0])
    for path, text in blocks:
        own = sums[path]
        own[0] += 1
        own[1] += len(text)
        own[2] += len(PUNCTUATION.findall(text))
    length = [sums[p][1] / sums[p][0] for p, _ in blocks]
    points = [sums[p][2] / sums[p][0] for p, _ in blocks]

    def smooth(x: list[float]) -> list[float]:
        return [(a + 2 * b + c) / 4 for a, b, c in zip([x[0], *x], x, [*x[1:], x[-1]])] if x else x

    fused = defaultdict(float)
    for (path, _), a, b in zip(blocks, smooth(length), smooth(points)):
        fused[path] += a * (1 + b) / sums[path][0]
    return dict(fused)


def main_text(html: str | None) -> str:
    """The page's article as blocks parted by an empty line; empty if there is none.

    Paths with enough weight hold content.  So does all else in the element that
    holds most of it, such as headings and short paragraphs, and headings above it.
    """
    reader = BlockReader()
    reader.feed(UNFINISHED.sub("", html or ""))
    reader.close()
    reader.flush()
    blocks = outside_named_parts(reader)
    if not blocks:
        return ""
    weights = path_weights(blocks)
    least = THRESHOLD * max(weights.values())
    paths, held = reader.paths, defaultdict(int)
    for path, text in blocks:
        if weights[path] >= least:
            held[paths[path].parent] += len(text)
    home = max(held, key=held.get)
    inside, above, outer = [not home], {0, home}, home
    for i, path in enumerate(paths[1:], 1):
        inside.append(i == home or inside[path.parent])
    while outer:
        outer = paths[outer].parent
        above.add(outer)
    return "\n\n".join(
        text for path, text in blocks
        if weights[path] >= least or inside[path]
        or (paths[path].tag in HEADING and paths[path].depth > 3 and paths[path].parent in above))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, ``text`` and ``n_chars`` (code points) for each row of ``pages``.

    Null and empty html give an empty text; repeated rows are each extracted.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = [main_text(h.as_py()) for h in rows.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return for_python(pages.select("page_id", "url", "html")).mapInArrow(
        each, "page_id long, url string, text string, n_chars long")
