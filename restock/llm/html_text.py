"""Main text of web pages by two-pass block rules.

The page is cut into blocks (paragraphs, headings, list items, ...).  The
first pass decides blocks by where they stand and by stop-word density,
length and link density (in languages without stop words here by length and
link density alone); short or unclear blocks stay open.  In the second
pass each open block takes the label of the nearest decided block of its
section.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent short words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from has have he her his i if in is it its not of on or she that the their
they this to was we were which will with you
au aux avec ce ces dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou par pas pour
que qui sa se ses son sur un une vous
als am auch auf aus bei das dem den der des die durch ein eine einer er es für hat ich im ist mit nach nicht
noch oder sich sie sind so um und von vor war wie wird zu zum zur
al como con del el ella era esta fue ha las lo los más me mi muy no para pero por sin sobre son su sus te una y
""".split())

SKIPPED = frozenset("script style noscript template svg iframe object head select textarea button".split())
CHROME = frozenset("nav footer aside menu dialog".split())
CONTENT = frozenset(("article", "main"))
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp
small span strike strong sub sup time tt u var wbr br""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may stand in a head whose end tag is left out.
HEAD_PARTS = frozenset("base link meta title style script noscript template".split())
_CELLS = ("table", "td", "th", "caption", "button")
#: Elements whose end tag may be left out, and those that hide an outer one from tags inside.
OPTIONAL_END = {
    "p": _CELLS, "li": ("ul", "ol", "menu", *_CELLS), "dt": ("dl", *_CELLS), "dd": ("dl", *_CELLS),
    "option": ("select", "datalist"), "optgroup": ("select",),
    **dict.fromkeys("td th tr thead tbody tfoot caption colgroup".split(), ("table",))}
#: Start tag: the open elements that it ends.
ENDS = dict.fromkeys("""address article aside blockquote center details dialog div dl fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section summary table ul""".split(), ("p",)) | {
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"),
    "option": ("option",), "optgroup": ("optgroup", "option"),
    "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "caption", "colgroup"),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ("thead", "tbody", "tfoot", "tr", "caption", "colgroup"))}
#: Words in a class, id or role that mark an element as not part of the article.
CHROME_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|"
    r"subscribe|nav\w*|menu|breadcrumbs?|sidebar|side|footer|comments?|replies|respond|disqus|"
    r"share|sharing|social|related|recommended|widget)(?:$|[\s_-])", re.I)
#: Names that page builders also give to the parts of an article itself.
LAYOUT_NAME = re.compile(r"(?:^|[\s_-])(?:side|widget)(?:$|[\s_-])", re.I)
#: The same for elements outside an article; inside, they hold its title.
HEADER_NAME = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)

SECTIONS = ("chrome", "named", "content")
MAX_LINK_DENSITY = 0.33
MIN_STOP_DENSITY = 0.2
SHORT_WORDS = 12
#: Length from which a block is decided where the stop words do not fit the page; about SHORT_WORDS words.
LONG_TEXT = 70
#: Stop words count if this share of a page's long text stands in blocks that are dense enough in them.
MIN_COVERED = 1 / 3
_WIDE = re.compile("[\u1100-\u11ff\u2e80-\ud7ff\uf900-\ufaff\uff00-\uff60\U00020000-\U0003ffff]")


class _Blocks(HTMLParser):
    """Cuts a page into blocks.

    A block is [text parts, characters in links, in main or article, in
    article, in page chrome, section, innermost element named as chrome].
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str] | None] = []  # element, role; None: closed before what it holds
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # element: where it stands in ``open``
        self.count = dict.fromkeys(("skip", "chrome", "named", "content", "a"), 0)
        #: Elements that only their name marks as chrome, and forms, which some pages put around everything:
        #: [the one around it, holds main or article, part of an article by its name]; first: none.
        self.named: list[list] = [[0, False, False]]
        self.inside = 0
        self.section = 0
        self.blocks: list[list] = []
        self.fresh = True

    def _role(self, tag: str, attrs: list) -> str:
        if tag in SKIPPED:
            return "skip"
        if tag in CONTENT and not self.count["chrome"]:
            named = any(k in ("class", "id") and v and re.search(r"comment|repl(?:y|ies)", v, re.I) for k, v in attrs)
            if named:
                return "chrome"
            around = self.inside
            while around and not self.named[around][1]:
                self.named[around][1] = True
                around = self.named[around][0]
            return "content"
        if tag in CHROME or tag == "header" and not self.count["content"]:
            return "chrome"
        names = [name for k, v in attrs if k in ("class", "id", "role") and v for name in (
            CHROME_NAME.findall(v) + ([] if self.count["content"] else HEADER_NAME.findall(v)))]
        if tag == "form" or names and tag not in ("body", "html", "a"):
            layout = tag != "form" and self.count["content"] > 0 and all(map(LAYOUT_NAME.match, names))
            self.named.append([self.inside, False, layout])
            self.inside = len(self.named) - 1
            return "named"
        return "a" if tag == "a" else ""

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.fresh = True
        if self.open and self.open[-1][0] == "head" and tag not in HEAD_PARTS:
            self._close("head")
        for ended in ENDS.get(tag, ()):
            self._close(ended)
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        role = self._role(tag, attrs)
        self.places[tag].append(len(self.open))
        self.open.append((tag, role))
        if role:
            self.count[role] += 1
            self.section += role in SECTIONS

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "iframe"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.fresh = True
        self._close(tag)

    def _close(self, tag: str) -> None:
        """End the innermost open ``tag``, if there is one; the time does not depend on how much is open."""
        places = self.places.get(tag)
        if not places or any(self.places[o][-1] > places[-1] for o in OPTIONAL_END.get(tag, ()) if self.places.get(o)):
            return
        # an inline end tag closes its own element only; a block's closes all it holds
        if tag in INLINE:
            at = places.pop()
            self._leave(self.open[at][1])
            self.open[at] = None
        else:
            at = places[-1]
            while len(self.open) > at:
                if element := self.open.pop():
                    self.places[element[0]].pop()
                    self._leave(element[1])
        while self.open and self.open[-1] is None:
            self.open.pop()

    def _leave(self, role: str) -> None:
        if role:
            self.count[role] -= 1
            self.section += role in SECTIONS
        if role == "named":
            self.inside = self.named[self.inside][0]

    def handle_data(self, data: str) -> None:
        if self.count["skip"]:
            return
        if self.fresh:
            self.blocks.append([[], 0, self.count["content"] > 0, bool(self.places.get("article")),
                                self.count["chrome"] > 0, self.section, self.inside])
            self.fresh = False
        block = self.blocks[-1]
        block[0].append(data)
        if self.count["a"]:
            block[1] += len(data.strip())


def _length(text: str) -> int:
    """Characters; those of Chinese, Japanese and Korean say more and count twice."""
    return len(text) if text.isascii() else len(text) + len(_WIDE.findall(text))


def _stop_density(words: list[str]) -> float:
    return sum(w.lower().strip(".,;:!?") in STOP_WORDS for w in words) / len(words)


def _stop_words_fit(blocks: list[tuple[int, float]]) -> bool:
    """Whether a page with blocks of these lengths and stop-word densities is in a language of the stop words."""
    long = [(length, density) for length, density in blocks if length >= LONG_TEXT]
    covered = sum(length for length, density in long if density >= MIN_STOP_DENSITY)
    return covered >= MIN_COVERED * sum(length for length, _ in long)


def _decide(n_words: int, length: int, stop_density: float | None, link_density: float, content: bool) -> bool | None:
    """First pass: True is main text, False is not, None is open.

    ``stop_density`` is None where the stop words do not fit the page's
    language; then length and links decide.
    """
    if length < LONG_TEXT if stop_density is None else n_words <= SHORT_WORDS:
        return None
    if link_density > MAX_LINK_DENSITY and not content:
        return False
    return True if stop_density is None or stop_density >= MIN_STOP_DENSITY else None


def _name_depths(named: list[list], marked: bool, texts: list[tuple[int, int]]) -> list[float]:
    """How many elements named as chrome stand around a text, by the innermost of them.

    When the page marks an article, those that hold none are chrome for
    certain (infinite depth).  Names of layout parts count only if those parts
    hold less than half of the article; ``texts`` are its blocks as (innermost
    named element, length).
    """

    def depths(layout_counts: bool) -> list[float]:
        found = [0.0]
        for around, holds, layout in named[1:]:
            own = 0 if layout and not layout_counts else 1 if holds or not marked else math.inf
            found.append(found[around] + own)
        return found

    strict, open_ = depths(True), depths(False)
    outside = sum(length for inner, length in texts if strict[inner] < math.inf)
    parts = sum(length for inner, length in texts if open_[inner] < strict[inner])
    return open_ if parts > outside else strict


def _finished(html: str) -> str:
    """The page without a last tag that never ends."""
    end = html.rfind(">") + 1
    tag = re.compile("<[a-zA-Z/!?]").search(html, end)
    return html[:tag.start()] if tag else html


def main_text(html: str | None) -> str:
    """The article's blocks joined by spaces; empty for null, empty and text-free pages.

    When the page marks an article, blocks outside it count only if there is
    no text inside.  Open blocks of a section without decided blocks are
    main text in an article and not elsewhere.  An element that only its name
    marks as chrome is believed only if there is main text outside it: the
    text is taken from where the fewest such elements stand around it.  A long
    block without stop words counts between two blocks of main text.  A page
    that has short blocks only gives those that are not links.
    """
    parser = _Blocks()
    parser.feed(_finished(html or ""))
    parser.close()
    found = [(" ".join(words), words, *b[1:]) for b in parser.blocks if (words := "".join(b[0]).split())]
    in_article = [(named, len(text)) for text, _, _, content, _, chrome, _, named in found if content and not chrome]
    depths = _name_depths(parser.named, bool(in_article), in_article)
    measured = [None if chrome or depths[named] == math.inf else (_length(text), _stop_density(words))
                for text, words, *_, chrome, _, named in found]
    fit = _stop_words_fit([m for m in measured if m])
    blocks, sure = [], []
    for (text, words, linked, content, article, _, section, named), m in zip(found, measured):
        label = _decide(len(words), m[0], m[1] if fit else None, linked / len(text), content) if m else False
        unsure = label is None and not content and len(words) > SHORT_WORDS and fit
        blocks.append((text, content, section, label, depths[named], unsure, linked))
        # short text tells where the article is, but a heading in the main element around it does not
        sure.append(label or article and label is None)
    if any(content and label is not False for _, content, _, label, *_ in blocks):
        sure = [s for s, b in zip(sure, blocks) if b[1]]
        blocks = [b for b in blocks if b[1]]
    depth = min((b[4] for s, b in zip(sure, blocks) if s), default=0)
    if not any(sure) and not any(b[1] for b in blocks):
        short = [b for b in blocks if b[3] is None and b[6] <= MAX_LINK_DENSITY * len(b[0])]
        return " ".join(b[0] for b in short if b[4] == min(b[4] for b in short))
    blocks = [(*b[:3], b[3] if b[4] <= depth else False, b[5]) for b in blocks]
    decided = [i for i, b in enumerate(blocks) if b[3] is not None]
    kept, after = [], 0
    for i, (text, content, section, label, unsure) in enumerate(blocks):
        while after < len(decided) and decided[after] < i:
            after += 1
        if label is None:
            near = [j for j in decided[max(0, after - 1):after + 1] if blocks[j][2] == section]
            if unsure:
                label = len(near) == 2 and all(blocks[j][3] for j in near)
            else:
                label = blocks[min(near, key=lambda j: abs(i - j))][3] if near else content
        if label:
            kept.append(text)
    return " ".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages``.

    Null ids and URLs are passed on, repeated rows are returned as often as
    they occur, other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())],
                                  ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
