"""Main text of web pages by the distribution of text over their lines."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# A tag never reaches over the start of the next one, so broken pages take no longer than others.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|math|iframe|object|title|button)\b[^<>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^<>]*>",
    re.I | re.S,
)
_EMPTY = frozenset("area base br col embed frame hr img input keygen link meta param source track wbr".split())
_AROUND = frozenset("head nav header footer aside form dialog menu".split())
_MAIN = frozenset(("article", "main"))
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_CELLS = frozenset("table td th caption".split())
_TABLE = _CELLS | frozenset("thead tbody tfoot tr".split())
# Elements whose start ends an open paragraph.
_BLOCKS = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
# Elements whose start ends an open one of the given names, if no element of the second names lies between.
_NEXT = {
    "li": (("li",), _CELLS | {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), _CELLS | {"dl"})),
    **dict.fromkeys(("td", "th"), (("td", "th"), {"table", "tr"})),
    "tr": (("tr",), {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot"), {"table"})),
}
# Blocks of running text, even where all of it is a link.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | {"p"}
# Words in an element's class or id that mark it as no part of the article.
_ASIDE = re.compile(
    r"(?<![a-z])(?:ads?|adsbygoogle|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|menu|modal|nav|navbar"
    r"|navigation|newsletter|notice|popup|promo\w*|related|replies|reply|responses|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])"
)
# Labels that say how a page is laid out, such as has-sidebar or comments-open; they name no furniture.
_LAYOUT = re.compile(r"(?<![a-z])(?:has|have|no|with|without|hide|show)[-_]\S*")
_STATES = tuple(f"{mark}{state}" for mark in "-_" for state in ("open", "opened", "closed", "enabled", "disabled", "off"))
# Characters that a page's notices and comments may have together.
_NOTICE = 300
_ATTRIBUTE = re.compile(r"(?<![^\s\"'/])([^\s\"'=/]+)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+)")


def _labelled_aside(attributes: str, read: tuple[str, ...]) -> bool:
    """Whether one of the attributes to read marks an element as no part of the article."""
    labels = " ".join(value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes) if key.lower() in read)
    words = " ".join(word for word in labels.lower().split() if not word.endswith(_STATES))
    return bool(_ASIDE.search(_LAYOUT.sub("", words)))


_Line = tuple[str, int, bool]


class _Open(NamedTuple):
    """An open element and what holds for the text in it."""

    name: str
    aside: int = 0  # furniture elements around the text
    article: int | None = None  # furniture elements around the article that the text is in
    link: bool = False
    labels: tuple[str, ...] = ("class", "role", "id")  # attributes that can mark furniture


def _lines(page: str, labelled: bool = True) -> dict[int | None, list[_Line]]:
    """Text blocks, their characters of running text, and whether they are headings or paragraphs, by the furniture elements around their article.

    None has the blocks outside articles. Text in furniture is left out, unless that furniture
    also holds the article. Labels count as signs of furniture only if ``labelled``.
    """
    found: dict[int | None, list[_Line]] = defaultdict(list)
    held = [_Open("", labels=_Open("").labels if labelled else ())]
    within: Counter[str] = Counter()  # open elements by name
    parts: list[str] = []
    plain = 0
    prose = False

    def close() -> None:
        nonlocal plain
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found[held[-1].article].append((text, plain, prose))
        parts.clear()
        plain = 0

    def add(text: str) -> None:
        nonlocal plain
        if text and held[-1].aside == (held[-1].article or 0):
            parts.append(text)
            plain += 0 if held[-1].link and not prose else len(text.strip())

    def end(names: tuple[str, ...], beyond: Collection[str]) -> None:
        """End the nearest open element of these names, unless one of ``beyond`` lies between."""
        if not any(within[name] for name in names):
            return
        for i in range(len(held) - 1, 0, -1):
            if held[i].name in names:
                rest = len(held)
                if names[0] in _INLINE:  # Blocks opened inside an inline element go on after it.
                    rest = next((j for j in range(i + 1, rest) if held[j].name not in _INLINE), rest)
                within.subtract(x.name for x in held[i:rest])
                before, last = held[i - 1], held[rest - 1]
                fewer = last.aside - before.aside
                held[i:] = [
                    x._replace(
                        aside=x.aside - fewer,
                        article=x.article if x.article == last.article else x.article - fewer,
                        link=before.link,
                    )
                    for x in held[rest:]
                ]
                return
            if held[i].name in beyond:
                return

    at = 0
    for tag in _MARKUP.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            close()
            prose = not tag["end"] and name in _PROSE
        elif name == "br":
            add(" ")
        if tag["end"]:
            end((name,), {"table"} if name in _TABLE else _CELLS)
            continue
        if name in _BLOCKS:
            end(("p",), _BLOCKS | _CELLS)
        if name in _NEXT:
            end(*_NEXT[name])
        if name == "a" and held[-1].link:
            end(("a",), _CELLS)
        if held[-1].name == "head" and name not in _EMPTY:
            within[held.pop().name] -= 1
        if name in _EMPTY or tag["attributes"].endswith("/"):
            continue
        if name == "main":  # A page has one, so nothing around it is furniture.
            held = [x._replace(aside=0, article=None if x.article is None else 0) for x in held]
        _, aside, article, link, labels = held[-1]
        if name in _HEADINGS:  # Ids in headings are link targets made of their words.
            labels = labels[:2]
        around = name in _AROUND and not (name == "header" and article is not None)
        # Articles name their subjects in their labels, except those inside others, such as comments.
        own = name in ("html", "body", "main") or name == "article" and not within["article"]
        aside += around or not own and bool(labels and tag["attributes"]) and _labelled_aside(tag["attributes"], labels)
        if name in _MAIN:
            article = aside
        if name in ("pre", "code"):  # Labels inside code colour it.
            labels = ()
        held.append(_Open(name, aside, article, link or name == "a", labels))
        within[name] += 1
    add(page[at:])
    close()
    return found


def _between(lines: list[_Line], window: int = 3, share: float = 0.1) -> list[str]:
    """The lines from the point where text surges to the one where it dives for good.

    Lengths are summed over ``window`` lines. Text has surged where that sum reaches ``share`` of
    its peak, at a heading, a paragraph or a line that has a fair part of it itself; the same
    holds, from the end, for the dive.
    """
    sizes = [plain for _, plain, _ in lines]
    sums = [sum(sizes[i : i + window]) for i in range(1 - window, len(sizes))]
    least = max(sums, default=0) * share
    dense = [
        i for i, (_, size, prose) in enumerate(lines) if size and max(sums[i : i + window]) >= least and (prose or size * window >= least)
    ]
    return [text for text, *_ in lines[dense[0] : dense[-1] + 1]] if dense else []


def main_text(page: str | None) -> str:
    """The article of one page: blocks in page order, one per line.

    Markup, scripts and elements that declare themselves page furniture are stripped; what
    is left are lines of text. If the page marks its article, all lines in it are kept. An
    element that holds the article is no furniture, whatever its labels say; of several
    articles, those in fewer such elements count, and against unmarked text the longer one.
    Otherwise the text begins where running text surges and ends where it dives for good;
    all lines between are kept, those that hold only links too. Links outside headings and
    paragraphs are no running text. Where labels leave nothing of a page, they are ignored,
    unless all they hide is shorter than a notice or a comment may be.
    """
    text = _article(_lines(page or ""))
    if not text:
        hidden = _article(_lines(page or "", labelled=False))
        text = hidden if len(hidden) >= _NOTICE else ""
    return text


def _article(found: dict[int | None, list[_Line]]) -> str:
    lines = found.pop(None, [])
    if found:
        around = min(found)
        if not around or sum(x[1] for x in found[around]) >= sum(x[1] for x in lines):
            return "\n".join(text for text, *_ in found[around])
    return "\n".join(_between(lines))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of its ``html`` and its length ``n_chars``.

    Null or empty html gives empty text. Repeated rows give repeated results; other columns
    are ignored.
    """

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            text = [main_text(x.as_py()) for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(text, pa.string()), pa.array(map(len, text), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    kind = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        rows, f"page_id {kind['page_id']}, url {kind['url']}, text string, n_chars long"
    )


