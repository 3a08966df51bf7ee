"""Main text of web pages, found where the pages of a host agree to keep it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carespark.plans.ordering import pin

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|svg|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+>", re.S | re.I)
ATTRIBUTE = re.compile(r"([\w-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
#: Elements that end a block of text and hold others.
HOLDERS = frozenset("article aside blockquote body center div dl fieldset figure footer form head header "
                    "main menu nav ol section select table tbody td th tr ul button dialog".split())
#: Elements that end a block and that the next one closes.
BLOCKS = frozenset("address caption dd details dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary".split())
#: Elements that never hold an article's text.
ASIDE = frozenset("aside button dialog footer form head menu nav select".split())
#: The same, as parts of class names, ids and roles.
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer form gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice notices notification overlay pager pagination popup promo "
    "promotion recommended related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget".split())
#: Parts of names that mark an article's own container.
ARTICLE_NAMES = frozenset("article content entry main post story".split())
COPYRIGHT = re.compile(r"©|\(c\)|copyright\b", re.I)
#: Hosts up to this number are sent to every task, some 100 bytes each.
SENT_HOSTS = 50_000


#: Parts of names that need not mean an aside within an article: such an aside shows by its links or fields.
CHECKED_NAMES = frozenset("form login menu search share sharing signup social subscription".split())
#: A field of a form weighs as much as this many characters of links.
FIELD = 60


class Block(NamedTuple):
    place: int  # of its container's path within the page's paths
    part: int  # blocks of one element directly in the body share it, and so do those between two such elements
    text: str
    linked: int  # characters within links
    bare: bool  # directly in the body


class Page:
    """A page's blocks of text, and the tag and class paths of the containers around them.

    A path is stored as its last label and the place of the path around it,
    which comes earlier, so that deep pages take no more room than flat ones.
    """

    def __init__(self) -> None:
        self.labels, self.around = [""], [0]
        self.places: dict[tuple[int, str], int] = {}
        self.blocks: list[Block] = []

    def place(self, around: int, label: str) -> int:
        """The place of the path ``label`` within ``around``, new if need be."""
        found = self.places.setdefault((around, label), len(self.labels))
        if found == len(self.labels):
            self.labels.append(label)
            self.around.append(around)
        return found

    def find(self, path: str) -> int | None:
        """The place of a path as text, if the page has it."""
        at: int | None = 0
        for label in path.split("/")[1:]:
            at = self.places.get((at, label)) if at is not None else None
        return at

    def chain(self, place: int) -> list[int]:
        """``place`` and those around it, outwards."""
        out = [place]
        while out[-1]:
            out.append(self.around[out[-1]])
        return out

    def path(self, place: int) -> str:
        return "/".join(self.labels[x] for x in reversed(self.chain(place)))

    def totals(self, values: list[float], share: float = 1) -> list[float]:
        """Values of all places, each passed outwards, multiplied by ``share`` with every step."""
        for at in range(len(values) - 1, 0, -1):
            values[self.around[at]] += share * values[at]
        return values

    def below(self, place: int) -> list[bool]:
        """For every place, whether it is ``place`` or within it."""
        out = [place == 0]
        for at in range(1, len(self.labels)):
            out.append(at == place or out[self.around[at]])
        return out


def _tag(label: str) -> str:
    return label.partition(".")[0]


@lru_cache(maxsize=1 << 14)
def _label(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    """An element's generalised name, and the parts of its class, id and role.

    Parts of CHECKED_NAMES beside others that name no aside end in ``?``.
    """
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    names = re.sub(r"([a-z])([A-Z])", r"\1-\2", " ".join(found.get(k, "") for k in ("class", "id", "role")))
    parts: set[str] = set()
    for name in names.lower().split():
        if not re.match("(has|no|with|without)[-_]", name):
            own = set(filter(None, re.split(r"[-_\d]+", name)))
            parts |= {x + "?" if x in CHECKED_NAMES and own - ASIDE_NAMES else x for x in own}
    if found.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", found.get("style", "")):
        parts |= {"dialog"}
    classes = sorted(re.sub(r"\d+|/", "#", found.get("class", "")).split())
    return ".".join([tag, *classes]), frozenset(parts)


def _suspicion(parts: frozenset[str], within: bool) -> tuple[bool, bool]:
    """Whether names tell an aside, and whether its links and fields must tell."""
    checked = any(x.endswith("?") for x in parts)
    return bool(parts & ASIDE_NAMES) or checked and not within, checked and within


def read_page(html: str) -> Page:
    """The blocks of text outside menus, forms, adverts and the like, in page order.

    Unclosed and misnested elements are taken as browsers do: a closing tag
    ends everything opened since its opening one, or nothing if there is none.
    Within an article, an element whose name only mentions a form, a search
    or the like is left out if it holds mostly links or fields.
    """
    page, checks = Page(), [[0, 0]]  # of each element to be checked, characters and those linked
    stack: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]  # tag, place, aside, check
    opened: Counter[str] = Counter()
    found: list[tuple[Block, int]] = []
    pieces: list[str] = []
    linked, part, in_link, hushed, doubted, at = 0, 0, False, False, False, 0

    def close() -> None:
        nonlocal linked, hushed, doubted
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text and not (doubted and 2 * linked > len(text)):
                tag, place, _, check = stack[-1]
                found.append((Block(place, part, text, linked, tag in ("", "body")), check))
                checks[check][0] += len(text)
                checks[check][1] += linked
            pieces.clear()
        linked, hushed, doubted = 0, False, False

    for token in TOKEN.finditer(html):
        if token.start() > at and not (hushed or stack[-1][2]):
            pieces.append(html[at:token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        tag, closing = (token[3] or token[1] or "").lower(), bool(token[2])
        if tag in ("input", "textarea", "select", "form") and not closing:
            checks[stack[-1][3]][1] += FIELD
        if not token[3]:
            continue
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            close()
            if token[4] and not closing:
                within = bool(opened["article"] or opened["main"])
                hushed, doubted = _suspicion(_label(tag, token[4])[1], within)
        elif tag in HOLDERS:
            close()
            in_link = False
            if closing:
                while opened[tag]:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == tag:
                        break
                part += stack[-1][0] in ("", "body")
                continue
            part += stack[-1][0] in ("", "body")
            label, parts = _label(tag, token[4])
            if tag in ("article", "main"):
                while stack[-1][2] and stack[-1][0] in ("head", "header", "nav"):
                    opened[stack.pop()[0]] -= 1
            within = bool(opened["article"] or opened["main"])
            named, checked = _suspicion(parts, within)
            aside = (tag in ASIDE or not within and (tag == "header" or "header" in parts)
                     or tag not in ("body", "article", "main") and named
                     or tag == "article" and "comment" in parts)
            _, place, hidden, check = stack[-1]
            if checked and not check:
                check = len(checks)
                checks.append([0, 0])
            stack.append((tag, page.place(place, label), hidden or aside, check))
            opened[tag] += 1
    if at < len(html) and not (hushed or stack[-1][2]):
        pieces.append(html[at:])
    close()
    page.blocks = [block for block, check in found if not check or 2 * checks[check][1] <= checks[check][0]]
    return page


def container_scores(page: Page) -> list[float]:
    """How much each container path looks like the article's.

    Text outside links counts for its container and, a little less with each
    step, for those around it; text in links counts against them.
    """
    scores = [0.0] * len(page.labels)
    for block in page.blocks:
        scores[block.place] += len(block.text) - 2 * block.linked
    page.totals(scores, 0.97)
    return [score * 1.25 if _named(label) else score for score, label in zip(scores, page.labels)]


@lru_cache(maxsize=1 << 14)
def _named(label: str) -> bool:
    return label.startswith(("article", "main")) or bool(ARTICLE_NAMES & set(re.split(r"[.\-_#]", label)))


def whole_container(page: Page, place: int) -> int:
    """The place of the element around ``place`` that also holds the article's title, lead and further parts.

    That is the outermost article element, or the main element if there is no
    article or what else it holds is no list of links.  Without either it is
    the nearest element within the body that holds more, with the same
    condition.
    """
    around = page.chain(place)
    tags = {_tag(page.labels[x]): x for x in around}
    held, lists = [0] * len(page.labels), [0] * len(page.labels)
    for block in page.blocks:
        held[block.place] += 1
        lists[block.place] += 2 * block.linked > len(block.text)
    page.totals(held)
    page.totals(lists)
    if "article" in tags:
        place, outer = tags["article"], tags.get("main", 0)
        if outer not in page.chain(place):
            return place
    elif "main" in tags:
        return tags["main"]
    else:
        outer = next((x for x in around[1:] if held[x] > held[place]), 0)
    if outer in (0, tags.get("body")):
        return place
    return outer if lists[outer] - lists[place] < 2 else place


def best_container(page: Page, scores: list[float]) -> int:
    """The whole container around the path with the best score."""
    return whole_container(page, max(range(len(scores)), key=scores.__getitem__))


def article_blocks(page: Page, place: int) -> list[Block]:
    """The blocks of the article whose container is at ``place``.

    Where no article or main element marks it, text directly in the body
    belongs to it too, and so do the body's other elements unless the
    container's name tells that it holds the article.  Parts of the body that
    are mostly links, or a copyright line, never do.
    """
    inside, chain = page.below(place), [page.labels[x] for x in page.chain(place)]
    if any(_tag(label) in ("article", "main") for label in chain):
        return [b for b in page.blocks if inside[b.place]]
    named = any(_named(label) for label in chain if _tag(label) not in ("", "body"))
    parts: dict[int, list[int]] = {}
    for block in page.blocks:
        sums = parts.setdefault(block.part, [0, 0])
        sums[0] += len(block.text)
        sums[1] += 2 * block.linked
    return [b for b in page.blocks if (inside[b.place] or b.bare or not named)
            and parts[b.part][1] <= parts[b.part][0]
            and not (parts[b.part][0] == len(b.text) and COPYRIGHT.match(b.text))]


def main_text(html: str | None, agreed: str | None = None) -> str:
    """The text of the whole container around the ``agreed`` path, or around the page's own best one.

    The latter serves where it encloses the former and is less than the body,
    or where the former holds less than half as much or is the whole body.
    """
    page = read_page(html or "")
    scores = container_scores(page)
    best = best_container(page, scores)
    common = page.find(agreed) if agreed else None
    if common and _tag(page.labels[common]) != "body":
        common = whole_container(page, common)
        whole = _tag(page.labels[best]) in ("", "body")
        if (whole or best not in page.chain(common)) and scores[common] >= scores[best] / 2:
            best = common
    return "\n".join(b.text for b in article_blocks(page, best))


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        votes: Counter[tuple[str, str]] = Counter()
        for host, html in zip(batch["host"], batch["html"]):
            page = read_page(html or "")
            if page.blocks:
                votes[host, page.path(best_container(page, container_scores(page)))] += 1
        yield pd.DataFrame([(*k, n) for k, n in votes.items()], columns=["host", "path", "votes"])


@F.pandas_udf(StringType())
def _extracted(html: pd.Series, path: pd.Series) -> pd.Series:
    return pd.Series([main_text(h, p) for h, p in zip(html, path)], dtype="object")


def extract_pages(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                  text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``text_col``; a column of that name is replaced.

    Every page votes for the tag and class path of its best container, widened
    to hold the whole article, digits generalised.  The path with most votes on a host, the first in order if
    tied, is then used for all its pages.  Blocks are joined by line ends,
    white space within one is a single space, and character references are
    decoded.  Null, empty and textless pages give an empty text; pages
    without a host use their own best container.  Repeated rows stay.
    """
    host = F.lower(F.regexp_extract(F.col(f"`{url_col}`"), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    votes = (pages.select(host.alias("host"), F.col(f"`{html_col}`").alias("html")).where("host != ''")
             .mapInPandas(_votes, "host string, path string, votes bigint")
             .groupBy("host", "path").agg(F.sum("votes").alias("votes")))
    agreed = pin(votes.groupBy("host").agg(F.min(F.struct(-F.col("votes"), "path"))["path"].alias("path")))
    if agreed.count() <= SENT_HOSTS:
        agreed = F.broadcast(agreed)
    row = pages.select(F.struct("*").alias("row"), host.alias("own"))
    joined = row.join(agreed, F.col("own") == F.col("host"), "left")
    kept = [F.col(f"row.`{c}`").alias(c) for c in pages.columns if c != text_col]
    return joined.select(*kept, _extracted(F.col(f"row.`{html_col}`"), F.col("path")).alias(text_col))
