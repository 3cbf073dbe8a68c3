"""Main text of web pages, from the container that a host's pages agree on.

Every page scores its containers by the prose they hold and votes for the
path of the best one: the tags from the root down, with their classes, digits
generalised.  A host's winning path is then used to extract all of its pages;
a page without that container falls back on its own best one.  On pages without
an article or main element, headlines and paragraphs outside the container are
kept too, as articles may be spread over several of them.

Defined results: a null or empty page gives an empty text; a page without an
address votes for nobody and is read by its own best container; repeated pages
vote each; markup left open is closed by the next block or the page's end.  A
page is read in one pass, however it is nested or broken.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.llm.storage import stored

# Quotes count only after an equals sign, so a stray one swallows nothing.
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|!\[CDATA\[.*?(?:\]\]>|\Z)|[!?][^>]*+>?"
    r"|(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>)",
    re.IGNORECASE | re.DOTALL,
)
CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
SPACE = re.compile(r"\s+")

#: Elements whose content is no text of the page.  The first ones run to the page's end if they are never closed.
OPEN_ENDED = {"script", "style", "title", "textarea", "iframe"}
SKIPPED = OPEN_ENDED | {"noscript", "template", "svg", "math", "button", "select", "datalist", "object", "audio", "video", "canvas"}
#: Containers that paths are made of.
CONTAINERS = {"body", "main", "article", "section", "div", "td"}
NEVER_TEXT = {"nav", "aside", "footer", "head", "dialog", "menu"}
#: All other tags stand within a block.
BLOCKS = CONTAINERS | NEVER_TEXT | {
    "address", "blockquote", "caption", "center", "dd", "details", "dir", "dl", "dt", "fieldset", "figcaption", "figure", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li", "listing", "ol", "p", "pre", "search",
    "summary", "table", "tbody", "tfoot", "th", "thead", "tr", "ul",
}
#: Items end where the next one of their list begins.
ITEMS = {"li": {"ul", "ol", "dir"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}
MAX_DEPTH = 512  # deeper elements count as part of the one at this depth

#: What readers add, and what sites put around their pages.
REMARKS = {"comment", "comments", "disqus", "remarks", "replies", "reply", "respond"}
CLUTTER = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "footer", "masthead", "modal", "newsletter", "notice", "notices", "popup", "promo", "promotion",
    "promoted", "sidebar", "sponsor", "sponsored", "subscribe", "subscription",
}
#: Names that articles use as well: what they hold decides.
AMBIGUOUS = {"menu", "nav", "navbar", "navigation", "related", "share", "sharing", "social", "toolbar", "widget", "widgets"}
#: Words that say nothing of their own beside one of the above.
PLAIN = {
    "", "area", "article", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "col", "container", "content", "form",
    "group", "header", "heading", "icons", "inner", "item", "items", "label", "left", "link", "links", "list", "main", "message", "outer",
    "page", "panel", "post", "posts", "right", "row", "section", "site", "slot", "stories", "text", "thread", "title", "top", "unit",
    "wrap", "wrapper",
}
LAYOUT = re.compile(r"\b(?:no|has|with|without)[_-]\w+", re.IGNORECASE)  # no-sidebar says how a page is laid out

LABEL_CHARS = 100  # text without an element of its own is a label if it is shorter and no sentence
FORM_PROSE = 250  # characters of sentences in a form that wraps a whole page


def is_label(text: str) -> bool:
    return len(text) < LABEL_CHARS and not (" " in text and text.rstrip("\"')»”’").endswith((".", "!", "?", "…", "。")))


def named_as(names: str) -> str:
    """What classes and ids say of an element: "remarks", "clutter", "unclear" (its content decides) or nothing.

    ``td-ad-box`` is an advert, but ``notice-periods`` may be a chapter, and
    ``related-work`` or ``elementor-widget`` say nothing.
    """
    said = set()
    for name in LAYOUT.sub("", names).split():
        words = re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
        plain = [w in PLAIN or w in REMARKS or w in CLUTTER or w in AMBIGUOUS for w in words]
        for i, word in enumerate(words):
            if word in REMARKS or word in CLUTTER:
                said.add(("remarks" if word in REMARKS else "clutter") if all(plain[i:]) else "unclear")
            elif word in AMBIGUOUS and all(plain):
                said.add("unclear")
    return next((kind for kind in ("remarks", "clutter", "unclear") if kind in said), "")


class Element:
    __slots__ = ("tag", "parent", "path", "named", "left_out", "in_remarks", "prose", "size", "sentences")

    def __init__(self, tag: str, parent: Element | None, path: int, named: str, left_out: bool):
        self.tag, self.parent, self.path, self.named, self.left_out = tag, parent, path, named, left_out
        self.in_remarks = named == "remarks" or parent is not None and parent.in_remarks
        self.prose = self.size = self.sentences = 0  # characters: without links, of all text, of whole sentences


class Block:
    __slots__ = ("element", "text", "linked", "is_prose")

    def __init__(self, element: Element, text: str, linked: int, is_prose: bool):
        self.element, self.text, self.linked, self.is_prose = element, text, linked, is_prose


class Page:
    """The blocks of a page outside menus, adverts and the like, with the paths of their containers."""

    def __init__(self, page: str):
        self.steps: list[tuple[int, str]] = [(-1, "")]  # of each path: the path above it and its own last step
        self.known: dict[tuple[int, str], int] = {}
        self.elements = [Element("", None, 0, "", False)]
        self.blocks: list[Block] = []
        self._read(page)
        self._drop_clutter()

    def _read(self, page: str) -> None:
        stack, is_open, too_deep = [self.elements[0]], Counter(), Counter()
        never_closed: set[str] = set()
        parts: list[str] = []
        linked, in_link, last_tag = 0, False, ""

        def flush() -> None:
            nonlocal linked
            text = SPACE.sub(" ", references.unescape("".join(parts))).strip() if parts else ""
            parts.clear()
            size, linked = linked, 0
            if text and not stack[-1].left_out:
                is_prose = last_tag == "h1" or 2 * size <= len(text) and (last_tag != "" or not is_label(text))
                self.blocks.append(Block(stack[-1], text, size, is_prose))

        def close(depth: int) -> None:
            for element in stack[depth:]:
                is_open[element.tag] -= 1
            del stack[depth:]

        at = 0
        end_of_markup = page.rfind(">") + 1  # beyond it, every "<" would look for its end in vain
        while markup := MARKUP.search(page, at, end_of_markup):
            if markup.start() > at:
                parts.append(page[at : markup.start()])
                linked += (markup.start() - at) * in_link
            at = markup.end()
            if markup["tag"] is None:
                if at == end_of_markup and markup[0].startswith("<!--") and not markup[0].endswith("-->"):
                    at = len(page)
                continue
            tag, closing = markup["tag"].lower(), markup["close"]
            if tag in SKIPPED:
                if not closing and tag not in never_closed:
                    end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(page, at)
                    if end is None:
                        never_closed.add(tag)
                    at = end.end() if end else len(page) if tag in OPEN_ENDED else at
                continue
            if tag not in BLOCKS:
                if tag == "a":
                    in_link = not closing
                elif tag == "br":
                    parts.append(" ")
                continue
            flush()
            in_link = False
            last_tag = "" if closing or tag in CONTAINERS else tag
            if closing:
                if too_deep[tag]:
                    too_deep[tag] -= 1
                elif is_open[tag]:
                    close(max(i for i, element in enumerate(stack) if element.tag == tag))
                continue
            if stack[-1].tag == "p":
                close(len(stack) - 1)
            if tag in ITEMS and is_open[tag]:
                depth = len(stack) - 1
                while depth and stack[depth].tag != tag and stack[depth].tag not in ITEMS[tag]:
                    depth -= 1
                if stack[depth].tag == tag:
                    close(depth)
            if tag == "hr" or markup["attributes"].endswith("/") and tag != "body":
                continue
            if len(stack) >= MAX_DEPTH:
                too_deep[tag] += 1
                continue
            stack.append(self._element(tag, stack[-1], markup["attributes"], is_open))
            is_open[tag] += 1
        parts.append(page[at:].partition("<!--")[0])
        flush()

    def _element(self, tag: str, parent: Element, attributes: str, is_open: Counter) -> Element:
        names = " ".join(a or b or c for a, b, c in CLASS.findall(attributes)) if "=" in attributes else ""
        path = parent.path
        if tag in CONTAINERS:
            step = path, ".".join([tag, *sorted(re.sub(r"\d+", "#", names.replace(">", "")).split())])
            path = self.known.setdefault(step, len(self.steps))
            if path == len(self.steps):
                self.steps.append(step)
        left_out = parent.left_out or tag in NEVER_TEXT or tag == "header" and not (is_open["article"] or is_open["main"])
        element = Element(tag, parent, path, "clutter" if tag == "form" else named_as(names) if names else "", left_out)
        self.elements.append(element)
        return element

    def _drop_clutter(self) -> None:
        """Keeps the blocks that belong to the page's own text.

        An element named like clutter stays if it wraps the page's article or
        main element or, on pages without these, holds most of the prose.  If
        no text were left, all of it is kept.
        """
        for block in self.blocks:
            element, size = block.element, len(block.text)
            element.size += size
            element.prose += 0 if element.in_remarks else max(0, size - 2 * block.linked)
            element.sentences += 0 if 2 * block.linked > size or is_label(block.text) else size
        for element in reversed(self.elements[1:]):
            element.parent.size += element.size
            element.parent.prose += element.prose
            element.parent.sentences += element.sentences
        marked = [e for e in self.elements if e.tag == "main" or e.tag == "article" and not e.in_remarks]
        wrapper, wrappers = max(marked, key=lambda e: (e.tag == "main", e.prose), default=None), set()
        while wrapper is not None:
            wrappers.add(wrapper)
            wrapper = wrapper.parent
        total = self.elements[0].prose

        def stays(element: Element) -> bool:
            if not element.named or element.tag in ("body", "main", "article") or element in wrappers:
                return True
            if element.named == "unclear":
                return 2 * element.sentences > element.size
            return not marked and 2 * element.prose > total and (element.tag != "form" or element.sentences >= FORM_PROSE)

        kept = {None}
        for element in self.elements:
            if element.parent in kept and stays(element):
                kept.add(element)
        self.blocks = [block for block in self.blocks if block.element in kept] or self.blocks

    def is_article(self, path: int) -> bool:
        return self.steps[path][1].partition(".")[0] in ("article", "main")

    def above(self, path: int) -> list[int]:
        """The path and all above it, innermost first."""
        found = []
        while path > 0:
            found.append(path)
            path = self.steps[path][0]
        return found

    def best_path(self) -> int:
        """The container with the most prose; a parent gets half of what its children hold.

        Within an article or main element the whole element is meant, so that
        its headline and all of its sections are kept.
        """
        score: dict[int, float] = defaultdict(float)
        for block in self.blocks:
            path, prose = block.element.path, len(block.text) - 2 * block.linked
            score[path] += prose
            if path:
                score[self.steps[path][0]] += prose / 2
        best = max(score, key=lambda path: (score[path], -path), default=0)
        return next((path for path in reversed(self.above(best)) if self.is_article(path)), best)

    def named_path(self, path: int) -> str:
        return ">".join(self.steps[p][1] for p in reversed(self.above(path)))

    def find_path(self, name: str) -> int | None:
        path = 0
        for step in name.split(">") if name else ():
            path = self.known.get((path, step))
            if path is None:
                return None
        return path

    def text_under(self, path: int | None) -> str:
        """The text under a path, or under the page's own best one where it has none there.

        Unless that is an article or main element, the prose beside it belongs to the text as well.
        """
        for chosen in (path, self.best_path()):
            if chosen is None:
                continue
            under = [False] * len(self.steps)
            for i, (above, _) in enumerate(self.steps):
                under[i] = i == chosen or above >= 0 and under[above]
            if any(under[block.element.path] for block in self.blocks):
                break
        else:
            return ""
        beside = not any(map(self.is_article, self.above(chosen)))
        return "\n\n".join(b.text for b in self.blocks if under[b.element.path] or beside and b.is_prose)


def vote(page: str | None) -> str | None:
    """The path a page votes for; None if it has no text."""
    read = Page(page or "")
    return read.named_path(read.best_path()) if read.blocks else None


def main_text(page: str | None, host_path: str | None) -> str:
    """The text under the host's path, or under the page's own best one where it lacks that path."""
    read = Page(page or "")
    return read.text_under(None if host_path is None else read.find_path(host_path))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every page (columns page_id, url, html)."""

    @F.pandas_udf("string")
    def voted(htmls: pd.Series) -> pd.Series:
        return htmls.map(vote)

    @F.pandas_udf("string")
    def extracted(htmls: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, p) for h, p in zip(htmls, paths)], index=htmls.index, dtype=object)

    host = F.lower(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]+)", 1)).alias("host")
    votes = pages.select(host, voted("html").alias("path")).where("path is not null and host <> ''").groupBy("host", "path").count()
    winners = stored(votes.groupBy("host").agg(F.max(F.struct("count", "path"))["path"].alias("path")), "host_paths")
    return pages.select("page_id", "url", "html", host).join(winners, "host", "left").select("page_id", "url", extracted("html", "path").alias("text"))


def run_html_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_pages(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
