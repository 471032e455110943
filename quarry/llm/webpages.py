"""Main text of web pages, by wrappers that are induced from the pages of each host."""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>?""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
#: Elements whose content is no markup.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "math", "title", "object", "canvas"}
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr", "param"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br",
          "label", "input", "center", "acronym", "nobr", "ruby", "rt", "rp"}
#: Elements that a start tag of the same group ends, up to the listed parents.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
            "option": ({"option"}, {"select"})}
#: Elements and words in class, id or role that mark parts beside the article.
BESIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "datalist"}
BESIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
                "comment", "comments", "cookie", "cookies", "consent", "disqus", "footer", "form", "login", "menu", "modal", "nav",
                "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "related", "share",
                "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "reply", "replies",
                "complementary", "contentinfo", "search", "alert", "disclaimer"}
#: Words that say nothing about content. A name marks a part beside the article only if all its words are of these two kinds.
FRAME_WORDS = {"area", "articles", "bar", "block", "bottom", "box", "buttons", "container", "content", "global", "group", "inner", "item",
               "items", "left", "link", "links", "list", "main", "outer", "page", "panel", "posts", "right", "section", "site", "top",
               "wrap", "wrapper"}
#: Elements that lie deeper are taken as siblings, as browsers do.
DEEPEST = 200
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
MAIN = {"article", "main"}
#: Pages with a slot that must agree on its text, up to a tenth of them, before it counts as part of the template.
AGREE = 20
#: Pages that must share a text, if these are most pages of the host.
FEW = 3
#: Different texts that a slot counts at least; slots that repeat within a page count four times as many as they have repeats.
COUNTED = 16


@dataclass
class Node:
    """A block element: its label, what lies in it in page order, and whether it is beside the article."""

    tag: str
    label: str
    beside: bool = False
    main: bool = False
    parts: list = field(default_factory=list)  # nodes, and lists of text pieces with their share of link text


def marks_beside(name: list[str]) -> bool:
    """Whether the words of a class, id or role say that the element lies beside the article.

    Other words make it doubtful, as in ``related-work``. Such parts go only if the pages of the host share their text.
    """
    return not BESIDE_WORDS.isdisjoint(name) and BESIDE_WORDS.union(FRAME_WORDS).issuperset(name)


def parse(page: str) -> Node:
    """Tree of the block elements of ``page``; missing end tags are implied as browsers do."""
    root = Node("html", "html")
    stack, at, linked = [root], 0, 0

    def say(text: str) -> None:
        if text:
            parts = stack[-1].parts
            if not parts or isinstance(parts[-1], Node) or parts[-1] is None:
                parts.append([])
            parts[-1].append((text, linked > 0))

    def close(tags: set[str], within: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                del stack[depth:]
                return
            if stack[depth].tag in within:
                return

    while m := MARKUP.search(page, at):
        say(page[at:m.start()])
        at = m.end()
        end, tag, rest = m[1], (m[2] or "").lower(), m[3] or ""
        if not tag:
            continue
        if tag in {"svg", "math"} and rest.endswith("/"):
            continue
        if tag in RAW and not end:
            stop = re.compile(f"</{re.escape(tag)}[^>]*>?", re.I).search(page, at)
            at = stop.end() if stop else len(page)
        elif tag in INLINE:
            linked = linked + (-1 if end else 1) if tag == "a" else linked
            linked = min(max(linked, 0), 1)
            if tag == "br":
                say(" ")
        elif end:
            close({tag}, set() if tag != "p" else {"div", "article", "section", "td", "li"})
            stack[-1].parts.append(None)
        else:
            linked = 0
            close({"p"} | HEADINGS if tag in HEADINGS else {"p"}, {"div", "article", "section", "td", "li", "blockquote"})
            if tag in SIBLINGS:
                close(*SIBLINGS[tag])
            names = [re.findall("[a-z]+", name) for a, b, c in NAMED.findall(rest) for name in (a or b or c).lower().split()]
            words = [word for name in names for word in name]
            del stack[DEEPEST:]
            above = stack[-1]
            main = above.main or tag in MAIN or "main" in words
            beside = (above.beside or tag in BESIDE or tag == "header" and not main or bool(HIDDEN.search(rest))
                      or tag not in MAIN | {"html", "body"} and any(map(marks_beside, names))
                      or not main and "header" in words)
            node = Node(tag, ".".join([tag, *words]), beside, main)
            above.parts.append(node)
            if tag not in VOID:
                stack.append(node)
    say(page[at:])
    return root


def mark(part: list) -> str:
    """Checksum of a run of text, by which pages compare it; empty for white space."""
    raw = "".join(t for t, _ in part).strip()
    return str(zlib.crc32(raw.encode())) if raw else ""


def blocks(node: Node, path: int = 0) -> Iterator[tuple[Node, int, str, float, str]]:
    """(element, hash of its path, text, share of link text, checksum) of every text block, in page order."""
    path = zlib.crc32(node.label.encode(), path)
    for part in node.parts:
        if isinstance(part, Node):
            yield from blocks(part, path)
        elif part and (text := " ".join(html.unescape("".join(t for t, _ in part)).split())):
            yield node, path, text, sum(len(t) for t, a in part if a) / sum(len(t) for t, _ in part), mark(part)


def outline(node: Node) -> list:
    """What wrappers keep of an element: [label, pages, texts, characters, of links, children, runs of text].

    Texts are the frequent ones: by checksum, the pages that have it and its characters. Neighbours with the same label are
    one repeated slot.
    """
    texts, chars, links, kids, runs = {}, 0, 0, [], 0
    for part in node.parts:
        if isinstance(part, Node):
            kid = outline(part)
            if kids and kids[-1][0] == kid[0]:
                kids[-1] = merge(kids[-1], kid, within=True)
            else:
                kids.append(kid)
        elif part:
            size = len("".join(t for t, _ in part).strip())
            if size:
                texts[mark(part)] = [1, size]
                runs += 1
            chars += size
            links += sum(len(t) for t, a in part if a)
    return [node.label, 1, texts, chars, links, kids, runs]


def count_texts(a: dict, b: dict, most: int, within: bool) -> dict:
    """Add the counts ``b`` to ``a``; within a page a text counts once.

    Of over twice ``most`` texts the frequent ones stay, less the count of the first that goes. So no count is too
    high, and none is too low by more than all counts divided by ``most``.
    """
    for text, (pages, size) in b.items():
        if text not in a:
            a[text] = [pages, size]
        elif not within:
            a[text][0] += pages
    if not within and len(a) > 2 * most:
        least = sorted((n for n, _ in a.values()), reverse=True)[most]
        a = {text: [n - least, size] for text, (n, size) in a.items() if n > least}
    return a


def merge(a: list, b: list, within: bool = False) -> list:
    """Align two outlines by simple tree matching: children match in order, equal labels only, as many as possible.

    ``within``: both are parts of one page. The result takes over the parts of ``a``.
    """
    pages, runs = 1 if within else a[1] + b[1], a[6] + b[6]
    texts = count_texts(a[2], b[2], max(COUNTED, 4 * runs // pages), within)
    left, right = a[5], b[5]
    if [k[0] for k in left] == [k[0] for k in right]:
        kids = [merge(x, y, within) for x, y in zip(left, right)]
    else:
        best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i in range(len(left) - 1, -1, -1):
            for j in range(len(right) - 1, -1, -1):
                best[i][j] = max(best[i + 1][j], best[i][j + 1], (left[i][0] == right[j][0]) + best[i + 1][j + 1])
        i = j = 0
        kids = []
        while i < len(left) or j < len(right):
            if i < len(left) and j < len(right) and left[i][0] == right[j][0] and best[i][j] == 1 + best[i + 1][j + 1]:
                kids.append(merge(left[i], right[j], within))
                i, j = i + 1, j + 1
            elif j == len(right) or i < len(left) and best[i][j] == best[i + 1][j]:
                kids.append(left[i])
                i += 1
            else:
                kids.append(right[j])
                j += 1
    return [a[0], pages, texts, a[3] + b[3], a[4] + b[4], kids, runs]


def agreed(slot: list, pages: int) -> dict[str, str]:
    """Texts that the pages with a slot have in common (``template``) or most of all ``pages`` (``shared``)."""
    return {text: "template" if n >= max(AGREE, 0.9 * slot[1]) else "shared" for text, (n, _) in slot[2].items()
            if n >= max(AGREE, 0.9 * slot[1]) or n >= FEW and 2 * n > pages}


def varying(slot: list, pages: int) -> int:
    """Characters of text that differs between pages, in a node and below it."""
    same = sum(slot[2][text][0] * slot[2][text][1] for text in agreed(slot, pages))
    return max(0, slot[3] - same) + sum(varying(kid, pages) for kid in slot[5])


def slots(wrapper: list) -> dict[tuple[int, str], str]:
    """What holds no content: texts by path hash and checksum, as ``agreed`` names them, and paths of ``links`` without one.

    A text is template only beside larger slots whose text varies, so pages that are copies keep theirs. A path is
    one of links only if all slots that have it are.
    """
    found, other = {}, set()

    def walk(node: list, path: int) -> None:
        path = zlib.crc32(node[0].encode(), path)
        content = sum(varying(kid, wrapper[1]) for kid in node[5])
        for kid in node[5]:
            below = zlib.crc32(kid[0].encode(), path)
            if kid[0].split(".")[0] not in HEADINGS:
                found.update({(below, text): kind for text, kind in agreed(kid, wrapper[1]).items()
                              if kid[2][text][0] * kid[2][text][1] < content})
            if kid[1] >= AGREE and kid[4] > 0.8 * kid[3] > 0:
                found[below, ""] = "links"
            elif kid[3]:
                other.add((below, ""))
            walk(kid, path)

    walk(wrapper, 0)
    return {key: kind for key, kind in found.items() if key not in other}


def main_text(page: str, without: dict[tuple[int, str], str]) -> str:
    """The article's blocks, joined by empty lines. ``without``: what holds no content on the host, from ``slots``.

    Texts that only most pages share stay where they are the larger part, as on copies of one article.
    """
    found = [b for b in blocks(parse(page)) if not b[0].beside]
    if any(b[0].main for b in found):
        found = [b for b in found if b[0].main]
    else:
        found = [b for b in found if (b[1], "") not in without and (b[3] < 0.8 or b[0].tag in HEADINGS)]
    known = [(text, without.get((path, checksum))) for _, path, text, _, checksum in found]
    sizes = {kind: sum(len(text) for text, k in known if k == kind) for kind in ("shared", None)}
    gone = {"template", "shared"} if sizes["shared"] < sizes[None] else {"template"}
    return "\n\n".join(text for text, kind in known if kind not in gone)


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (JSON) from the columns ``host`` and ``html`` of all pages.

    Each task folds its pages into one wrapper per host. These are merged in two steps, so that a host with
    most of the pages is not gathered in one task.
    """
    schema = "host string, part int, wrapper string"

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                found = outline(parse(page))
                known[host] = merge(known[host], found) if host in known else found
        yield pd.DataFrame([(h, zlib.crc32(json.dumps(w).encode()) % 256, json.dumps(w)) for h, w in known.items()],
                           columns=["host", "part", "wrapper"])

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        whole = None
        for text in rows["wrapper"].sort_values():
            whole = merge(whole, json.loads(text)) if whole else json.loads(text)
        return pd.DataFrame({"host": rows["host"].iloc[:1], "part": 0, "wrapper": json.dumps(whole)})

    partial = pages.mapInPandas(fold, schema).groupBy("host", "part").applyInPandas(combine, schema)
    return partial.groupBy("host").applyInPandas(combine, schema).select("host", "wrapper")


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                      ) -> DataFrame:
    """The columns ``keep`` and ``text``, the main text, of every page.

    The pages of a host are aligned by simple tree matching to one wrapper. Texts that most of them have
    in the same place are template and go, and so do slots that hold only links; elements that are marked as menus, headers, footers,
    sidebars, notices, adverts, forms or comments go on any page. If a page has an ``article`` or ``main`` element, only
    what lies in it counts. Null and empty pages give an empty text; pages without a valid URL share one wrapper;
    rows that repeat are extracted alike; an empty table gives an empty result.
    """
    page = F.coalesce(F.col(html_col), F.lit(""))
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    wrappers = stored(induce_wrappers(pages.select(host.alias("host"), page.alias("html"))))

    @F.pandas_udf("string")
    def extract(htmls: pd.Series, known: pd.Series) -> pd.Series:
        ready = {w: slots(json.loads(w)) for w in known.dropna().unique()}
        return pd.Series([main_text(h, ready.get(w, {})) for h, w in zip(htmls, known)], dtype=object)

    named = pages.select(*[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)], page.alias("html"), host.alias("at"))
    return named.join(wrappers, F.col("at") == F.col("host"), "left").select(
        *[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)], extract("html", "wrapper").alias("text"))
