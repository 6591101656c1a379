"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeworks.sources.tables import read_table

# Comments, declarations and tags. As in browsers, quoted values may hold < and >, and a stray quote is part of a name or value.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|</(?![a-zA-Z])[^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?+)*+)>""", re.S)
# For the rest of a page in which some tag never ends.
SIMPLE_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|</(?![a-zA-Z])[^<>]*>|<(/?)([a-zA-Z][^\s/<>]*+)([^<>]*+)>", re.S)
MARKUP_START = re.compile(r"<[a-zA-Z/!?]")
CUT_OFF_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")
# One attribute with its whole value, so that a search never starts inside a value.
ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript iframe template".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold an article's own text.
SKIPPED = frozenset("aside button dialog footer head input menu nav object select svg".split()) | RAW
# Words in a class, id or role that mark menus, notices, adverts, comments and other page furniture.
# Layout wrappers around the article carry them too, so they don't settle what an element is. Inside an article only a whole
# class counts: "related" marks furniture, "related-work" a section. Ids there are link targets, but for those of comments.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related "
    "replies search share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split())
COMMENTS = frozenset("comments disqus_thread respond".split())
ARTICLE_PARTS = frozenset("article content entry post story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An opening tag that ends an open paragraph, item or cell.
PARAGRAPH_ENDS = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
ENDS_OPEN = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
             "option": ("option",), "tbody": ("tr", "td", "th", "thead", "tbody"), "tfoot": ("tr", "td", "th", "tbody"), "thead": ("tr", "td", "th", "thead", "tbody")}
CAN_END = frozenset(tag for tags in ENDS_OPEN.values() for tag in tags) | {"p"}
SCOPES = frozenset("html body article div section main table ul ol dl blockquote".split())


class Node:
    """An element with its text, children and counts over its whole subtree."""

    __slots__ = ("tag", "parent", "parts", "skip", "doubtful", "in_article", "above", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, skip: bool = False, doubtful: bool = False):
        self.tag, self.parent, self.skip, self.doubtful, self.parts = tag, parent, skip, doubtful, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0
        self.in_article = tag == "article" or parent is not None and parent.in_article
        # The nearest element around this one that may end with it or that bounds what may.
        self.above = parent if parent is None or parent.tag in CAN_END or parent.tag in SCOPES else parent.above

    @property
    def children(self) -> list[Node]:
        return [part for part in self.parts if isinstance(part, Node)]


def is_furniture(tag: str, attributes: str, inside_article: bool) -> bool | None:
    """Whether an element holds something else than the article: by its tag or its hiding.

    None for a form and for a class, id or role that names furniture: these may also stand around the article.
    """
    if tag in SKIPPED or tag == "header" and not inside_article:
        return True
    doubtful = tag == "form"
    if tag in ("html", "body"):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "style" and "display:none" in value.replace(" ", "").lower():
            return True
        if inside_article:
            whole = set(value.lower().split())
            doubtful |= tag not in HEADINGS and bool(whole & FURNITURE if name in ("class", "role") else name == "id" and whole & COMMENTS)
        elif name in ("class", "id", "role"):
            words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()))
            marks = words & FURNITURE
            doubtful |= bool(marks) and not (marks == {"header"} and words & ARTICLE_PARTS)
    return None if doubtful else False


def parse(html: str) -> Node:
    """Tree of a page without its furniture. Elements left open end where HTML lets them end."""
    root = read_elements(html)
    drop_furniture(root)
    return root


def read_elements(html: str) -> Node:
    """Tree of a page without the elements that are furniture in any case."""
    root = here = Node("body", None)
    opened = Counter()
    html, markup = CUT_OFF_TAG.sub("", html), MARKUP
    at, end = 0, len(html)

    def leave(node: Node) -> Node:
        """End an open element and all inside it."""
        inner = here
        while inner is not node.parent:
            opened[inner.tag] -= 1
            inner = inner.parent
        return inner

    while at < end:
        start, found = at, None
        while (opening := MARKUP_START.search(html, start)) and not (found := markup.match(html, opening.start())):
            if html[opening.start() + 1].isalpha():
                markup = SIMPLE_MARKUP
                found = markup.match(html, opening.start())
                if found:
                    break
            start = opening.end()
        if found is None or found.start() > at:
            text = html[at:found.start() if found else end]
            if not here.skip:
                here.parts.append(unescape(text) if "&" in text else text)
        if found is None:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            if opened[tag]:
                node = here
                while node.tag != tag:
                    node = node.parent
                here = leave(node)
            elif tag == "p":
                here.parts.append("\n")
            continue
        if tag in ("html", "body"):
            continue
        ends = ("p",) if tag in PARAGRAPH_ENDS else ENDS_OPEN.get(tag, ())
        node = here if here.tag in CAN_END or here.tag in SCOPES else here.above
        while ends and node.parent is not None and (node.tag in ends or node.tag not in SCOPES):
            if node.tag in ends:
                here = leave(node)
            node = node.above
        furniture = here.skip or is_furniture(tag, attributes, here.in_article)
        skip = furniture is True
        if tag in VOID:
            if tag in ("br", "hr") and not here.skip:
                here.parts.append("\n")
            continue
        if attributes.endswith("/") and tag == "svg":
            continue
        if tag in RAW:
            close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = close.end() if close else end
            continue
        node = Node(tag, here, skip, furniture is None)
        if not skip:
            here.parts.append(node)
        here = node
        opened[tag] += 1
    return root


def drop_furniture(root: Node) -> None:
    """Remove the doubtful elements, except those around the article.

    Doubtful elements divide the page into areas: the text outside links below each of them, and below the
    body, up to the next ones. The article is in the area with the most text in article and main elements,
    where each doubtful element around it counts against it, as comments can be articles too. If the page has
    hardly any such text, the article is in the area with the most text.
    """
    nodes = in_order(root)
    if not any(node.doubtful for node in nodes):
        return
    places = {root: (root, 0, False, False)}
    text, articles = Counter(), Counter()
    for node in nodes:
        if node is not root:
            area, depth, linked, inside = places[node.parent]
            if node.doubtful:
                area, depth = node, depth + 1
            places[node] = area, depth, linked or node.tag == "a", inside or node.tag in ("article", "main")
        area, depth, linked, inside = places[node]
        if not linked:
            chars = own_chars(node)
            text[area] += chars
            if inside:
                articles[area] += chars
    core = max(text, key=text.__getitem__, default=root)
    if articles:
        likely = max(articles, key=lambda area: articles[area] / 4 ** places[area][1])
        if articles[likely] * 10 >= text[core]:
            core = likely
    around = set()
    while core is not None:
        around.add(core)
        core = core.parent
    for node in nodes:
        node.parts = [part for part in node.parts if isinstance(part, str) or not part.doubtful or part in around]


def own_chars(node: Node) -> int:
    """Characters of a node's own text, without white space."""
    return sum(len("".join(part.split())) for part in node.parts if isinstance(part, str))


def in_order(root: Node) -> list[Node]:
    """All nodes of a subtree, parents before children."""
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children)
    return nodes


def measure(root: Node) -> list[Node]:
    """Count characters, tags and links below every node and set its composite density.

    The density is characters per tag, scaled down the more of the characters and tags are links.
    """
    nodes = in_order(root)
    for node in reversed(nodes):
        node.chars += own_chars(node)
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None:
            for name, more in (("chars", 0), ("tags", 1), ("link_chars", 0), ("link_tags", 0)):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name) + more)
    linked = root.link_chars / max(1, root.chars)
    for node in nodes:
        chars, tags = node.chars, max(1, node.tags)
        node.density = chars / tags
        if chars and linked:
            base = log(chars / max(1, chars - node.link_chars) * node.link_chars + linked * chars + e)
            links = chars / max(1, node.link_chars) * tags / max(1, node.link_tags)
            node.density *= log(links) / log(base) if links > 1 else 0
    return nodes


def main_node(root: Node) -> Node:
    """The element whose children's densities have the largest sum, widened along its path to the body.

    The least density on that path is the threshold: while a parent has another child with text at
    least that dense, the parent is the article's element. Titles and short sections are less dense, so
    the element is then widened further, see :func:`widened`.
    """
    nodes = measure(root)
    sums = [sum(child.density for child in node.children) for node in nodes]
    best = nodes[max(range(len(nodes)), key=sums.__getitem__)]
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    for at, node in enumerate(path[1:], 1):
        if any(child is not path[at - 1] and child.chars and child.density >= threshold for child in node.children):
            best = node
    return widened(best)


def widened(node: Node) -> Node:
    """The element around ``node`` that also holds the article's less dense parts.

    That is the outermost article element around it. Without one it is each parent, up to a main element, whose other
    text is mostly outside links. A parent with a heading of its own counts too, without the children
    that are mostly links.
    """
    around = [node]
    while around[-1].parent is not None:
        around.append(around[-1].parent)
    articles = [above for above in around if above.tag == "article"]
    if articles:
        return articles[-1]
    while (parent := node.parent) is not None and node.tag != "main":
        chars, links = parent.chars - node.chars, parent.link_chars - node.link_chars
        if links * 2 > chars:
            if not any(child.tag in HEADINGS and child.link_chars * 2 <= child.chars for child in parent.children if child.chars):
                break
            parent.parts = [part for part in parent.parts if isinstance(part, str) or part is node or part.link_chars * 2 <= part.chars]
        node = parent
    return node


def subtree_text(root: Node) -> str:
    """Text of a subtree: blocks in page order, with single spaces inside and between them."""
    out, todo = [], [root]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        elif part.tag in INLINE:
            todo.extend(reversed(part.parts))
        else:
            todo.extend(["\n", *reversed(part.parts), "\n"])
    return " ".join("".join(out).split())


def extract_text(html: str | None) -> str:
    """Main text of one page; empty for a null or empty page."""
    return subtree_text(main_node(parse(html))) if html else ""


def main_text(html):
    """Column with the main text of a column of pages."""

    @pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(extract_text, na_action=None)

    return extract(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page with its length in code points; one row per input row, whatever its html."""
    return (pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def run_extract_pages(spark, root: str) -> DataFrame:
    """Main text of all pages."""
    return extract_pages(read_table(spark, root, "pages"))
