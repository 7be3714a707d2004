"""Main text of web pages, found through wrappers inferred from the pages of each host.

Pages of one host are mostly made by one template. A wrapper is that template as a
regular expression without unions: a tree of elements whose children may be optional or
repeated and whose text is a slot. It starts as the first page; every further page is
aligned with it, and mismatches become optional or repeated groups. Text amounts gathered
in the slots show which element holds the article. Each task aligns its own pages and
keeps one wrapper per host; the tasks' wrappers are then aligned with one another, so a
host that holds most pages is learnt by all tasks.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter, deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.llm.words import slices, stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|math)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[a-zA-Z/!?][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
HIDDEN = re.compile(r"\shidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)

#: Elements that stand on lines of their own; all others are part of the running text.
BLOCKS = set("address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 head header html legend li main menu nav ol optgroup option p pre search "
             "section select summary table tbody td tfoot th thead title tr ul".split())
BREAKS = {"br", "hr"}
#: Elements that end when another of the named ones begins.
ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
        "th": {"td", "th", "tr"}, "option": {"option", "optgroup"}, "head": {"body"}}
#: Elements and words of class, id or role that mark text around an article.
AROUND = {"nav", "footer", "aside", "form", "head", "title", "button", "select", "dialog", "menu", "search"}
AROUND_WORDS = set("ad ads advert advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice "
                   "notices alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar aside widget "
                   "footer header masthead comment comments respond reply disqus share sharing social related recommended "
                   "newsletter subscribe signup login search pagination pager toolbar contentinfo complementary dialog".split())
#: Elements and words that mark the article itself.
ARTICLE = {"article", "main"}
ARTICLE_WORDS = {"main", "article", "content", "post", "entry", "story", "text", "body"}
KNOWN_WORDS = AROUND_WORDS | ARTICLE_WORDS
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: The host in an address.
HOST = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
#: A host's wrappers are first merged in up to this many groups, then with one another.
MERGE_GROUPS = 64


@dataclass
class Node:
    """An element of a page or wrapper. parts of a page: text and elements in order."""

    name: str
    parts: list[str | Node] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    chars: int = 0

    @property
    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


def signature(name: str, attributes: str) -> str:
    """The element's name with its class, id and role words, without numbers, such as div.post.content.

    Many ids are made from a heading or name one passage, so an id counts only if all its
    words are known ones, and never on a heading.
    """
    words = []
    for kind, value in ATTRIBUTE.findall(attributes):
        found = [w.lower() for w in re.split(r"[^a-zA-Z]+", value) if w]
        if kind.lower() != "id" or (name not in HEADINGS and KNOWN_WORDS.issuperset(found)):
            words += found
    return ".".join([name, *dict.fromkeys(words)])


def parse(page: str) -> Node:
    """The page's block elements as a tree; markup that is broken or cut off ends where it must."""
    root = Node("")
    stack, names = [root], [""]
    opened: Counter[str] = Counter()
    for m in TOKEN.finditer(page):
        name = (m["name"] or "").lower()
        if m["text"]:
            stack[-1].parts.append(m["text"])
        elif name in BREAKS:
            stack[-1].parts.append(" ")
        elif name not in BLOCKS:
            continue
        elif m["close"]:
            while opened[name]:
                stack.pop()
                ended = names.pop()
                opened[ended] -= 1
                if ended == name:
                    break
        else:
            while name in ENDS.get(names[-1], ()):
                stack.pop()
                opened[names.pop()] -= 1
            attributes = m["attributes"] or ""
            node = Node(f"{name}.hidden" if HIDDEN.search(attributes) else signature(name, attributes) if attributes else name)
            stack[-1].parts.append(node)
            if not attributes.endswith("/"):
                stack.append(node)
                names.append(name)
                opened[name] += 1
    return root


def elements(root: Node) -> list[Node]:
    """All elements of a tree, parents before their children. Trees may be nested too deeply for recursion."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting.extend(reversed(node.children))
    return found


def is_around(node: Node, inside: bool) -> bool:
    """Whether an element holds menus, notices, comments and the like; inside: within the article."""
    name, *words = node.name.split(".")
    if name in AROUND or "hidden" in words:
        return True
    if name in ARTICLE or name in ("html", "body"):
        return False
    if name == "header" and not inside:
        return True
    return bool(AROUND_WORDS & set(words)) and not (inside and words == ["header"])


def template(page: Node) -> Node:
    """A page as a wrapper: text amounts instead of text, and repeated groups of children folded."""
    made: dict[int, Node] = {}
    for node in reversed(elements(page)):
        made[id(node)] = Node(node.name, fold([made.pop(id(c)) for c in node.children], align),
                              chars=sum(len(p.strip()) for p in node.parts if isinstance(p, str)))
    return made[id(page)]


def fold(children: list[Node], meet: Callable[[Node, Node], Node], longest: int = 3) -> list[Node]:
    """Merge groups of up to longest children that follow themselves into one repeated group."""
    for size in range(1, longest + 1):
        out: list[Node] = []
        for child in children:
            out.append(child)
            while len(out) >= 2 * size and [c.name for c in out[-size:]] == [c.name for c in out[-2 * size:-size]]:
                for a, b in zip(out[-2 * size:-size], out[-size:], strict=True):
                    meet(a, b).repeated = True
                del out[-size:]
        children = out
    return children


def align(wrapper: Node, other: Node) -> Node:
    """Extend a wrapper so that it also matches another one of the same element."""
    waiting: deque[tuple[Node, Node]] = deque()

    def meet(ours: Node, theirs: Node) -> Node:
        """Count two elements as one; their children follow in the order of such calls."""
        ours.chars += theirs.chars
        ours.optional |= theirs.optional
        ours.repeated |= theirs.repeated
        waiting.append((ours, theirs))
        return ours

    meet(wrapper, other)
    while waiting:
        node, another = waiting.popleft()
        ours, theirs = node.children, another.children
        names, other_names = [c.name for c in ours], [c.name for c in theirs]
        if names == other_names:
            for a, b in zip(ours, theirs, strict=True):
                meet(a, b)
            continue
        parts: list[Node] = []
        for kind, a, b, c, d in SequenceMatcher(None, names, other_names, autojunk=False).get_opcodes():
            if kind == "equal":
                parts += [meet(x, y) for x, y in zip(ours[a:b], theirs[c:d], strict=True)]
                continue
            for child in ours[a:b] + theirs[c:d]:
                child.optional = True
                same = next((p for p in parts if p.name == child.name and p.optional), None)
                if same:  # the same element at another place: one optional, repeated group
                    meet(same, child).repeated = True
                else:
                    parts.append(child)
        node.parts = fold(parts, meet)
    return wrapper


def to_json(wrapper: Node) -> str:
    """The elements, parents first, each with the number of its children."""
    return json.dumps([[n.name, n.optional, n.repeated, n.chars, len(n.parts)] for n in elements(wrapper)], separators=(",", ":"))


def from_json(text: str) -> Node:
    built: list[Node] = []
    for name, optional, repeated, chars, count in reversed(json.loads(text)):
        built.append(Node(name, [built.pop() for _ in range(count)], optional, repeated, chars))
    return built[0]


def expression(wrapper: Node) -> str:
    """The wrapper as a readable regular expression."""
    marks = {(0, 0): "", (1, 0): "?", (0, 1): "+", (1, 1): "*"}
    texts: dict[int, str] = {}
    for node in reversed(elements(wrapper)):
        inner = " ".join((["#text"] if node.chars else []) + [texts.pop(id(c)) for c in node.children])
        texts[id(node)] = (f"{node.name}({inner})" if inner else node.name) + marks[(node.optional, node.repeated)]
    return texts[id(wrapper)]


def article_path(wrapper: Node) -> list[str]:
    """Names of the elements from the top down to the one that holds the article."""
    nodes, parents, insides = [wrapper], [-1], [False]
    for at, node in enumerate(nodes):  # grows: children follow their parents
        insides[at] |= node.name.split(".")[0] in ARTICLE
        found = [c for c in node.children if not is_around(c, insides[at])]
        nodes += found
        parents += [at] * len(found)
        insides += [insides[at]] * len(found)
    totals = [n.chars for n in nodes]
    for at in range(len(nodes) - 1, 0, -1):
        totals[parents[at]] += totals[at]
    whole = totals[0]

    depths = [0] * len(nodes)
    marked: list[tuple[int, int, int]] = []
    for at, node in enumerate(nodes[1:], 1):
        if depths[parents[at]] < 0 or is_around(node, False) or not totals[at]:
            depths[at] = -1
            continue
        depths[at] = depths[parents[at]] + 1
        name, *words = node.name.split(".")
        if name in ARTICLE or "main" in words:
            marked.append((totals[at], depths[at], at))

    def path_to(at: int) -> list[str]:
        path = []
        while at:
            path.append(nodes[at].name)
            at = parents[at]
        return path[::-1]

    if marked:
        most = max(marked)[:2]
        if 3 * most[0] >= whole:
            return max(path_to(m[2]) for m in marked if m[:2] == most)
    amounts = {id(n): total for n, total in zip(nodes, totals, strict=True)}
    path, node = [], wrapper
    while True:  # down to the last element that still holds nearly all of the text
        child = max((c for c in node.children if not is_around(c, False)), key=lambda c: amounts[id(c)], default=None)
        if child is None or 10 * amounts[id(child)] < 9 * whole or child.name.split(".")[0] in ("p", "pre"):
            return path
        if child.repeated and not ARTICLE_WORDS & set(child.name.split(".")):
            return path
        path.append(child.name)
        node = child


def article_text(page: Node, path: list[str]) -> str | None:
    """Text of the page below the path, or None when the page has no such element."""
    nodes = [page]
    for name in path:
        nodes = [c for n in nodes for c in n.children if c.name == name]
    if not nodes:
        return None
    blocks: list[str] = []
    for node in nodes:
        run: list[str] = []
        waiting = [iter(node.parts)]
        while waiting:
            part = next(waiting[-1], None)
            if isinstance(part, str):
                run.append(part)
                continue
            blocks.append("".join(run))
            run = []
            if part is None:
                waiting.pop()
            elif not is_around(part, True):
                waiting.append(iter(part.parts))
    return " ".join(" ".join(map(html.unescape, blocks)).split())


def host_of(url: Column) -> Column:
    """The lower-case host of an address, empty without one."""
    return F.lower(F.coalesce(F.regexp_extract(url, HOST, 1), F.lit("")))


def infer_wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """One row per host: host and wrapper, as JSON. Pages without an address share the host ''."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Node] = {}
        for batch in batches:
            for host, text in zip(batch.column("host").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if text:
                    tree = template(parse(text))
                    found[host] = align(found[host], tree) if host in found else tree
        yield pa.RecordBatch.from_pydict({"host": pa.array(list(found), pa.string()),
                                          "wrapper": pa.array(map(to_json, found.values()), pa.string())})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        first, *rest = map(from_json, sorted(rows["wrapper"]))
        for other in rest:
            align(first, other)
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [to_json(first)]})

    schema = "host string, wrapper string"
    learnt = pages.select(host_of(F.col(url)).alias("host"), F.col(page).alias("text")).mapInArrow(learn, schema) \
        .withColumn("part", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
    return learnt.groupBy("host", "part").applyInPandas(merge, schema).groupBy("host").applyInPandas(merge, schema)


def extract_articles(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One row per row of pages: key, url, text and n_chars.

    text is the article without menus, headers, footers, notices, adverts, forms, scripts
    and comments: character references decoded, white space as single spaces, blocks
    joined by a space. Null, empty and unreadable pages give an empty text. A page that
    lacks the element in which its host keeps articles is judged by its own template.
    Elements may be nested to any depth. Reader comments are known by their class, id or
    role; where none of these names them, they stay.
    """
    path = F.udf(lambda wrapper: article_path(from_json(wrapper)), "array<string>")
    paths = stored(infer_wrappers(pages, url, page).select("host", path("wrapper").alias("path")), "page-wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = []
                for source, place in zip(part.column("text").to_pylist(), part.column("path").to_pylist(), strict=True):
                    tree = parse(source or "")
                    text = article_text(tree, place) if place is not None else None
                    texts.append(text or article_text(tree, article_path(template(tree))) or "")
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], names=["key", "url", "text", "n_chars"])

    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).alias("text"),
                        host_of(F.col(url)).alias("host")).join(paths, "host", "left").drop("host")
    schema = T.StructType([rows.schema["key"], rows.schema["url"], T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType())])
    return rows.mapInArrow(extract, schema).withColumnRenamed("key", key).withColumnRenamed("url", url)
