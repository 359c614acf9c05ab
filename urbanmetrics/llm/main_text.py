"""Main text of web pages by a tree-structured graphical model.

Every element of a page is a node that is content or not.  Potentials connect
each node with its parent and with its own features: tag, words of its class and
id, and how much of its text are links.  Sum-product messages pass from the
leaves to the root and back and give each element's marginal probability; the
text of the elements that are more likely content than not is the result.  The
potentials are counted on labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from urbanmetrics.llm.labelled_pages import LABELLED_PAGES
from urbanmetrics.llm.storage import free_names
from urbanmetrics.session import ship_package

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)|"
                    r"<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)(?:>|\Z)", re.S)
_MARKS = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time "
                    "tt u var wbr del ins label".split())
_HIDDEN = frozenset("script style template title head noscript iframe textarea select option button form svg".split())
#: Elements that end an open element of the listed kinds when they begin.
_CLOSES = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"},
           "dd": {"dt", "dd"}, "option": {"option"}, "body": {"head"}}
_SCOPES = frozenset("ul ol table dl select div article section main".split())
#: Nodes of text that lies outside every element, with the inline elements in it: in a bare page, and after a page's end.
_LOOSE = ("loose-text", "trailing-text")


@dataclass
class Page:
    """Elements in page order: parent (-1 for the root), tag and attributes; text parts as (element, text)."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["#page"])
    attributes: list[str] = field(default_factory=lambda: [""])
    parts: list[tuple[int, str]] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Elements and texts of a page; unclosed, stray and broken-off tags are tolerated."""
    page, open_, at = Page(), [0], 0
    add = page.parts.append

    def begin(tag: str, attributes: str = "") -> None:
        page.parents.append(open_[-1])
        page.tags.append(tag)
        page.attributes.append(attributes)

    def begin_loose() -> None:
        begin(_LOOSE[page.tags[1:2] in (["html"], ["body"])])
        open_.append(len(page.tags) - 1)

    while at < len(source):
        match = _TOKEN.search(source, at)
        text = source[at:match.start() if match else len(source)]
        if text:
            if len(open_) == 1 and not text.isspace():
                begin_loose()
            add((open_[-1], html.unescape(text)))
        if not match:
            break
        at, name = match.end(), match[2] and match[2].lower()
        if not name:
            continue
        if name not in _INLINE:
            add((open_[-1], " "))
        if match[1]:
            for k in range(len(open_) - 1, 0, -1):
                if page.tags[open_[k]] == name:
                    del open_[k:]
                    break
            continue
        if name not in _INLINE and page.tags[open_[-1]] in ("p", *_LOOSE):
            open_.pop()
        for k in range(len(open_) - 1, 0, -1):
            tag = page.tags[open_[k]]
            if tag in _CLOSES.get(name, ()):
                del open_[k:]
                break
            if tag in _SCOPES:
                break
        if name in _VOID:
            continue
        if len(open_) == 1 and name in _INLINE:
            begin_loose()
        begin(name, match[3])
        if name in _RAW:
            end = re.compile(f"</{name}", re.I).search(source, at)
            stop = end.start() if end else len(source)
            add((len(page.tags) - 1, source[at:stop]))
            close = source.find(">", stop)
            at = close + 1 if close >= 0 else len(source)
        elif not match[3].endswith("/"):
            open_.append(len(page.tags) - 1)
    return page


def node_features(page: Page) -> list[tuple[str, ...]]:
    """Tag, class and id words, and share of linked text of each element."""
    size, linked = np.zeros(len(page.tags)), np.zeros(len(page.tags))
    for node, text in page.parts:
        size[node] += len(text.strip())
    for node in range(len(page.tags) - 1, 0, -1):
        if page.tags[node] == "a":
            linked[node] = size[node]
        size[page.parents[node]] += size[node]
        linked[page.parents[node]] += linked[node]
    links = np.where(size > 0, np.minimum(linked / np.maximum(size, 1) * 3, 2), 3).astype(int).tolist()
    found = []
    for tag, attributes, share in zip(page.tags, page.attributes, links):
        names = [a or b or c for key, a, b, c in _MARKS.findall(attributes) if key.lower() in ("class", "id", "role")] \
            if attributes else []
        words = {w for name in names for w in re.findall(r"[a-z]+", name.lower())}
        found.append((f"tag {tag}", f"links {share}", *(f"name {w.removesuffix('s')}" for w in sorted(words))))
    return found


@dataclass
class TreeModel:
    """Log-odds of content for each feature, and log-potentials of (parent, child) labels."""

    features: dict[str, float]
    edges: np.ndarray


def _labels(page: Page) -> list[int]:
    labels = [0]
    for parent, attributes in zip(page.parents[1:], page.attributes[1:]):
        marks = {m[0] for m in _MARKS.findall(attributes)}
        labels.append(1 if "keep" in marks else 0 if "drop" in marks else labels[parent])
    return labels


def fit_tree_model(labelled: Iterable[str] = LABELLED_PAGES, smoothing: float = 0.1) -> TreeModel:
    """Count potentials on pages whose elements are marked with ``keep`` and ``drop``."""
    seen: dict[str, Counter] = defaultdict(Counter)
    edges, totals = np.full((2, 2), smoothing), np.full(2, smoothing)
    for source in labelled:
        page = parse_page(source)
        labels = _labels(page)
        for label, features in zip(labels, node_features(page)):
            totals[label] += 1
            for name in features:
                seen[name][label] += 1
        for label, parent in zip(labels[1:], page.parents[1:]):
            if parent:
                edges[labels[parent], label] += 1
    odds = {name: float(np.log((n[1] + smoothing) / (totals[1] + 2 * smoothing))
                        - np.log((n[0] + smoothing) / (totals[0] + 2 * smoothing))) for name, n in seen.items()}
    return TreeModel(odds, np.log(edges / edges.sum(axis=1, keepdims=True)))


def content_marginals(page: Page, model: TreeModel) -> np.ndarray:
    """Probability that each element is content, by messages up to the root and back down.

    The root is no content, and says nothing about the elements right below it.
    """
    size = len(page.tags)
    own = np.zeros((size, 2))
    own[:, 1] = [sum(model.features.get(name, 0.0) for name in features) for features in node_features(page)]
    own[0, 1] = -20.0
    edges, parents = model.edges.tolist(), page.parents
    belief, up = own.tolist(), [(0.0, 0.0)] * size

    def add(a: float, b: float) -> float:
        high, low = (a, b) if a > b else (b, a)
        return high + np.log1p(np.exp(low - high)) if high - low < 30 else high

    for node in range(size - 1, 0, -1):
        no, yes = belief[node]
        up[node] = (add(edges[0][0] + no, edges[0][1] + yes), add(edges[1][0] + no, edges[1][1] + yes))
        parent = belief[parents[node]]
        parent[0] += up[node][0]
        parent[1] += up[node][1]
    for node in range(1, size):
        if parents[node]:
            no, yes = (b - u for b, u in zip(belief[parents[node]], up[node]))
            belief[node][0] += add(no + edges[0][0], yes + edges[1][0])
            belief[node][1] += add(no + edges[0][1], yes + edges[1][1])
        high = max(belief[node])
        belief[node] = [belief[node][0] - high, belief[node][1] - high]
    ends = np.array(belief)
    return 1 / (1 + np.exp(np.clip(ends[:, 0] - ends[:, 1], -30, 30)))


def main_text(source: str, model: TreeModel) -> str:
    """The text of all content elements, white space as one space; scripts, styles and forms never count."""
    page = parse_page(source)
    content = (content_marginals(page, model) > 0.5).tolist()
    hidden = [False] * len(content)
    for node in range(1, len(content)):
        tag = page.tags[node]
        hidden[node] = tag in _HIDDEN or hidden[page.parents[node]]
        if hidden[node]:
            content[node] = False
        elif tag in _INLINE and page.parents[node]:
            content[node] = content[page.parents[node]]
    return " ".join("".join(text if content[node] else " " if text == " " else "" for node, text in page.parts).split())


def extract_main_text(pages: DataFrame, model: TreeModel, html_col: str = "html") -> DataFrame:
    """``pages`` with the page's source replaced by the column ``text``.

    A missing or empty page has an empty text.  Whole pages are read, and broken
    markup is tolerated.  Repeated pages are handled one by one, and an empty
    table gives an empty result.  If the name is taken, the column is called
    ``text_``.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text(source.as_py() or "", model) for source in part.column(html_col)]
                rest = part.drop_columns([html_col])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.string())],
                                                 names=[*rest.schema.names, added])

    fields = [f for f in pages.schema.fields if f.name != html_col]
    added, = free_names([f.name for f in fields], "text")
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
    return pages.mapInArrow(run, ", ".join([*kinds, f"`{added}` string"]))
