"""Main text of web pages by inference on the element tree.

Every block element is a node with two states, main text or not.  Its own
looks (tag, names in class and id, length, links) weigh for one state, and a
table of potentials ties it to its parent's state.  Messages passed up and
down the tree (sum-product) give each node's marginal probability, so a plain
paragraph follows the article or the comment section around it.  Both sets of
weights are trained from labelled pages.
"""

from __future__ import annotations

import dataclasses
import functools
import html
import math
import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|$)|'[^']*(?:'|$))*)>?|<[!?][^>]*>?", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_LABEL = re.compile(r'\bdata-main="([01])"')
_WORD = re.compile(r"[a-z]+")
# Elements without text of their own, elements inside a line, and elements that end one of their own kind.
_SKIPPED = set("script style noscript template svg iframe title textarea select button object canvas math".split())
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_NESTING = {"template", "svg", "select", "object", "canvas", "math"}  # the other skipped ones end at the first end tag
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_SIBLINGS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "p": {"p"}}
# Parts around the main text, and what a form holds only if it wraps a whole page.
_AROUND = {"nav", "header", "footer", "aside", "form"}
_WHOLE_PAGE = {"article", "main", "h1"}


@dataclasses.dataclass
class Node:
    """A block element: its parent's number, tag, names, training label and amounts of text."""

    parent: int
    tag: str
    names: str = ""
    label: int = 0
    characters: int = 0
    linked: int = 0
    sentences: int = 0

    def features(self) -> list[str]:
        found = [f"tag {self.tag}", *{f"name {w}" for w in _WORD.findall(self.names)}]
        if self.characters:
            found.append(f"length {min(self.characters, 999).bit_length()}")
            found.append(f"links {4 * self.linked // self.characters}")
            found.append(f"sentences {min(self.sentences, 3)}")
        return found


def _ends(page: str, name: str) -> dict[int, int]:
    """Where skipped elements of a name end, by the end of their start tag; those without an end tag are left out."""
    opened, ends = [], {}
    for tag in re.finditer(rf"<(/?){name}(?=[\s/>])((?:[^>\"']|\"[^\"]*(?:\"|$)|'[^']*(?:'|$))*)>?", page, re.I):
        if not tag[1]:
            if name in ("svg", "math") and tag[2].endswith("/"):
                ends[tag.end()] = tag.end()
            else:
                opened.append(tag.end())
        elif name in _NESTING:
            if opened:
                ends[opened.pop()] = tag.end()
        else:
            ends.update(dict.fromkeys(opened, tag.end()))
            opened.clear()
    return ends


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements in page order, each after its parent, and the lines of text with their nodes."""
    nodes, lines = [Node(-1, "page")], []
    stack, run, links, at = [0], [], 0, 0
    opened: Counter[str] = Counter()  # block elements on the stack, by tag
    ends: dict[str, dict[int, int]] = {}

    def finish_line() -> None:
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            node = nodes[stack[-1]]
            node.characters += len(text)
            node.sentences += text.count(". ") + text.endswith((".", "!", "?"))
            lines.append((stack[-1], text))

    def add_text(text: str) -> None:
        text = html.unescape(text) if "&" in text else text
        run.append(text)
        if links:
            nodes[stack[-1]].linked += len(text.strip())

    while tag := _TAG.search(page, at):
        if tag.start() > at:
            add_text(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _SKIPPED:
            if tag[1]:
                continue
            if name in ("script", "style"):  # their contents are never text, even without an end
                end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
            else:
                if name not in ends:
                    ends[name] = _ends(page, name)
                at = ends[name].get(at, at)
        elif name == "br":
            run.append(" ")
        elif name == "a":
            links = 0 if tag[1] else 1
        elif name in _INLINE or name in _VOID and name != "hr" or name == "head":
            continue  # what belongs in a head has no text, and anything else begins the body
        elif tag[1]:
            finish_line()
            left = opened[name] - 1
            while left >= 0 and opened[name] > left:
                opened[nodes[stack.pop()].tag] -= 1
        else:
            finish_line()
            links = 0
            if nodes[stack[-1]].tag == "p" or nodes[stack[-1]].tag in _SIBLINGS.get(name, ()):
                while len(stack) > 1 and (nodes[stack[-1]].tag == "p" or nodes[stack[-1]].tag in _SIBLINGS.get(name, ())):
                    opened[nodes[stack.pop()].tag] -= 1
            if name != "hr":
                label = _LABEL.search(tag[3])
                names = " ".join(m[2].lower() for m in _NAMES.finditer(tag[3])) if tag[3] else ""
                nodes.append(Node(stack[-1], name, names, int(label[1]) if label else nodes[stack[-1]].label))
                stack.append(len(nodes) - 1)
                opened[name] += 1
    add_text(page[at:])
    finish_line()
    return nodes, lines


def _in_forms(nodes: list[Node]) -> list[bool]:
    """Whether each node lies in a form; forms around a whole page don't count."""
    wraps = [node.tag in _WHOLE_PAGE for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
        wraps[nodes[i].parent] |= wraps[i]
    inside = [False]
    for node, wrap in zip(nodes[1:], wraps[1:]):
        inside.append(inside[node.parent] or node.tag == "form" and not wrap)
    return inside


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


@dataclasses.dataclass
class TreeModel:
    """Log-odds of features for main text, and log potentials by state of parent and child."""

    weights: dict[str, float]
    bias: float
    ties: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Log-odds of every node being main text, given the whole tree."""
        (t00, t01), (t10, t11) = self.ties
        weight = self.weights.get
        odds = [self.bias + sum([weight(f, 0.0) for f in n.features()]) for n in nodes]
        up = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
            up[i] = _log_sum(t11 + odds[i], t10) - _log_sum(t01 + odds[i], t00)
            odds[nodes[i].parent] += up[i]
        for i in range(1, len(nodes)):
            rest = odds[nodes[i].parent] - up[i]
            odds[i] += _log_sum(t11 + rest, t01) - _log_sum(t10 + rest, t00)
        return odds

    def text(self, page: str | None) -> str:
        """Lines of a page's main text, joined by line feeds."""
        nodes, lines = parse(page or "")
        if not lines:
            return ""
        odds, in_form = self.marginals(nodes), _in_forms(nodes)
        found = [line for node, line in lines if odds[node] > 0 and not in_form[node]]
        if not found:  # a plain page, whose few elements tell nothing: all but what looks like a part around the text
            around = self._around(nodes)
            found = [line for node, line in lines if not around[node] and not in_form[node]]
        return "\n".join(found)

    def _around(self, nodes: list[Node]) -> list[bool]:
        """Whether each node lies in an element whose tag or names speak against main text."""
        around = [False]
        for node in nodes[1:]:
            names = sum(self.weights.get(f"name {w}", 0.0) for w in set(_WORD.findall(node.names)))
            around.append(around[node.parent] or node.tag in _AROUND or names < 0)
        return around


def train(pages: list[str], steps: int = 12, ridge: float = 0.5) -> TreeModel:
    """Fit feature weights by logistic regression and potentials by counting, on pages whose
    elements say `data-main="1"` or `data-main="0"` (inherited by what they hold; 0 above them)."""
    rows, labels, counts = [], [], np.ones((2, 2))
    for page in pages:
        nodes, _ = parse(page)
        for node in nodes[1:]:
            rows.append(node.features())
            labels.append(node.label)
            counts[nodes[node.parent].label, node.label] += 1
    names = sorted({f for row in rows for f in row})
    place = {f: i for i, f in enumerate(names)}
    present = np.zeros((len(rows), len(names) + 1))
    present[:, -1] = 1
    for i, row in enumerate(rows):
        present[i, [place[f] for f in row]] = 1
    target, weights = np.array(labels), np.zeros(len(names) + 1)
    for _ in range(steps):  # Newton's method
        likely = 1 / (1 + np.exp(-np.clip(present @ weights, -30, 30)))
        slope = present.T @ (target - likely) - ridge * weights
        curve = (present * (likely * (1 - likely))[:, None]).T @ present + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    *weights, bias = weights.tolist()
    ties = np.log(counts / counts.sum(1, keepdims=True) / (counts.sum(0) / counts.sum()))
    return TreeModel(dict(zip(names, weights)), bias, tuple(map(tuple, ties.tolist())))


# Names under which sites keep their main text and everything around it.
MAIN_PARTS = """article main div.content div.post-body div.entry-content section.story div.article-text td.text
div#main-content article.post div.body section.article""".split()
OTHER_PARTS = """nav nav.menu ul.breadcrumbs header header.site-header div.header footer div.footer aside aside.sidebar div.sidebar
div.ad div.advert div.ads div.banner div.sponsored div.cookie-notice div.consent div.notice div.alert form form.search div.newsletter
div.subscribe section.comments div.comments div.comment ol.comment-list div#disqus-comments div.related div.share div.social
div.promo div.popup div.modal div.widget ul.menu div.nav div.login""".split()


def labelled_pages(count: int = 400, seed: int = 1) -> list[str]:
    """Training pages in varied layouts, with their main text and other parts marked."""
    draw = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(draw.choices("aeioubdklmnrst", k=draw.randint(2, 9))) for _ in range(draw.randint(low, high)))

    def part(kind: str, label: int, inner: str) -> str:
        tag, mark, name = re.fullmatch(r"(\w+)([.#]?)(.*)", kind).groups()
        attribute = f' {"class" if mark == "." else "id"}="{name}"' if mark else ""
        return f'<{tag}{attribute} data-main="{label}">{inner}</{tag}>'

    def prose(low: int, high: int) -> str:
        inside = []
        for _ in range(draw.randint(low, high)):
            tag = draw.choices(["p", "h2", "li", "blockquote", "div", "pre", "td"], [12, 2, 2, 1, 1, 0.5, 0.5])[0]
            text = words(1, 6) if tag == "h2" else words(1, 60) + draw.choice([".", ".", "?", ""])
            inside.append(f"<{tag}>{text}</{tag}>")
        return "".join(inside)

    def other(kind: str) -> str:
        if "comment" in kind or draw.random() < 0.3:
            return part(kind, 0, prose(1, 4) if draw.random() < 0.7 else words(2, 30) + ".")
        if draw.random() < 0.3:
            return part(kind, 0, words(1, 15) + draw.choice(["", "."]))
        return part(kind, 0, "<ul>" + "".join(f'<li><a href="/">{words(1, 3)}</a></li>' for _ in range(draw.randint(2, 7))) + "</ul>")

    pages = []
    for _ in range(count):
        inside = f"<h1>{words(2, 12)}</h1>" + prose(1, 8)
        if draw.random() < 0.3:
            inside += other(draw.choice(OTHER_PARTS))
        around = [other(k) for k in draw.choices(OTHER_PARTS, k=draw.randint(0, 6))]
        main = part(draw.choice(MAIN_PARTS), 1, inside)
        if draw.random() < 0.25:  # main text without an element around it
            main = re.sub(r"<(h1|p|h2|li|blockquote|div|pre|td)>", r'<\1 data-main="1">', prose(1, 8))
        around.insert(draw.randint(0, len(around)), main)
        body = "".join(around)
        pages.append(f"<html><body>{f'<div>{body}</div>' if draw.random() < 0.3 else body}</body></html>")
    return pages


@functools.lru_cache(maxsize=1)
def default_model() -> TreeModel:
    return train(labelled_pages())


def extract(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """Per page: page_id, url, text and n_chars.

    A null or text-free page has an empty text.  Null or repeated ids keep
    their rows; other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([shared.value.text(page.as_py()) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    columns = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(run, f"page_id {id_type}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet"))
