"""Extract the main text of web pages: flat text blocks, classified by a decision tree.

A page is cut into flat blocks at its block-level tags.  Each block is described by its
number of words and its link density, those of the blocks before and after it, and where
it stands (inside an article, a heading, or a part marked as navigation, notice, advert or
comments).  A decision tree trained on a small labelled table of blocks keeps or drops it.

A class name such as ``sidebar`` marks a part beside the main text, but not if the part holds the page's first
article or, on a page without any, its first title or three quarters of its words: ``has-sidebar`` is then a
property of the page.

The table comes from page layouts made up for the purpose (``labelled_pages``), in which the
main blocks carry the attribute ``main``.  Each page is read once, in the task that reads it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import product

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from menulake.operators.shipping import ship_with_tasks
from menulake.sources.tables import read_table

ship_with_tasks(__name__)

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
SILENT_TAGS = frozenset("button canvas head iframe math noscript object option script select style svg template "
                        "textarea title".split())
ASIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
#: Words in class and id attributes that mark parts beside the main text.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer form login masthead menu modal nav navbar navigation newsletter notice popup promo promotion recommended "
    "related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
            "in_article", "aside", "heading")
NOWHERE = ("", False, False, False, False, False, ())


class _Blocks(HTMLParser):
    """Collects [text, words, linked words, in article, aside, heading, main, named parts] of each block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple] = []  # tag, in article, aside, silent, in link, main, parts around it named like ASIDE_NAMES
        self.named = 0
        self.around: dict[str, tuple[int, ...]] = {}  # the named parts that hold the first article and the first title
        self.blocks: list[list] = []
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            top = self.open[-1] if self.open else NOWHERE
            heading = any(re.fullmatch("h[1-6]", t[0]) for t in self.open[-3:])
            self.blocks.append([text, text.count(" ") + 1, self.linked, top[1], top[2], heading, top[5], top[6]])
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if self.open and self.open[-1][0] == "p" or tag == "p" and any(t[0] == "p" for t in self.open[-4:]):
                self.handle_endtag("p")  # a paragraph ends where the next block begins
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        _, article, aside, silent, link, main, parts = self.open[-1] if self.open else NOWHERE
        names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.findall("[a-z]+", v.lower())}
        if names & ASIDE_NAMES and tag not in ("html", "body"):
            parts = (*parts, self.named)
            self.named += 1
        if tag in ("article", "main"):
            article = True
            self.around.setdefault("article", parts)
        elif tag == "h1":
            self.around.setdefault("title", parts)
        self.open.append((tag, article, aside or tag in ASIDE_TAGS or tag == "header" and not article, silent or tag in SILENT_TAGS,
                          link or tag == "a", main or any(k == "main" for k, _ in attrs), parts))

    def beside(self) -> set[int]:
        """The named parts that do stand beside the main text."""
        if "article" in self.around:
            return set(range(self.named)) - set(self.around["article"])
        words: Counter[int] = Counter()
        for b in self.blocks:
            words.update(dict.fromkeys(b[7], b[1]))
        most = {part for part, n in words.items() if 4 * n > 3 * sum(b[1] for b in self.blocks)}
        return set(range(self.named)) - most - set(self.around.get("title", ()))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        for n in range(len(self.open) - 1, -1, -1):
            if self.open[n][0] == tag:
                del self.open[n:]
                break
            if tag not in BLOCK_TAGS and self.open[n][0] in BLOCK_TAGS:
                break  # an inline end tag closes nothing outside its block

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][3]:
            return
        self.parts.append(data)
        if self.open and self.open[-1][4]:
            self.linked += len(data.split())


def page_blocks(html: str) -> list[tuple[str, list[float], bool]]:
    """(text, features in the order of ``FEATURES``, marked as main) of each block of a page."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    b, beside = parser.blocks, parser.beside()
    size = [(0.0, 0.0), *((float(x[1]), min(1.0, x[2] / x[1])) for x in b), (0.0, 0.0)]
    return [(x[0], [*size[i + 1], *size[i], *size[i + 2], float(x[3]), float(x[4] or not beside.isdisjoint(x[7])), float(x[5])], bool(x[6]))
            for i, x in enumerate(b)]


def labelled_pages() -> list[str]:
    """Pages of common layouts, made up for training; ``main`` marks the elements to keep."""
    words = lambda n: " ".join(["word"] * n)
    link = '<a href="/">word word</a>'
    pages = []
    around = [
        ("<nav><ul>" + f"<li>{link}</li>" * 5 + "</ul></nav>", f"<footer>{words(9)}</footer>"),
        (f"<header><h1>{words(2)}</h1>{link}</header><div class=ad>{words(12)}</div>", f"<aside><p>{words(30)}</p></aside>"),
        (f"<div class='cookie notice'>{words(25)}</div>", f"<div id=comments><p>{words(40)}</p><p>{words(8)}</p></div>"),
        (f"<div>{link} {link} {link}</div>", f"<form>{words(6)}</form><div>{link}</div>"),
        (f"<ul><li>{link}</li><li>{link}</li></ul>", f"<div class=sidebar><h3>{words(2)}</h3><p>{words(20)}</p></div>"),
    ]
    for (before, after), holder, sizes in product(
            around, ("article", "main", "div", "section"), ((40, 3, 60), (1, 2, 4), (15, 80, 1), (150, 30, 30))):
        body = "".join(f"<p main>{words(n)}</p>" for n in sizes)
        if holder in ("article", "main"):  # adverts, links and comments also stand within articles
            body += f"<p main>{link}</p><div class=advert>{words(14)}</div><section class=comments><p>{words(22)}</p></section>"
            body += f"<ul><li main>{link} {words(2)}</li><li main>{link}</li><li main><a href='/'>{words(3)}</a> {words(2)}</li></ul>"
        pages.append(f"{before}<{holder}><h1 main>{words(6)}</h1>{body}</{holder}>{after}")
    pages += [f"<{holder}><p main>{words(n)}</p></{holder}>" for holder in ("article", "main") for n in (1, 2, 3, 6, 12, 40)]
    return pages


def train_tree(spark: SparkSession) -> list[tuple]:
    """Nodes of the fitted tree: (feature, threshold, left node, right node, keep); feature -1 is a leaf."""
    rows = [(float(main), Vectors.dense(x)) for page in labelled_pages() for _, x, main in page_blocks(page)]
    table = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=3, seed=1).fit(table)
    nodes: list[tuple] = []

    def add(node) -> int:
        at = len(nodes)
        nodes.append((-1, 0.0, 0, 0, node.prediction() > 0.5))
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            nodes[at] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()), False)
        return at

    add(model._call_java("rootNode"))
    return nodes


def main_text(html: str | None, tree: list[tuple]) -> str:
    """The blocks that the tree keeps, joined by newlines; empty for NULL or a page without main text."""
    kept = []
    for text, x, _ in page_blocks(html or ""):
        node = tree[0]
        while node[0] >= 0:
            node = tree[node[2] if x[node[0]] <= node[1] else node[3]]
        if node[4]:
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """(columns ``keep``, text, n_chars) of every page; repeated rows stay, other columns are left out."""
    tree = train_tree(pages.sparkSession)
    chosen = pages.select(*keep, pages[html].alias("_html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                part = whole.slice(at, 500)
                texts = [main_text(h.as_py(), tree) for h in part.column(len(keep))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=[*keep, "text", "n_chars"])

    fields = ", ".join(f"`{k}` {pages.schema[k].dataType.simpleString()}" for k in keep)
    return chosen.mapInArrow(run, f"{fields}, text string, n_chars long")


def page_main_text(spark: SparkSession, lake: str) -> DataFrame:
    """The main text of every stored web page, without menus, notices, adverts, forms and comments."""
    return extract_main_text(read_table(spark, lake, "pages"))
