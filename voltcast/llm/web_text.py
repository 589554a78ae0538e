"""Main text of web pages: boosted trees over the nodes of a page, decoded from the top down.

Every element is described by its tag, the words of its attributes, its depth, how much text and how
many links it holds, and its siblings. Boosted trees, fitted on pages whose markup tells where the
article is, score the elements. An element can be kept only inside kept ones, and the best such
choice is found from the leaves upwards, so no decision contradicts another one above or below it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import hashed_sample, read

#: Pages that the trees are fitted on at most.
SAMPLE = 500
#: Words in class, id and role of elements that hold no article, and of those that do.
ASIDE_WORDS = frozenset("""ad ads advert advertisement alert banner breadcrumb comment comments complementary consent cookie
cookies disclaimer discussion disqus footer form header login menu modal nav navbar navigation newsletter notice pagination
popup promo related replies respond search share sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
ARTICLE_WORDS = frozenset("article body content entry main page post story text".split())
ASIDE_TAGS = frozenset(("aside", "button", "dialog", "footer", "form", "header", "menu", "nav"))
_SKIPPED = frozenset(("head", "iframe", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title"))
_VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
_INLINE = frozenset(("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup "
                     "time tt u var").split())
#: Elements that an opening tag of the same kind ends.
_ENDED_BY = {"p": frozenset(("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                             "menu nav ol p pre section table ul").split()),
             "li": frozenset(("li",)), "tr": frozenset(("tr",)), "td": frozenset(("td", "th", "tr")),
             "th": frozenset(("td", "th", "tr")), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")),
             "option": frozenset(("option",))}
#: Elements that may stand in a head; any other one ends it, as text does.
_IN_HEAD = frozenset(("base", "head", "html", "link", "meta", "noscript", "script", "style", "template", "title"))
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"[\x20\x09-\x0D]+")


class Page(HTMLParser):
    """Elements of a page in order, and its text in runs that belong to one element each."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.words, self.runs = ["html"], [-1], [frozenset()], []
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.skipped = self.loose = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1][0] == "head" and tag not in _IN_HEAD:
            self.handle_endtag("head")
        if tag in _VOID:
            if tag in ("br", "hr"):
                self.runs.append((self.open[-1][1], " "))
            return
        if tag in ("html", "body") or self.skipped and tag not in _SKIPPED:
            return
        if tag in _SKIPPED:
            self.skipped += 1
            self.open.append((tag, self.open[-1][1]))
            return
        for i in range(len(self.open) - 1, 0, -1):
            if tag in _ENDED_BY.get(self.open[i][0], ()):
                del self.open[i:]
                break
            if self.open[i][0] not in _INLINE:
                break
        node = self.open[-1][1]
        if tag not in _INLINE:
            words = frozenset(_WORD.findall(" ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()))
            self.loose = 0
            node = self.added(tag, node, words)
            self.runs.append((node, " "))
        elif tag == "a":
            self.runs.append((node, None))
        self.open.append((tag, node))

    def added(self, tag: str, parent: int, words: frozenset[str] = frozenset()) -> int:
        """Number of a new element."""
        self.tags.append(tag)
        self.parents.append(parent)
        self.words.append(words)
        return len(self.tags) - 1

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.skipped -= sum(t in _SKIPPED for t, _ in self.open[i:])
                if tag == "a":
                    self.runs.append((self.open[i][1], None))
                elif tag not in _INLINE and not self.skipped:
                    self.runs.append((self.open[i][1], " "))
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and not _SPACE.fullmatch(data):
            self.handle_endtag("head")
        if not self.skipped:
            node = self.open[-1][1]
            if not node:  # Text directly in the body counts as an element that lasts up to the next block.
                if not self.loose and not _SPACE.fullmatch(data):
                    self.loose = self.added("text", 0)
                node = self.loose
            self.runs.append((node, data))

    def described(self) -> np.ndarray:
        """A row of features for every element."""
        n = len(self.tags)
        parents = np.array(self.parents)
        own, linked, link = np.zeros(n), np.zeros(n), False
        for node, text in self.runs:
            if text is None:
                link = not link
            else:
                size = len(text) - text.count(" ")
                own[node] += size
                linked[node] += size * link
        total, links, tags = own.copy(), linked.copy(), np.ones(n)
        for i in range(n - 1, 0, -1):
            for sums in (total, links, tags):
                sums[parents[i]] += sums[i]
        aside = np.array([t in ASIDE_TAGS or bool(w & ASIDE_WORDS) for t, w in zip(self.tags, self.words)])
        article = np.array([t in ("article", "main") or bool(w & ARTICLE_WORDS) for t, w in zip(self.tags, self.words)])
        depth, above, within, place = np.zeros(n), aside.copy(), article.copy(), np.zeros(n)
        children = np.bincount(parents[1:], minlength=n) if n > 1 else np.zeros(n)
        seen = np.zeros(n)
        for i in range(1, n):
            p = parents[i]
            depth[i], above[i], within[i], place[i] = depth[p] + 1, above[i] or above[p], within[i] or within[p], seen[p]
            seen[p] += 1
        around = np.maximum(parents, 0)
        siblings, linked, dense = children[around], links / np.maximum(total, 1), total / tags
        self.own, self.total = own, total
        return np.column_stack([
            aside, article, above, within, depth, np.log1p(own), np.log1p(total), linked, dense, linked[around], dense[around],
            total / max(total[0], 1), siblings, place / np.maximum(siblings, 1),
            [t in ("p", "blockquote", "pre") for t in self.tags], [t[0] == "h" and t[1:].isdigit() for t in self.tags]])

    def marked(self) -> np.ndarray:
        """1 for elements of the article as the markup has it, without what is set apart inside it."""
        out = np.zeros(len(self.tags))
        for i in range(1, len(out)):
            apart = self.tags[i] in ASIDE_TAGS or bool(self.words[i] & ASIDE_WORDS)
            out[i] = not apart and (out[self.parents[i]] or self.tags[i] in ("article", "main"))
        return out

    def unnamed(self, chosen: np.ndarray, plain: bool = False) -> None:
        """Take the telling names from the ``chosen`` elements; ``plain`` ones lose every tag."""
        for i in np.flatnonzero(chosen):
            self.words[i] = frozenset()
            if plain or self.tags[i] in ASIDE_TAGS or self.tags[i] in ("article", "main"):
                self.tags[i] = "div"

    def flattened(self, inside: np.ndarray) -> np.ndarray:
        """Make the text of all elements ``inside`` one that lies directly in the body; 1 for it and 0 for the others."""
        first = int(inside.argmax())
        kept = [i for i in range(len(self.tags)) if i == first or not inside[i]]
        at = dict(zip(kept, range(len(kept))))
        self.runs = [(at[first if inside[node] else node], text) for node, text in self.runs]
        self.parents = [-1] + [0 if i == first or inside[self.parents[i]] else at[self.parents[i]] for i in kept[1:]]
        self.tags = ["text" if i == first else self.tags[i] for i in kept]
        self.words = [frozenset() if i == first else self.words[i] for i in kept]
        return inside[kept]

    def text(self, scores: np.ndarray) -> str:
        """Text of the best choice of elements, of which each lies in chosen ones only."""
        gain = scores * (self.own + 0.1 * self.total + 1)
        gain[0] = 0
        for i in range(len(gain) - 1, 0, -1):
            gain[self.parents[i]] += max(0.0, gain[i])
        kept = np.zeros(len(gain), dtype=bool)
        kept[0] = True
        for i in range(1, len(gain)):
            kept[i] = kept[self.parents[i]] and gain[i] > 0
        parts = [text for node, text in self.runs if text and (kept[node] or text == " ")]
        return _SPACE.sub(" ", "".join(parts)).strip(" ")


def with_insert(html: str, seed: int, alike: bool = False) -> str:
    """The page with one more element inside its article, of a kind that does not belong to the text.

    It is a menu, an advert or readers' comments, or with ``alike`` a piece that only its name tells
    from the article. Such pages, made up for fitting only, teach the trees what else an article may hold.
    """
    rng = np.random.default_rng(seed)
    ends = [m.end() for m in re.finditer("</p>|</h1>", html)]
    if not ends:
        return html
    at = ends[rng.integers(len(ends))]
    words = re.sub("<[^>]*>", " ", html[at:at + 4000]).replace("<", " ").replace(">", " ").split() or ["more"]

    def some(least: int, most: int) -> str:
        first = rng.integers(len(words))
        return " ".join(words[first:first + rng.integers(least, most)])

    tag = str(rng.choice([*sorted(ASIDE_TAGS), "div", "section", "ul", "p"] if alike else ["aside", "div", "section"]))
    word = str(rng.choice(sorted(ASIDE_WORDS))) if tag not in ASIDE_TAGS else ""
    kind = 3 if alike else rng.integers(3)
    if kind == 0:
        held = "<ul>" + "".join(f"<li><a>{some(1, 5)}</a></li>" for _ in range(rng.integers(3, 15))) + "</ul>"
    elif kind == 1:
        held = f"{some(3, 20)} <a>{some(2, 8)}</a>"
    elif kind == 2:
        held = "".join(f"<div><a>{some(1, 4)}</a><p>{some(3, 40)}</p></div>" for _ in range(rng.integers(2, 10)))
    else:
        held = f"<p>{some(8, 150)}</p>"
    return f'{html[:at]}<{tag} class="{word}">{held}</{tag}>{html[at:]}'


def examples(html: str, seed: int) -> Iterator[np.ndarray]:
    """Labels and features of all elements of a page that marks its article, and of variants of it.

    Most variants hide the names that the labels come from: of what is set apart, of all elements, or
    with the article as text directly in the body. There, size, links, depth and siblings have to tell.
    """
    def rows(page: Page, labels: np.ndarray) -> np.ndarray:
        return np.column_stack([labels, page.described()])[1:].astype(np.float32)

    for source in (html, with_insert(html, seed), with_insert(html, seed + 1)):
        page = Page(source)
        labels = page.marked()
        if source is html:
            yield rows(page, labels)
        page.unnamed(labels == 0)
        yield rows(page, labels)
        page.unnamed(labels >= 0, plain=True)
        yield rows(page, labels)
        if source is html and labels.any():
            labels = page.flattened(labels)
            yield rows(page, labels)
    page = Page(with_insert(html, seed + 2, alike=True))
    yield rows(page, page.marked())


class Trees:
    """Gradient-boosted regression trees for a yes-or-no label, small enough to broadcast."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 30, depth: int = 3, step: float = 0.3) -> None:
        self.start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        self.trees = []
        cuts = [np.unique(np.quantile(c, np.linspace(0.02, 0.98, 24), method="lower")) for c in rows.T]
        found = np.full(len(rows), self.start)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-found))
            tree = self._grown(rows, labels - chance, chance * (1 - chance), cuts, depth, step)
            self.trees.append(tree)
            found += self._said(tree, rows)

    def _grown(self, rows, slopes, curves, cuts, depth, step):
        whole = slopes.sum()**2 / (curves.sum() + 1)
        best = (1e-3, None)
        for column, at in enumerate(cuts) if depth else ():
            below = np.searchsorted(at, rows[:, column], side="left")
            left = np.cumsum(np.bincount(below, slopes, len(at) + 1))[:-1], np.cumsum(np.bincount(below, curves, len(at) + 1))[:-1]
            gains = left[0]**2 / (left[1] + 1) + (slopes.sum() - left[0])**2 / (curves.sum() - left[1] + 1) - whole
            if len(gains) and gains.max() > best[0]:
                best = (gains.max(), (column, at[gains.argmax()]))
        if best[1] is None:
            return step * slopes.sum() / (curves.sum() + 1)
        column, at = best[1]
        low = rows[:, column] <= at
        return column, at, *(self._grown(rows[x], slopes[x], curves[x], cuts, depth - 1, step) for x in (low, ~low))

    def _said(self, tree, rows: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(rows), tree)
        column, at, low, high = tree
        return np.where(rows[:, column] <= at, self._said(low, rows), self._said(high, rows))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds that each row has label 1."""
        return self.start + sum(self._said(tree, rows) for tree in self.trees)


def fitted(pages: DataFrame, sample: int = SAMPLE) -> Trees | None:
    """Fit on at most ``sample`` pages that mark their article; None when no page does."""
    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, html in enumerate(batch["html"]):
                yield pd.DataFrame({"nodes": [rows.tobytes() for rows in examples(html, len(html) + i)]})

    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select(F.col("html").cast("string"))
    chosen = hashed_sample(marked, sample).mapInPandas(described, "nodes binary").collect()
    rows = np.frombuffer(b"".join(row["nodes"] for row in chosen), dtype=np.float32).reshape(-1, 17)
    return Trees(rows[:, 1:], rows[:, 0]) if len(rows) and 0 < rows[:, 0].mean() < 1 else None


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars: one row per page.

    References are decoded, white space within and between blocks becomes one space. Null and empty
    pages, and pages without an article, have an empty text. Repeated rows give repeated results.
    If no page marks its article, what looks like a menu, form or notice by tag and attributes is
    left out and all else is kept. An empty table gives an empty result.
    """
    trees = pages.sparkSession.sparkContext.broadcast(fitted(pages))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for first in range(0, len(batch), 100):
                parsed = [Page(html or "") for html in batch["html"].slice(first, 100).to_pylist()]
                rows = np.concatenate([page.described() for page in parsed])
                scores = trees.value.scores(rows) if trees.value else np.where(rows[:, 2] > 0, -1.0, 1.0)
                ends = np.cumsum([len(page.tags) for page in parsed])
                texts += [page.text(own) for page, own in zip(parsed, np.split(scores, ends[:-1]))]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extracted, "page_id long, url string, text string, n_chars long")


def run_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(read(spark, data_dir, "pages"))
