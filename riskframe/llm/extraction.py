"""Main text of web pages, without the parts that a site repeats on its pages.

Every container element of a page is hashed with all it holds.  Spark counts beside how many
different articles of a host each hash occurs; containers that recur beside most of them are the site's
template and are deleted.  Elements that never hold an article (scripts, menus, forms, footers) go by
their names and roles, as do reader comments, adverts and notices, which may differ on every page.
"""

from __future__ import annotations

import html as entities
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.llm.reputation import with_host_and_path
from riskframe.session import stored
from riskframe.llm.words import slices

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>|<[a-z][^>]*>",
    re.I | re.S,
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("aside blockquote details div dl fieldset figure footer form header menu nav ol section table ul".split())
NEVER_TEXT = frozenset("aside button dialog footer form head menu nav select".split())
EVERY_PAGE = 0  # stands for the page itself among the hashes of its elements
# An open element of the key ends where one of these begins.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table article body div section menu select".split())
# Words in class, id or role that mark parts beside the article.
COMMENTS = r"comments?|disqus|repl(?:y|ies)"
WORDS = (
    rf"(?:ads?|advert\w*|banner|breadcrumbs?|{COMMENTS}|complementary|consent|contentinfo|cookies?|footer|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
)
VALUE = r"(?:class|id|role)\s*=\s*(?:\"[^\"]*?|'[^']*?|)"
BESIDE = re.compile(rf"{VALUE}(?<![a-z]){WORDS}(?![a-z])", re.I)
BESIDE_PARAGRAPH = re.compile(rf"{VALUE}(?<![\w-]){WORDS}(?![\w-])", re.I)  # the whole name: `share-price` is no sharing button
COMMENTING = re.compile(rf"{VALUE}(?<![a-z])(?:{COMMENTS})(?![a-z])", re.I)


class Page:
    """The elements of a page, and its text in pieces that know their element and block."""

    def __init__(self, source: str):
        self.source = source
        self.names, self.parents, self.starts, self.ends, self.beside = ["html"], [-1], [0], [len(source)], [False]
        self.texts: list[tuple[int, int, str]] = []
        self.commenting: set[int] = set()
        self.block = 0
        open_, at = [0], 0
        for tag in TAG.finditer(source):
            if tag.start() > at:
                self.texts.append((open_[-1], self.block, source[at : tag.start()]))
            at = tag.end()
            name = (tag["name"] or "").lower()
            if name == "br":
                self.texts.append((open_[-1], self.block, " "))
            if name in BLOCKS:
                self.block += 1
            if tag["end"]:
                self._close(open_, {name}, tag.end(), frozenset())
            elif name and name not in VOID:
                for inner, enders in ENDED_BY.items():
                    if name in enders:
                        self._close(open_, {inner}, tag.start(), HOLDERS)
                self.names.append(name)
                self.parents.append(open_[-1])
                self.starts.append(tag.start())
                self.ends.append(len(source))
                marked = (BESIDE_PARAGRAPH if name == "p" else BESIDE).search(tag["more"]) if tag["more"] else None
                self.beside.append(name in NEVER_TEXT or bool(marked) and name not in ("body", "article", "main"))
                if marked and COMMENTING.search(tag["more"]):
                    self.commenting.add(len(self.names) - 1)
                open_.append(len(self.names) - 1)
        if at < len(source):
            self.texts.append((open_[-1], self.block, source[at:]))

    def _close(self, open_: list[int], names: set[str], at: int, stop: frozenset) -> None:
        """End the innermost open element with one of `names`, and all in it; look no further than a `stop` element."""
        for depth in range(len(open_) - 1, 0, -1):
            name = self.names[open_[depth]]
            if name in names:
                for element in open_[depth:]:
                    self.ends[element] = at
                del open_[depth:]
                return
            if name in stop:
                return

    def hashes(self) -> dict[int, int]:
        """A hash of the source of each container element."""
        return {i: xxhash.xxh3_64_intdigest(self.source[self.starts[i] : self.ends[i]].encode("utf-8", "replace")) - (1 << 63) for i, n in enumerate(self.names) if n in CONTAINERS}

    def _sizes(self, kept: list[bool] | None = None) -> list[int]:
        """The characters in each element, with all it holds; only those directly in elements of `kept`, if given."""
        sizes = [0] * len(self.names)
        for element, _, text in self.texts:
            if kept is None or kept[element]:
                sizes[element] += len(text.strip())
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[i]] += sizes[i]
        return sizes

    def _wrappers(self) -> set[int]:
        """Elements that look like parts beside the article but may hold it: those around the largest `article` or `main`,
        or on a page without either, those with three quarters of its text.  Reader comments are never among them."""
        sizes, around = self._sizes(), set()
        for root in ("article", "main"):
            if found := [i for i, name in enumerate(self.names) if name == root]:
                at = self.parents[max(found, key=sizes.__getitem__)]
                while at > 0:
                    around.add(at)
                    at = self.parents[at]
                break
        else:
            around = {i for i, size in enumerate(sizes) if 4 * size > 3 * sizes[0]}
        if around & self.commenting:
            return set()
        return {i for i in around if self.beside[i]}

    def _article(self, beside: list[bool]) -> tuple[list[bool], list[bool]]:
        """For each element whether it is dropped, and whether it belongs to the article."""
        dropped, inside = list(beside), {"article": [False], "main": [False]}
        for i in range(1, len(self.names)):
            up = self.parents[i]
            dropped[i] = dropped[i] or dropped[up]
            for root, flags in inside.items():
                flags.append(flags[up] or self.names[i] == root and not dropped[i])
        keep = next((flags for flags in inside.values() if any(flags)), [True] * len(self.names))
        for i, name in enumerate(self.names):  # a page's masthead; an article's own header holds its title
            dropped[i] = dropped[i] or (name == "header" and not (inside["article"][i] or inside["main"][i])) or i > 0 and dropped[self.parents[i]]
        return dropped, keep

    def main_text(self, template: frozenset[int] = frozenset()) -> str:
        """The article's blocks, one a line, without elements whose hash is in `template`.

        Without an `article` or `main` element the whole body counts as the article.
        Where most of the article would go with an element around it, such as a form around the whole page, that element stays.
        An element that holds over half of the article is never template: it is text that several pages carry.
        """
        dropped, keep = self._article(self.beside)
        if wrappers := self._wrappers():
            other = self._article([b and i not in wrappers for i, b in enumerate(self.beside)])
            left, more = (self._sizes([k and not d for d, k in zip(*found)])[0] for found in ((dropped, keep), other))
            if more > 3 * left:
                dropped, keep = other
        if template:
            sizes = self._sizes([k and not d for d, k in zip(dropped, keep)])
            known = self.hashes()
            for i in range(1, len(self.names)):
                dropped[i] = dropped[i] or dropped[self.parents[i]] or known.get(i) in template and 2 * sizes[i] <= sizes[0]
        blocks: dict[int, list[str]] = {}
        for element, block, text in self.texts:
            if keep[element] and not dropped[element]:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join(entities.unescape("".join(b)).split()) for b in blocks.values())
        return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url", keep: list[str] | None = None, articles_sharing: int = 5, share: float = 0.5) -> DataFrame:
    """Add `text`, the main text of each page, to the columns `keep` (by default all others than `html`).

    A container that occurs beside at least `articles_sharing` different articles of a host, and that `share` of them, is template.
    An article that stands under several addresses counts once.
    Null and empty pages give an empty text; pages without a host share templates among each other.
    Repeated rows stay, and count once as evidence for a template.
    """
    kept = [c for c in (keep or pages.columns) if c not in ("text", html)]
    # columns of our own beside any that the pages have
    source = with_host_and_path(pages.select(F.struct(*kept).alias("row"), F.col(url).alias("url"), F.col(html).alias("html"))).select("row", "host", "html", F.xxhash64("url", "html").alias("page"))

    def hashed(batches):
        for part in slices(batches, "html"):
            read = [Page(h or "") for h in part.column("html").to_pylist()]
            found = [[EVERY_PAGE, *set(p.hashes().values())] for p in read]
            articles = pa.array([xxhash.xxh3_64_intdigest(p.main_text().encode("utf-8", "replace")) - (1 << 63) for p in read], pa.int64())
            counts = [len(f) for f in found]
            at = pa.array(np.repeat(np.arange(len(found)), counts), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("host").take(at), part.column("page").take(at), articles.take(at), pa.array([h for f in found for h in f], pa.int64())], names=["host", "page", "article", "element"])

    elements = stored(source.select("host", "page", "html").mapInArrow(hashed, "host string, page bigint, article bigint, element bigint").distinct(), "page-elements")
    counts = elements.select("host", "article", "element").distinct().groupBy("host", "element").count().where(F.col("count") >= articles_sharing)
    articles = counts.where(F.col("element") == EVERY_PAGE).select("host", F.col("count").alias("articles"))
    recurring = counts.where(F.col("element") != EVERY_PAGE).join(articles, "host").where(F.col("count") >= share * F.col("articles")).select("host", "element")
    templates = elements.join(recurring, ["host", "element"]).groupBy("page").agg(F.collect_set("element").alias("template"))
    schema = StructType(pages.select(*kept).schema.fields).add("text", "string")
    arrow = to_arrow_schema(schema)

    def extract(batches):
        for part in slices(batches, "html"):
            texts = [Page(h or "").main_text(frozenset(t or ())) for h, t in zip(part.column("html").to_pylist(), part.column("template").to_pylist())]
            columns = [*part.column("row").flatten(), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return source.join(templates, "page", "left").select("row", "html", "template").mapInArrow(extract, schema)
