"""The main text of web pages: the best-scoring contiguous region of words and tags."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Comments, declarations, drawings without content, raw elements with all they hold, tags, text.
_PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<svg(?:\s[^>]*)?/>"
    r"|<(script|style|noscript|template|iframe|svg|annotation|annotation-xml|object|textarea|select|title)(?=[\s/>])[^>]*>"
    r".*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*)>"
    r"|[^<]+|<", re.I | re.S)
_CONTAINERS = re.compile(r"<(article|main)(?=[\s/>])", re.I)
_ATTRIBUTES = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
_TELLING = re.compile(r"class|id|role|style", re.I)  # attributes without these words tell nothing; "id" is in "hidden"
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)

#: Elements that hold no part of an article, and words in class, id or role that say the same.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
ASIDE_NAMES = set("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo menu nav navbar
    navigation breadcrumb breadcrumbs sidebar header footer contentinfo complementary cookie cookies consent notice
    popup modal dialog search form newsletter subscribe share sharing social related comment comments respond
    discussion""".split())
#: Those that name parts of an article as well.
UNSURE_NAMES = {"discussion", "dialog", "form", "header", "menu", "search", "social"}
#: Their opening ends any element of the kinds above that was left open.
MAIN = {"body", "main", "article"}
#: Tags inside a line of text; any other tag ends the block.
INLINE = set("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr
    math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle
    msub msubsup msup mtable mtd mtext mtr munder munderover semantics""".split())

#: Elements without content.
VOID = set("area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr".split())
#: What the opening of a tag ends where the end tag was left out, and the elements that shield what lies around them.
IMPLIED = {
    "li": (("li",), ("ul", "ol", "menu", "table", "section", "blockquote", "article", "main")),
    **dict.fromkeys(["dt", "dd"], (("dt", "dd"), ("dl", "table", "section", "blockquote", "article", "main"))),
    **dict.fromkeys(["td", "th"], (("td", "th", "caption"), ("table", "tr"))),
    "tr": (("tr", "caption"), ("table",)),
    **dict.fromkeys(["thead", "tbody", "tfoot"], (("thead", "tbody", "tfoot", "tr", "caption"), ("table",))),
}
CELLS = ("td", "th", "caption")
P_SHIELDS = ("button", *CELLS)
END_SHIELDS = ("article", "main", *CELLS)
TABLE = {"table", "thead", "tbody", "tfoot", "tr", *CELLS}
#: Tags that end an open paragraph.
ENDS_P = set("""address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr li listing main menu nav ol p pre search section summary table ul""".split())

#: Tags that stand directly around the text of an article.
TEXT_TAGS = set("""p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr td th caption figure
    figcaption details summary address hr""".split())

#: The most that tags cost on pages that mark no article: there they hold the article too.
UNMARKED_COSTS = {**dict.fromkeys(TEXT_TAGS, 0.25), **dict.fromkeys(["div", "section", "center"], 1.0)}

#: Words that a tag which ends a block costs, where no labelled page tells otherwise; others are free.
DEFAULT_COST = 1.0
MOST_COST = 30.0  # of a tag that labelled pages have only outside their article
#: Tags with a cost of their own; any other name shares one with the few names of its group.
ELEMENTS = {"html"} | INLINE | ASIDE | MAIN | VOID | ENDS_P | TABLE | set(IMPLIED)
GROUPS = 1 << 16


def _cost_key(tag: str) -> str:
    """What the tag's cost is filed under; the number of keys has a bound, whatever names a table holds."""
    return tag if tag in ELEMENTS else f"#{zlib.crc32(tag.encode(errors='replace')) % GROUPS}"


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's name or attributes say that it holds no part of an article.

    Within an article, ids are often made from headings ("discussion", "related-work"). There an id
    counts only next to a class that says the same in another word; so does an unsure word of a class.
    """
    if tag in ASIDE:
        return True
    if not _TELLING.search(attributes):
        return False
    values = {name.lower(): value.strip("\"'").lower() for name, value in reversed(_ATTRIBUTES.findall(attributes))}
    if "hidden" in values or values.get("aria-hidden") == "true" or _NO_DISPLAY.search(values.get("style", "")):
        return True
    classes, ids, roles = (ASIDE_NAMES.intersection(re.split(r"[^a-z]+", values.get(name, "")))
                           for name in ("class", "id", "role"))
    if in_article:
        return bool(roles or classes - UNSURE_NAMES or (classes and len(classes | ids) > 1))
    return bool(roles or classes or ids)


class _OpenElements:
    """The open elements of a page, outermost first, and the one among them that is kept aside.

    Inline elements are only listed when they are kept aside or lie in one of their kind that is.
    """

    def __init__(self) -> None:
        self.tags: list[str] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag's open elements in the list
        self.aside: int | None = None  # place of the outermost element kept aside

    def last(self, tags: Iterable[str]) -> int:
        found = -1
        for tag in tags:
            places = self.places.get(tag)
            if places and places[-1] > found:
                found = places[-1]
        return found

    def end(self, place: int) -> None:
        """End the element at the place with all it holds."""
        while len(self.tags) > place:
            self.places[self.tags.pop()].pop()
        if self.aside is not None and self.aside >= place:
            self.aside = None

    def end_implied(self, tag: str) -> None:
        """End the elements that cannot hold the tag."""
        if self.tags and self.tags[-1] == "head" and tag not in VOID:
            self.end(len(self.tags) - 1)
        if tag in IMPLIED:
            ended, shields = IMPLIED[tag]
            shield = self.last(shields)
            while (place := self.last(ended)) > shield:
                self.end(place)
        if self.places["p"] and tag in ENDS_P and (place := self.places["p"][-1]) > self.last(P_SHIELDS):
            self.end(place)

    def open(self, tag: str, attributes: str) -> None:
        if tag not in INLINE or self.tags[-1:] == ["head"]:
            self.end_implied(tag)
        elif self.aside is None and not attributes:
            return
        if tag in MAIN:
            self.aside = None
        if tag in VOID or attributes.endswith("/"):
            return
        opens = self.aside is None and tag not in MAIN and _is_aside(
            tag, attributes, self.last(("article", "main")) >= 0)
        if opens:
            self.aside = len(self.tags)
        if opens or tag not in INLINE or (self.aside is not None and tag == self.tags[self.aside]):
            self.places[tag].append(len(self.tags))
            self.tags.append(tag)

    def close(self, tag: str) -> None:
        """End the innermost element of the tag.

        A stray end tag ends no article around it, and no table cell unless it belongs to a table.
        """
        places = self.places.get(tag)
        if not places:
            return
        shields = () if tag in MAIN else ("article", "main") if tag in TABLE else END_SHIELDS
        if places[-1] == len(self.tags) - 1 or places[-1] > self.last(shields):
            self.end(places[-1])


def container_of(page: str) -> str | None:
    """The element that marks the main text of the page: ``article``, else ``main``, if it has one."""
    found = {tag.lower() for tag in _CONTAINERS.findall(page)}
    return "article" if "article" in found else "main" if found else None


def _pieces(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """Tags and texts in order: (tag or "", text, whether it lies in an element kept aside, in an article).

    The tags of an element kept aside lie in it; those of an article do not.
    """
    elements = _OpenElements()
    container = container_of(page)
    articles = elements.places[container] if container else []
    for part in _PARTS.finditer(page):
        text, _, end, tag, attributes = part.group(0, 1, 2, 3, 4)
        if tag:
            tag = tag.lower()
            aside = elements.aside is not None
            if end:
                elements.close(tag)
            else:
                elements.open(tag, attributes)
                aside = elements.aside is not None
            yield tag, "", aside, tag != container and bool(articles)
        elif text[0] != "<" or text == "<":
            yield "", text, elements.aside is not None, bool(articles)


def main_text(page: str, costs: Mapping[str, float]) -> str:
    """The blocks of the page's best region, joined by empty lines.

    Each word scores 1 and each tag that ends a block minus its cost; elements kept aside score
    nothing, so that an advert does not split an article. Tags within an article element are free:
    its lists, tables and short paragraphs belong to it however few words they hold. The same holds for
    a main element on pages without an article. Where neither is marked, tags that are usual within an
    article cost little, though those around marked articles taught otherwise. One scan finds the
    contiguous region with the highest sum; the first of equals counts.
    """
    marked = container_of(page) is not None
    kept = []  # (block, text, position)
    block = position = 0
    total, start, most, region = 0.0, 0, 0.0, (0, 0)
    for position, (tag, text, aside, article) in enumerate(_pieces(page)):
        if aside:
            block += tag not in INLINE
            continue
        if tag:
            if tag not in INLINE:
                if not article:
                    cost = costs[tag] if tag in costs else costs.get(_cost_key(tag), DEFAULT_COST)
                    total -= cost if marked else min(cost, UNMARKED_COSTS.get(tag, cost))
                block += 1
            elif tag == "br":
                kept.append((block, " ", position))
        else:
            text = html.unescape(text)
            total += len(text.split())
            kept.append((block, text, position))
        if total > most:
            most, region = total, (start, position + 1)
        if total < 0:
            total, start = 0.0, position + 1
    blocks: dict[int, list[str]] = {}
    for block, text, position in kept:
        if region[0] <= position < region[1]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(line for line in lines if line)


def _count_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each tag that can cost occurs inside and outside the article of the pages that mark theirs."""
    for batch in batches:
        counts: Counter = Counter()
        for page in batch.column(0).to_pylist():
            page = page or ""
            if len(re.findall(r"<article\b", page, re.I)) != 1:
                continue
            counts.update((_cost_key(tag), inside) for tag, _, aside, inside in _pieces(page)
                          if tag and not aside and tag not in INLINE)
        rows = [(tag, n, inside) for (tag, inside), n in counts.items()]
        yield pa.RecordBatch.from_pylist([{"tag": t, "n": n, "inside": i} for t, n, i in rows], pa.schema(
            [("tag", pa.string()), ("n", pa.int64()), ("inside", pa.bool_())]))


def tag_costs(pages: DataFrame) -> dict[str, float]:
    """What each tag costs, learned from the pages that label their main text with one article element.

    A tag costs more the larger the share of its occurrences outside the article. Names that are not
    HTML's are counted in groups by their hash, so rare ones have a learned cost too.
    """
    found = (pages.select("html").mapInArrow(_count_tags, "tag string, n long, inside boolean").groupBy("tag")
             .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"))
             .collect())
    return {r.tag: MOST_COST * (1 - (r.inside + 1) / (r.n + 1)) ** 2 for r in found}


def _extract(costs: Mapping[str, float]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", costs) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])
    return run


def extract_pages(pages: DataFrame, costs: Mapping[str, float] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; ``costs`` are learned from the pages by default.

    Scripts, styles and comments are skipped whole. Character references are decoded, white space
    within a block becomes one space, and blocks are joined by an empty line. Menus, headers,
    footers, sidebars, notices, adverts, forms and reader comments within the region are left out.

    Null and empty pages, and those without text, give an empty text. Repeated rows, null ids and null
    addresses are returned as they are. An empty table gives an empty result. Other columns are
    ignored.
    """
    costs = tag_costs(pages) if costs is None else dict(costs)
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract(costs), "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page in the folder."""
    return extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
