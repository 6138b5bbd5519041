"""Main text of web pages, by what repeats across the pages of a site.

The pages of a host are merged into a style tree: elements with the same path of
tags, classes and ids are one node. A node whose children and text are the same on
every page carries navigation or notices; one that differs from page to page
carries content. The entropy of its versions, on a scale from 0 to 1, is its
importance, half for its presentation (the sequence of children) and half for its
text. Branches below ``IMPORTANT`` are removed from each page.

Copies of a page say nothing about its site's template, so pages that differ only in
branches named as something else than content count once, and a branch is judged by
its versions only if at least ``FEW`` distinct pages have it.

Markup often says what a branch is for. A branch named as a menu, footer, advert,
form or the like has importance 0, and ``article`` or ``main`` has importance 1, so
that sites with few pages are read correctly too. Blocks within them are judged by
their versions like those outside.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.skew import join_hot
from tallyspark.session import stored

IMPORTANT = 0.3
FEW = 4
PART = r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>|<[!?][^>]*+>"""
MARKUP = re.compile(PART, re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
DIGITS = re.compile(r"\d+")
# HTML elements by how they are parsed and shown.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript template iframe svg".split())
BLOCKS = frozenset("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTENT = frozenset({"article", "main"})
ASIDE = frozenset("nav footer aside form button select menu dialog head".split())
# Words in class, id and role attributes that name something other than content.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside those in a name. Within content, a name with any other word, such as share-price, tells nothing.
PARTS = frozenset("area articles banner bar block box button buttons container form icons inline inner items left link links list outer panel posts right section signup slot thread top wrap wrapper".split())
HEADERS = frozenset({"header"})
# Text in these is never judged by repetition within content: subheadings and rows recur on good pages too.
TEXT_BLOCKS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th tr".split())


class Branch:
    """An element with its children: branches and strings."""

    __slots__ = ("tag", "names", "children", "holds_content")

    def __init__(self, tag: str, names: tuple[str, ...] = ()):
        self.tag, self.names, self.children, self.holds_content = tag, names, [], False

    def role(self, inside: bool) -> int:
        """1 for content, -1 for anything that its markup says is not content, 0 for neither. ``inside``: within content."""
        names = [set(re.split(r"[-_\s\d]+", name.lower())) - {""} for name in self.names]
        words = {w for name in names if not inside or name <= ASIDE_NAMES | PARTS for w in name}
        if self.tag in ASIDE or words & ASIDE_NAMES and self.tag not in ("html", "body") or not inside and (self.tag in HEADERS or "header" in words):
            return -1
        return 1 if self.tag in CONTENT or "main" in self.names else 0


def parse(page: str) -> Branch:
    """The tree of a page. Missing end tags are implied; scripts, styles and comments are left out."""
    root = Branch("html")
    open_branches, at = [root], 0
    while found := MARKUP.search(page, at):
        if found.start() > at:
            open_branches[-1].children.append(html.unescape(page[at : found.start()]))
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            for depth in range(len(open_branches) - 1, 0, -1):
                if open_branches[depth].tag == tag:
                    del open_branches[depth:]
                    break
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in ("html", "body"):
            root.names += _names(found[3])
            continue
        closes = CLOSED_BY.get(tag, ()) or ({"p"} if tag in BLOCKS else ())
        for depth in range(len(open_branches) - 1, 0, -1):
            if open_branches[depth].tag in closes:
                del open_branches[depth:]
            elif open_branches[depth].tag in BLOCKS:
                break
        branch = Branch(tag, _names(found[3]))
        open_branches[-1].children.append(branch)
        if branch.role(False) > 0:
            for above in reversed(open_branches):
                if above.holds_content:
                    break
                above.holds_content = True
        if tag not in VOID and not found[3].endswith("/"):
            open_branches.append(branch)
    if at < len(page):
        open_branches[-1].children.append(html.unescape(page[at:]))
    return root


def _names(attributes: str) -> tuple[str, ...]:
    return tuple(sorted(w for m in NAMES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").split())) if attributes else ()


def _text(branch: Branch) -> str:
    found, waiting = [], [branch]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            found.append(part)
        else:
            waiting += reversed(part.children)
    return " ".join(found)


def _hash(value: str) -> int:
    return xxhash.xxh64_intdigest(value) - 2**63


def _key(parent: int, branch: Branch) -> int:
    return _hash(f"{parent} {branch.tag} {DIGITS.sub('0', ' '.join(branch.names))}")


def candidates(page: str) -> tuple[int, dict[int, tuple[int, int]]]:
    """A hash of the page's text outside branches named as something else than content, and tree node -> (presentation, text) of each unnamed branch that could be removed.

    Equal neighbours count as one. Within content only blocks that hold others can be removed, since phrases belong to their sentence.
    """
    found: dict[int, tuple[list, list]] = {}
    own_text: list[str] = []
    waiting = [(child, 0, False) for child in reversed(parse(page).children)]
    while waiting:
        branch, parent, inside = waiting.pop()
        if isinstance(branch, str):
            own_text += branch.split()
            continue
        role, own = branch.role(inside), _key(parent, branch)
        if role < 0:
            continue
        if not (role or inside and (branch.tag not in BLOCKS or branch.tag in TEXT_BLOCKS) or branch.holds_content):
            text = " ".join(_text(branch).split())
            if text or not inside:
                style, texts = found.setdefault(own, ([], []))
                style.append(" ".join(x.tag for x in branch.children if not isinstance(x, str)))
                texts.append(text)
        waiting += [(child, own, inside or role > 0) for child in reversed(branch.children)]
    return _hash(" ".join(own_text)), {k: (_hash("\n".join(style)), _hash("\n".join(text))) for k, (style, text) in found.items()}


def main_text(page: str, removed: frozenset[int]) -> str:
    """The blocks of a page outside named and removed branches, one per line."""
    blocks: list[list[str]] = [[]]
    waiting: list = [(child, 0, False) for child in reversed(parse(page).children)]
    while waiting:
        branch, parent, inside = waiting.pop()
        if branch is None:
            blocks.append([])
        elif isinstance(branch, str):
            blocks[-1].append(branch)
        elif (role := branch.role(inside)) >= 0 and (own := _key(parent, branch)) not in removed:
            if branch.tag in BLOCKS:
                blocks.append([])
                waiting.append((None, own, inside))
            elif branch.tag == "br":
                blocks[-1].append(" ")
            waiting += [(child, own, inside or role > 0) for child in reversed(branch.children)]
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, page, node, presentation, text) of the removable branches of each page."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            copy, branches = candidates(page.as_py() or "")
            rows += [(host, copy, k, *v) for k, v in branches.items()]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["host", "page", "node", "style", "text"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed = [frozenset(x or ()) for x in batch.column(3).to_pylist()]
        texts = [main_text(page.as_py() or "", cut) for page, cut in zip(batch.column(2), removed, strict=True)]
        columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, removed), pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "url", "text", "n_removed"])


def _entropy(nodes: DataFrame, version: str) -> DataFrame:
    """(host, node, pages, entropy) of the versions of each node, in units of the entropy when every page has its own."""
    counts = nodes.groupBy("host", "node", version).agg(F.count("*").alias("n"))
    sums = counts.groupBy("host", "node").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s"))
    share = F.when(F.col("pages") > 1, 1 - F.try_divide(F.col("s"), F.col("pages") * F.log("pages"))).otherwise(1.0)
    return sums.select("host", "node", "pages", share.alias(version))


def importances(nodes: DataFrame, few: int = FEW) -> DataFrame:
    """(host, node, importance) of the style trees that the pages' branches merge into. Branches of less than ``few`` distinct pages have importance 1."""
    first = F.min(F.struct("style", "text")).alias("version")
    pages = nodes.groupBy("host", "node", "page").agg(first).select("host", "node", "version.*")
    both = _entropy(pages, "style").join(_entropy(pages, "text").drop("pages"), ["host", "node"])
    judged = F.when(F.col("pages") < few, 1.0).otherwise((F.col("style") + F.col("text")) / 2)
    return both.select("host", "node", judged.alias("importance"))


def extract_text(spark: SparkSession, pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", few: int = FEW) -> DataFrame:
    """Each page with its main ``text``, empty if there is none, and ``n_removed``, the number of branches that its site's tree marks as removable.

    Null pages count as empty and null urls as one host. Every input row gives one
    row; repeated rows are read alike, and an empty table gives none. Columns other than the
    three named are dropped. The unnamed branches to remove are listed by host: a site's templates bound that list,
    not its number of pages, as digits in names are taken as equal.
    """
    host = F.coalesce(F.lower(F.regexp_extract(pages[url_col], r"://([^/?#]*)", 1)), F.lit(""))
    sources = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), pages[html_col].alias("html"), host.alias("host"))
    nodes = stored(spark, sources.select("host", "html").mapInArrow(_nodes, "host string, page long, node long, style long, text long"), "page-nodes")
    weak = importances(nodes, few).where(F.col("importance") < IMPORTANT)
    cuts = stored(spark, weak.groupBy("host").agg(F.collect_set("node").alias("removed")), "site-cuts")
    joined = join_hot(sources, cuts, "host", ["id", "url"])
    texts = joined.select("id", "url", "html", "removed").mapInArrow(_texts, f"id {dict(sources.dtypes)['id']}, url string, text string, n_removed int")
    return texts.withColumnsRenamed({"id": id_col, "url": url_col})
