"""Main text of web pages, with templates induced from all pages of the same host.

Pages of a host that consist of the same containers share a layout. Their blocks are
aligned by the elements around them. A text that most pages of a layout hold in the same
place belongs to its template; the text of the other slots varies and may be content.
Element names and classes then sort out menus, adverts and the like, whose text can vary
from page to page as well.
"""

import html as entities
import re

import xxhash
from pyspark.sql import functions as F

from tripkit.llm.shared import map_texts, stored

#: Up to the end of a tag; a quoted value may hold ``>``.
_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|textarea|title|template)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

_DIGIT = re.compile("[0-9]")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that a new one of the same group closes.
_CLOSED_BY_NEXT = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th",
                   "option": "option"}
#: Elements that writers use freely within a text: they do not tell one layout from another.
_FLOW = frozenset(
    "blockquote caption center dd dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td "
    "tfoot th thead tr ul".split()
)
_SCOPES = frozenset("article aside body div footer form header main nav ol section table ul".split())

#: Elements, and words in class, id or role, that never hold the article.
BOILERPLATE_TAGS = frozenset("nav header footer aside form button select iframe svg dialog menu".split())
BOILERPLATE_NAMES = re.compile(
    r"(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|widget)", re.IGNORECASE)
#: Elements that hold the whole page or the article, whatever their names say.
_WHOLE = frozenset("html body main article".split())
#: Names such as has-sidebar tell what an element stands beside, not what it is.
_BESIDE = frozenset("has with without no".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def _names_boilerplate(names):
    for name in names.lower().split():
        words = re.split("[_-]+", name)
        if words[0] not in _BESIDE and (words[0] == "share" or any(map(BOILERPLATE_NAMES.fullmatch, words))):
            return True
    return False


class Node:
    """An element: its label for alignment, its children (nodes and texts), its role."""

    __slots__ = ("tag", "label", "children", "boilerplate", "content")

    def __init__(self, tag, attributes=""):
        found = _NAMES.findall(attributes) if "=" in attributes else ()
        names = " ".join("".join(m[1:]) for m in found)
        # Ids, and words with digits such as post-17, often belong to a single page.
        shared = [w for m in found if m[0].lower() != "id" for w in "".join(m[1:]).split() if not _DIGIT.search(w)]
        self.tag, self.label, self.children = tag, " ".join((tag, *shared)), []
        self.content = tag in ("article", "main") or names == "main"
        self.boilerplate = tag in BOILERPLATE_TAGS or (tag not in _WHOLE and _names_boilerplate(names))


def parse(page):
    """The element tree of a page; unclosed and stray tags are tolerated."""
    root = Node("root")
    open_nodes = [root]
    for m in _TOKENS.finditer(page or ""):
        text, tag = m["text"], m["tag"]
        if text:
            open_nodes[-1].children.append(text)
        elif tag and m["end"]:
            tag = tag.lower()
            for at in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[at].tag == tag:
                    del open_nodes[at:]
                    break
        elif tag:
            tag = tag.lower()
            closes = _CLOSED_BY_NEXT.get(tag)
            if closes:
                closes = closes.split()
                for at in range(len(open_nodes) - 1, 0, -1):
                    if open_nodes[at].tag in closes:
                        del open_nodes[at:]
                        break
                    if open_nodes[at].tag in _SCOPES:
                        break
            node = Node(tag, m["attributes"])
            open_nodes[-1].children.append(node)
            if tag not in _VOID and not m["attributes"].endswith("/"):
                open_nodes.append(node)
    return root


def _blocks(root):
    """The blocks of a page in order, and its containers' paths.

    Blocks are (text, path, in boilerplate, heading of the article). A path is a hash of
    the labels of all block elements around a text.
    """
    found, containers, pieces, state = [], set(), [], (0, False, False)

    def flush():
        text = " ".join(entities.unescape("".join(pieces)).split())
        if text:
            found.append((text, *state))
        pieces.clear()

    # Entries are (item, path, inside content, in boilerplate); None marks a block's end.
    waiting = [(root, 0, False, False)]
    while waiting:
        item, path, content, dropped = waiting.pop()
        if item is None:
            flush()
            state = path, dropped, False
        elif isinstance(item, str):
            pieces.append(item)
        elif item.tag == "br":
            pieces.append(" ")
        else:
            inner_dropped = dropped or (item.boilerplate and not (content and item.tag == "header"))
            if item.tag in _INLINE and inner_dropped == dropped:
                inner = path, content, dropped
            else:
                inner = _hash(f"{path}>{item.label}"), content or item.content, inner_dropped
                if item.tag not in _FLOW and item.tag not in _INLINE and item.tag not in _VOID:
                    containers.add(inner[0])
                flush()
                state = inner[0], inner_dropped, content and item.tag in _HEADINGS
                waiting.append((None, path, content, dropped))
            waiting += ((child, *inner) for child in reversed(item.children))
    flush()
    return found, containers


def _hash(text):
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1


def outline(page):
    """What a page may contribute: its text, the places of its blocks, and its layout.

    The text joins the blocks outside boilerplate elements by line feeds; each has a hash
    of its path and text. Pages with the same layout have the same containers.
    """
    blocks, containers = _blocks(parse(page))
    # The last bit of a place tells the article's headings.
    kept = [(text, _hash(f"{path}>{text}") & ~1 | heading) for text, path, dropped, heading in blocks if not dropped]
    return "\n".join(text for text, _ in kept), [place for _, place in kept], _hash(str(sorted(containers)))


def layout_templates(outlined):
    """The fixed texts of every layout of a host: those in the same place in most of its pages.

    All pages count, but pages of equal text only once, so that an article with many
    copies is not taken for a template. A fixed text is found in three pages at least.
    Returns ``host``, ``layout`` and ``template``, for layouts that have fixed texts.
    """
    # Every page holds place -1 once: its count is the number of pages.
    places = F.array_union("places", F.array(F.lit(-1).cast("long")))
    pages = (
        outlined.where("host is not null")
        .groupBy("host", "layout", F.xxhash64("places").alias("page")).agg(F.first(places).alias("places"))
    )
    counts = stored(
        pages.select("host", "layout", F.explode("places").alias("place"))
        .groupBy("host", "layout", "place").agg(F.count(F.lit(1)).alias("n")).where("n >= 3"), "places")
    sizes = counts.where("place = -1").select("host", "layout", F.col("n").alias("pages"))
    return (
        counts.where("place >= 0").join(sizes, ["host", "layout"]).where("2 * n > pages")
        .groupBy("host", "layout").agg(F.collect_list("place").alias("template"))
    )


def _host(url):
    return F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def main_text(pages, keep=("page_id", "url"), url="url", html="html"):
    """The main text of every whole page: what varies within its layout, without boilerplate elements.

    Returns the ``keep`` columns with ``text`` (empty if there is none) and ``n_chars``.
    Character references are decoded, white space inside a block becomes one blank, and
    blocks are joined by a line feed in page order. A null page is empty; a page without a
    host, or with fewer than two others of its layout, has no template.
    """
    rows = pages.select(
        F.struct(*keep).alias("kept"), F.nullif(_host(url), F.lit("")).alias("host"), F.col(html).alias("html"))
    outlined = stored(map_texts(
        rows, ("kept", "host"), lambda batch: tuple(zip(*map(outline, batch))),
        "text string, places array<long>, layout long", "html"), "outlines")
    # Stored, so that its size is known: few templates are broadcast and no text is shuffled.
    templates = stored(layout_templates(outlined), "templates")
    joined = outlined.join(templates, ["host", "layout"], "left")
    # Blocks hold no line feeds, so the text splits into them again.
    blocks = F.arrays_zip(F.split("text", "\n").alias("block"), F.col("places").alias("place"))

    def varies(place):
        return ~F.array_contains("template", place)

    def heads_varying_text(place, at):
        """A heading such as "Method" recurs in articles, but belongs to the text below it."""
        return (place.bitwiseAND(F.lit(1)) == 1) & F.coalesce(varies(F.get("places", at + 1)), F.lit(False))

    varying = F.filter(blocks, lambda b, at: varies(b["place"]) | heads_varying_text(b["place"], at))
    text = F.when(F.col("template").isNull() | (F.col("text") == ""), F.col("text")).otherwise(
        F.array_join(F.transform(varying, lambda b: b["block"]), "\n"))
    return joined.select("kept.*", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
