"""Main text of web pages by wrapper induction.

Pages of one host come from few templates.  Every page is read into a small
tree of its block elements, in which runs of like siblings count once.  The
host's commonest tree is its reference, and every other tree of the host is
aligned with it by simple tree matching.  A text that recurs in its slot on enough
pages of the host is template; all other text is the content, except in elements
that by their tag or name surround an article.  Text that the page itself marks as its
article is content even where it recurs, as headings do.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import keep, lookup
from panelcast.llm.url_filter import host_of
from panelcast.session import ship_package

#: Distinct pages a text must stand on to be template: half of a small host's, within
#: these limits, and this share of a large host's, where a few may be near copies.
LEAST_PAGES, ENOUGH_PAGES, ENOUGH_SHARE = 3, 8, 0.05
LINKED_SHARE = 0.5
#: Levels of the tree from which on plain wrappers, and all elements, belong to the one around them.
DEEP, DEEPEST = 150, 300
MOST = 0.8  # part of a page's varying text that no name sets aside

STATS = ("length", "linked", "all_length", "all_linked")

#: Elements that flow inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data dfn em font i kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr ins del label".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never main text.
ASIDE = frozenset(
    "head title nav footer aside form button select textarea noscript iframe svg object template dialog menu".split()
)
#: Class names and ids, without digits, of what surrounds an article.
ASIDE_NAMES = frozenset(
    "ad ads adv advert advertisement ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper adsbygoogle banner "
    "breadcrumb breadcrumbs comment comments comment-body comment-content comment-form comment-list comments-area "
    "comments-list comments-section consent cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice "
    "disqus disqus-thread footer gdpr header main-nav masthead menu modal nav navbar nav-menu navigation newsletter "
    "newsletter-signup notice notices page-footer popup promo related related-articles related-content related-posts "
    "reply replies share share-buttons sharing sidebar sidebar-left sidebar-right site-footer site-header "
    "site-navigation social social-links social-share sponsor sponsored subscribe toolbar widget widget-area".split()
)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Node:
    """A block element; ``name`` is its tag, its classes and its id."""

    name: str
    children: list[Node] = field(default_factory=list)
    number: int = 0


def _number(node: Node, at: int = 0) -> int:
    """Number the nodes in document order; returns the next number."""
    node.number = at
    for child in node.children:
        at = _number(child, at + 1)
    return at


def _shape(node: Node) -> list:
    return [node.name, *map(_shape, node.children)]


def read_page(source: str) -> tuple[list, list[tuple[int, str, int]]]:
    """The page's tree and its text blocks: node number, text, characters in links."""
    root = Node("")
    stack, blocks, run, linked, links = [(root, "", 0)], [], [], 0, 0

    unclosed: Counter[str] = Counter()

    def flush() -> None:
        nonlocal run, linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            blocks.append((stack[-1][0], text, min(linked, len(text))))
        run, linked = [], 0

    def close(tag: str) -> None:
        while unclosed[tag]:
            closed = stack.pop()[1]
            unclosed[closed] -= 1
            if closed == tag:
                break

    at = 0
    for token in _TOKEN.finditer(source):
        text = source[at : token.start()]
        run.append(text)
        linked += len(text) if links else 0
        at = token.end()
        end, tag = token[2], (token[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if end else 1
        if tag == "br":
            run.append(" ")
        if tag in INLINE or tag in VOID and tag != "hr":
            continue
        flush()
        links = 0
        if end:
            close(tag)
            continue
        if stack[-1][1] == "p" or tag in ("li", "td", "tr", "dt", "dd", "option") and stack[-1][1] == tag:
            close(stack[-1][1])
        if tag == "hr":
            continue
        given = " ".join("".join(m) for m in _NAMES.findall(token[4] or "")).lower().split()
        names = sorted({re.sub("[^a-z]+", "-", n).strip("-") for n in given} - {""})
        unclosed[tag] += 1
        around, _, depth = stack[-1]
        if depth >= (DEEP if tag in ("div", "span", "section") and not names else DEEPEST):
            stack.append((around, tag, depth))
            continue
        name, siblings = " ".join([tag, *names]), around.children
        if not siblings or siblings[-1].name != name:
            siblings.append(Node(name))
        stack.append((siblings[-1], tag, depth + 1))
    run.append(source[at:])
    flush()
    _number(root)
    return _shape(root), [(node.number, text, share) for node, text, share in blocks]


def tree_from(shape: list) -> Node:
    """The numbered tree that ``read_page`` described."""

    def build(part: list) -> Node:
        return Node(part[0], [build(p) for p in part[1:]])

    root = build(shape)
    _number(root)
    return root


def match_trees(a: Node, b: Node, pairs: dict[int, int] | None = None) -> int:
    """Nodes in the largest order-preserving match of two trees (simple tree
    matching); fills ``pairs`` with ``a``'s numbers to ``b``'s."""
    if a.name != b.name:
        return 0
    rows, columns = len(a.children), len(b.children)
    score = [[match_trees(x, y) for y in b.children] for x in a.children]
    best = [[0] * (columns + 1) for _ in range(rows + 1)]
    for i in range(rows):
        for j in range(columns):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + score[i][j])
    if pairs is not None:
        pairs[a.number] = b.number
        i, j = rows, columns
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                match_trees(a.children[i], b.children[j], pairs)
    return best[rows][columns] + 1


def slots_of(shape: str, reference: str) -> list[str]:
    """The slot of each node: its partner in the reference, else its own path."""
    pairs: dict[int, int] = {}
    tree = tree_from(json.loads(shape))
    match_trees(tree, tree_from(json.loads(reference)), pairs)
    slots: list[str] = []

    def visit(node: Node, path: str) -> None:
        here = f"{path}/{node.name}"
        slots.append(str(pairs[node.number]) if node.number in pairs else here)
        for child in node.children:
            visit(child, here)

    visit(tree, "")
    return slots


def marked_nodes(tree: Node) -> set[int]:
    """Nodes in ``article`` elements, or in ``main`` if the page has no article."""

    def inside(tag: str) -> set[int]:
        found, waiting = set(), [(tree, False)]
        while waiting:
            node, within = waiting.pop()
            within = within or node.name.split(" ")[0] == tag
            if within:
                found.add(node.number)
            waiting += [(child, within) for child in node.children]
        return found

    return inside("article") or inside("main")


def content_nodes(shape: str, slots: list[str], stats: dict[str, tuple[float, ...]]) -> dict[int, bool]:
    """Numbers of the nodes whose text is main text: all that vary or are marked
    as article, and are not aside; and whether each is marked.

    ``stats`` has for each slot its characters per page and those of them in
    links, both without template, then both with it.  A name, or being a form,
    sets an element aside only if the main text can be elsewhere: not if it
    holds every ``main`` (or, without one, every ``article``) of the page or most
    of its varying text.
    """
    tree = tree_from(json.loads(shape))
    marked = marked_nodes(tree)
    weight: dict[int, float] = {}
    held: dict[int, tuple[float, int, int]] = {}  # varying text, main and article elements in a node

    def weigh(node: Node) -> tuple[float, int, int]:
        tag = node.name.split(" ")[0]
        if tag in ASIDE and tag != "form":
            return 0.0, 0, 0
        counts = stats.get(slots[node.number], (0.0,) * 4)
        length, in_links = counts[2:] if node.number in marked else counts[:2]
        own = weight[node.number] = 0.0 if in_links > LINKED_SHARE * length else length
        parts = [(own, 0, 0), *map(weigh, node.children)]
        text, mains, articles = (sum(column) for column in zip(*parts, strict=True))
        held[node.number] = text, mains + (tag == "main" and text > 0), articles + (tag == "article" and text > 0)
        return held[node.number]

    whole, all_mains, all_articles = weigh(tree)

    def central(node: Node) -> bool:
        text, mains, articles = held[node.number]
        holds_all = mains == all_mains if all_mains else articles == all_articles > 0
        return holds_all or text > MOST * whole

    found: list[int] = []

    def gather(node: Node, inside: bool) -> None:
        tag, *names = node.name.split(" ")
        if node.number not in held or tag == "header" and not inside:
            return
        if (tag == "form" or ASIDE_NAMES & set(names)) and not central(node):
            return
        if weight[node.number]:
            found.append(node.number)
        for child in node.children:
            gather(child, inside or tag in ("article", "main"))

    gather(tree, False)
    return {n: n in marked for n in found}


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text``, ``n_chars``.

    A block's white space becomes single spaces; blocks are joined by one space
    in page order.  A page that is null, empty or without main text has an empty
    ``text``.  Pages without a host are treated as one host.  Repeated rows and
    copies of an article don't make its text template.  Other columns are
    ignored.
    """
    ship_package(pages.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [read_page(source or "") for source in batch.pop("html")]
            batch["shape"] = [json.dumps(shape) for shape, _ in found]
            batch["blocks"] = [[{"node": n, "text": t, "linked": k} for n, t, k in blocks] for _, blocks in found]
            yield batch

    source = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        host_of(F.col(url_col)).alias("host"),
        F.col(html_col).alias("html"),
    )
    id_type = source.schema["page_id"].dataType.simpleString()
    parsed = keep(
        source.mapInPandas(
            read,
            f"page_id {id_type}, url string, host string, shape string, "
            "blocks array<struct<node: int, text: string, linked: int>>",
        ),
        "page-blocks",
    )
    shapes = parsed.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.approx_count_distinct(F.xxhash64("blocks.text")).alias("distinct")
    )
    half = F.least(F.lit(ENOUGH_PAGES), F.greatest(F.lit(LEAST_PAGES), F.ceil(F.sum("distinct") / 2)))
    reference = shapes.groupBy("host").agg(
        F.max_by("shape", F.struct("pages", "shape")).alias("reference"),
        F.greatest(half, F.ceil(ENOUGH_SHARE * F.sum("distinct"))).cast("int").alias("enough"),
    )

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["slots"] = [slots_of(s, r) for s, r in zip(batch["shape"], batch.pop("reference"), strict=True)]
            batch["inner"] = [
                list(content_nodes(shape, slots, dict.fromkeys(slots, (1.0, 0.0, 1.0, 0.0))))
                for shape, slots in zip(batch["shape"], batch["slots"], strict=True)
            ]
            yield batch

    aligned = keep(
        shapes.drop("distinct")
        .join(reference, "host")
        .mapInPandas(align, "host string, shape string, pages long, enough int, slots array<string>, inner array<int>"),
        "aligned-shapes",
    )
    slot = F.get("slots", F.col("b.node"))
    varies = F.col("on_pages") < F.col("enough")
    # Copies of an article under other menus or adverts count as one page.
    article = F.transform(F.filter("blocks", lambda b: F.array_contains("inner", b["node"])), lambda b: b["text"])
    per_slot = (
        parsed.select("host", "shape", "blocks")
        .join(lookup(aligned.drop("pages"), 4096), ["host", "shape"])
        .select("host", "slots", "enough", F.xxhash64(article).alias("page"), F.explode("blocks").alias("b"))
        .select("host", slot.alias("slot"), "enough", "page", F.xxhash64("b.text").alias("hash"), F.length("b.text").alias("n"), "b.linked")
        .groupBy("host", "slot", "enough", "hash")
        .agg(F.count_distinct("page").alias("on_pages"), F.sum("n").alias("n"), F.sum("linked").alias("linked"))
        .groupBy("host", "slot")
        .agg(
            F.sum(F.when(varies, F.col("n")).otherwise(0)).alias("length"),
            F.sum(F.when(varies, F.col("linked")).otherwise(0)).alias("linked"),
            F.sum("n").alias("all_length"),
            F.sum("linked").alias("all_linked"),
            F.collect_list(F.when(~varies, F.col("hash"))).alias("template"),
        )
    )
    slot_pages = (
        aligned.select("host", "pages", F.explode(F.array_distinct("slots")).alias("slot"))
        .groupBy("host", "slot")
        .agg(F.sum("pages").alias("pages"))
    )
    stat = F.struct("slot", "template", *((F.col(c) / F.col("pages")).alias(c) for c in STATS))
    wrappers = per_slot.join(slot_pages, ["host", "slot"]).groupBy("host").agg(F.collect_list(stat).alias("stats"))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            content = []
            for shape, slots, stats in zip(batch["shape"], batch.pop("slots"), batch.pop("stats"), strict=True):
                nodes = content_nodes(shape, list(slots), {s["slot"]: tuple(s[c] for c in STATS) for s in stats})
                template = {s["slot"]: s["template"] for s in stats}
                content.append(
                    [{"node": n, "template": [] if marked else list(template[slots[n]])} for n, marked in nodes.items()]
                )
            batch["content"] = content
            yield batch

    chosen = keep(
        aligned.drop("pages", "enough", "inner")
        .join(wrappers, "host")
        .mapInPandas(choose, "host string, shape string, content array<struct<node: int, template: array<long>>>"),
        "wrappers",
    )
    kept = F.filter(
        "blocks",
        lambda b: F.exists(
            "content", lambda c: (c["node"] == b["node"]) & ~F.array_contains(c["template"], F.xxhash64(b["text"]))
        ),
    )
    text = F.coalesce(F.array_join(F.transform(kept, lambda b: b["text"]), " "), F.lit(""))
    return (
        parsed.join(lookup(chosen, 2048), ["host", "shape"], "left")
        .select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
