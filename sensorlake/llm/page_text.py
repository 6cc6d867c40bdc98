"""Main text of web pages: page differencing against the nearest URL of the same host.

Pages of a site share their frame (menus, notices, adverts, footers).  Each page is compared
with the page before or after it in the order of host and path, whichever has more of its path
in common; the text lines of both are aligned by their longest common subsequence, and the shared
lines are deleted.  Copies of a page say nothing about its frame: pages of a host with the same text
take one place in that order, and another version of the same path is only compared where the host
has no other page beside it.

Markup settles the clear cases.  Lines inside an element that can only be frame (``nav``, ``footer``, a
``class`` of "ad" and so on) go even where the neighbour has other ones, and lines inside the page's
``article`` stay even where the neighbour quotes them.  An element whose name only hints at frame, such as
"share-price" or "related-work", is left to the neighbour wherever it lies: its lines go if both pages have them.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import in_order, map_columns, part_offsets, read_columns, stored

#: Comments and tags as browsers read them: quotes enclose a value only right behind its "=".
TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^\s>"'][^\s>]*)?)*+)(?:>|\Z)
    |<(?:[!?]|/(?=[^a-zA-Z]))[^>]*(?:>|\Z)""", re.S | re.X
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "title", "svg", "textarea", "select", "iframe", "object"}
#: Elements that hold the page's frame.
FRAME = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
#: Words that, as a whole class, id or role, mark an element as frame; in a longer name they only hint at it.
FRAME_WORDS = {
    "ad", "ads", "adbox", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "masthead",
    "menu", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted",
    "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
    "widget",
}
#: Longer names that are as clear, without the marks between their words.
FRAME_NAMES = FRAME_WORDS | {
    "adbanner", "adcontainer", "adslot", "adunit", "adwrapper", "commentform", "commentlist", "commentsection",
    "cookiebanner", "cookieconsent", "cookienotice", "mainmenu", "mainnav", "newslettersignup", "pagefooter",
    "pageheader", "relatedarticles", "relatedposts", "sharebuttons", "sitefooter", "siteheader", "sitenav",
    "socialbuttons", "sociallinks", "socialshare", "sponsoredcontent", "usercomments",
}
#: Elements that never hold content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements within a line; any other tag ends the line.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Standing of a line: text of the article, left to the neighbour page, or frame.
MAIN, OPEN, CLOSED = 1, 0, -1


def marked_standing(name: str, attributes: str) -> int | None:
    """What an element's own name, class, id or role says of its lines: ``CLOSED`` where it can only be
    frame, ``OPEN`` where it may be, else nothing."""
    if name in FRAME:
        return CLOSED
    if "=" not in attributes or name in ("html", "body", "main"):
        return None
    hinted = False
    for _, value in NAMES.findall(attributes):
        for token in value.strip("\"'").split():
            if re.sub(r"[^a-z]", "", token.lower()) in FRAME_NAMES:
                return CLOSED
            words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", token)]
            hinted |= bool(words) and not FRAME_WORDS.isdisjoint((words[0], words[-1]))
    return OPEN if hinted and name != "article" else None  # an article "has-comments" and is one still


def text_lines(html: str) -> list[tuple[str, int]]:
    """The page's lines of text, each with its standing: in the article, in the frame, or open.

    Character references are decoded and white space inside a line becomes one space.  An
    unclosed element ends with its parent, an unclosed comment or tag with the page.
    """
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    stack: list[tuple[str, int]] = []  # open elements that change the standing, with the one before
    standing, at = OPEN, 0

    def end_line() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append((text, standing))

    while True:
        tag = TOKEN.search(html, at)
        parts.append(html[at : tag.start() if tag else len(html)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in SILENT and not tag[1]:
            end_line()
            if name == "svg" and tag[0].endswith("/>"):  # elsewhere the slash closes nothing
                continue
            close = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if tag[1]:
            if any(n == name for n, _ in stack):
                end_line()
                while True:
                    n, standing = stack.pop()
                    if n == name:
                        break
            elif name not in INLINE:
                end_line()
            continue
        marked = marked_standing(name, tag[3])
        if name not in INLINE or marked is not None:
            end_line()
        if name in VOID:
            continue
        if marked is not None:
            stack.append((name, standing))
            standing = min(standing, marked)
        elif name in ("article", "main") and standing == OPEN:
            stack.append((name, standing))
            standing = MAIN
        elif any(n == name for n, _ in stack):  # so that its end tag doesn't end the outer one of that name
            stack.append((name, standing))
    end_line()
    return lines


def shared_lines(a: list[int], b: list[int]) -> list[int]:
    """Places in ``a`` that a longest common subsequence with ``b`` uses.

    Row by row over ``a``, the lengths are kept as bits of one integer over ``b`` (a zero where
    the length grows), so a page of n lines costs n operations on n-bit numbers.
    """
    places: dict[int, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows, row = [], full
    for line in a:
        hit = row & places.get(line, 0)
        row = (row + hit | row - hit) & full
        rows.append(row)
    out, j = [], len(b)
    for i in range(len(a) - 1, -1, -1):
        before = rows[i - 1] if i else full
        below = (1 << j) - 1
        grown = (~rows[i] & below).bit_count()
        if not grown:
            break
        if (~before & below).bit_count() == grown:
            continue  # as long without this line
        out.append(i)
        j = (places[a[i]] & below).bit_length() - 1  # its last partner leaves most room for earlier lines
    return out[::-1]


def line_hash(text: str) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(text.encode()) - (1 << 63)


def common_path(a: str, b: str) -> Column:
    """Place of the first part in which two paths differ; 0 for the same path, whatever its ending."""
    parts = [F.split(F.regexp_replace(c, r"(?:\.\w+|/)$", ""), "/") for c in (a, b)]
    return F.array_position(F.zip_with(*parts, lambda x, y: x.eqNullSafe(y)), False)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each row of ``pages(page_id, url, html)``.

    A null or empty page has an empty text; a null URL has no neighbour and loses only what its
    markup shows to be frame.  Repeated rows each get their row.  Other columns are not read.
    Only URLs and line hashes are sorted to find neighbours; the texts move once, to meet the
    lines to delete.
    """
    key = F.xxhash64("page_id", "url", "html")

    def outline(batch: pa.RecordBatch) -> dict:
        lines = [text_lines(h or "") for h in batch["html"].to_pylist()]
        around = [[(t, standing) for t, standing in page if standing != MAIN] for page in lines]
        return {
            "page_key": batch["page_key"], "host": batch["host"], "path": batch["path"],
            "content": [line_hash("\n".join(f"{s} {t}" for t, s in page if s != CLOSED)) for page in lines],
            "hashes": [[line_hash(t) for t, _ in page] for page in around],
            "open": [[i for i, (_, standing) in enumerate(page) if standing == OPEN] for page in around],
        }

    source = pages.select("page_id", "url", "html").withColumn("page_key", key)
    parts = source.select(
        "page_key", "html", F.lower(F.regexp_extract("url", r"^(?:\w+:)?//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract("url", r"^(?:(?:\w+:)?//[^/?#]*)?([^?#]*)", 1).alias("path"),
    ).where("url is not null")
    outlines = stored(map_columns(
        parts, outline,
        "page_key bigint, host string, path string, content bigint, hashes array<bigint>, open array<int>",
    ), "page_outlines")
    texts = outlines.groupBy("host", "content").agg(F.min(F.struct("path", "page_key", "open", "hashes")).alias("first"))
    placed = stored(in_order(texts.select("host", "content", "first.*"), "host", "path", "page_key"), "page_order")
    ranked = placed.join(part_offsets(placed), "part").withColumn("rank", F.col("before") + F.col("pos"))
    places = ranked.select("rank", "host", "path")
    beside = places.select(
        F.explode(F.array(F.col("rank") - 1, F.col("rank") + 1)).alias("rank"),
        F.col("rank").alias("near"), F.col("host").alias("near_host"), F.col("path").alias("near_path"),
    )
    nearest = places.join(beside, "rank").where("host = near_host").groupBy("rank").agg(
        F.max(F.struct(common_path("path", "near_path").alias("common"), "near"))["near"].alias("near")
    )
    pairs = (
        ranked.where(F.size("open") > 0).select("rank", "host", "content", "open", "hashes").join(nearest, "rank")
        .join(ranked.select(F.col("rank").alias("near"), F.col("hashes").alias("near_hashes")), "near")
    )

    def differ(batch: pa.RecordBatch) -> dict:
        pages = zip(*(batch[c].to_pylist() for c in ("open", "hashes", "near_hashes")))
        return {
            "host": batch["host"], "content": batch["content"],
            "shared": [shared_lines([own[i] for i in places], near) for places, own, near in pages],
        }

    frames = map_columns(
        pairs.select("host", "content", "open", "hashes", "near_hashes"), differ,
        "host string, content bigint, shared array<int>",
    ).where(F.size("shared") > 0)
    frames = (
        outlines.select("page_key", "host", "content").join(frames, ["host", "content"])
        .select("page_key", "shared").dropDuplicates(["page_key"])
    )

    def extract(batch: pa.RecordBatch) -> dict:
        texts = []
        for html, shared in zip(batch["html"].to_pylist(), batch["shared"].to_pylist()):
            drop, kept, place = set(shared or ()), [], 0
            for text, standing in text_lines(html or ""):
                if standing == MAIN or standing == OPEN and place not in drop:
                    kept.append(text)
                place += standing == OPEN
            texts.append(" ".join(kept))
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    joined = source.join(frames, "page_key", "left").select("page_id", "url", "html", "shared")
    return map_columns(joined, extract, "page_id bigint, url string, text string")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every crawled page, without the frame that its site repeats."""
    return main_text(read_columns(spark, folder, "pages", "page_id", "url", "html")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
