"""Main text of web pages by the distribution of text over their blocks.

Markup is stripped into one line of text per block, and lines of menus, headers, footers, adverts,
notices, forms and comments are left out.  The lengths are summed over a sliding window of lines.  The
text surges where the sum rises above a threshold and dives where it falls below again, and what lies
between is the main text.  Article tags only give weight: where they hold most of the text, their lines
count more than others, and where they do not, they are cards beside the story and count less.  On the
side that holds most of the text, short lines before the first surge and after the last dive belong to
it too, as headlines and closing words do.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.llm.hashing import map_rows

WINDOW_LINES = 3
#: Characters in a window at which the main text begins.
SURGE_CHARS = 120
#: How much a line counts within articles and outside, where articles hold most of the text and where not.
WEIGHTS = {True: (8, 0.25), False: (0.25, 1)}

RAW = "script style noscript template textarea svg iframe object select title".split()
ASIDE = "nav header footer aside form dialog menu button head".split()
ARTICLE = "article main".split()
BLOCKS = set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
) | set(ASIDE)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark a block as something other than the article.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|"
    r"newsletter|subscri\w*|paywall|comments?|commentlist|disqus|replies|respond|sidebar|side-?nav|widgets?|menu|nav\w*|"
    r"breadcrumbs?|pagination|pager|footer|header|masthead|share|sharing|social|related|recommend\w*|tags|toolbar|"
    r"complementary|contentinfo|search|login|signup)(?=$|[\s_-])",
    re.IGNORECASE,
)
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(RAW) + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
HEADER = re.compile(r"\bheader\b", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)


def lines(page: str) -> list[tuple[str, bool, bool]]:
    """Text of every block in page order, whether it is aside, and whether an article holds it."""
    out: list[tuple[str, bool, bool]] = []
    pieces: list[str] = []
    aside_tag, aside_depth, article = "", 0, 0

    def end_line() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            out.append((text, aside_depth > 0, article > 0))
        pieces.clear()

    # A last tag without an end reaches to the end of the page.
    at, page = 0, page + ">"
    for m in MARKUP.finditer(page):
        pieces.append(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if not tag or (tag not in BLOCKS and tag not in ASIDE and not m["attributes"] and tag != aside_tag):
            continue
        closing, attributes = bool(m["close"]), m["attributes"] or ""
        if tag in BLOCKS:
            end_line()
        if aside_depth:
            if tag == aside_tag and not attributes.endswith("/"):
                aside_depth += -1 if closing else 1
        elif tag in ARTICLE:
            article = max(0, article + (-1 if closing else 1))
        elif not closing and tag not in VOID and not attributes.endswith("/") and tag not in ("html", "body"):
            names = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)) if attributes else ""
            # An article's own header holds its headline.
            own_header = article and tag == "header"
            names = HEADER.sub("", names) if article else names
            if (tag in ASIDE and not own_header) or (names and ASIDE_NAMES.search(names)) or (attributes and HIDDEN.search(attributes)):
                end_line()
                aside_tag, aside_depth = tag, 1
    pieces.append(page[at:-1])
    end_line()
    return out


def main_text(page: str) -> str:
    """The main text's blocks, joined by empty lines; empty if the page has none."""
    found = [(text, article) for text, aside, article in lines(page) if not aside]
    held = sum(len(text) for text, article in found if article)
    in_article = 2 * held >= sum(len(text) for text, _ in found)
    # A window does not reach across the border of an article: each side has its own lines.
    sides = {side: [i for i, (_, article) in enumerate(found) if article == side] for side in (True, False)}
    sums = {
        side: [weight * sum(len(found[i][0]) for i in own[at : at + WINDOW_LINES]) for at in range(len(own))]
        for (side, own), weight in zip(sides.items(), WEIGHTS[in_article], strict=True)
    }
    surge = min(SURGE_CHARS, max(map(max, filter(None, sums.values())), default=0))
    kept: set[int] = set()
    for side, own in sides.items():
        surging = [at for at, size in enumerate(sums[side]) if size >= surge]
        if surging and side == in_article:
            kept.update(own)
        for at in surging:
            kept.update(own[at : at + WINDOW_LINES])
    return "\n\n".join(found[i][0] for i in sorted(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``.

    The text is empty for a null or empty page and for one without main text.  Other columns are
    ignored, and repeated rows are extracted alike.
    """

    def run(batch: pa.RecordBatch) -> dict:
        texts = [main_text(page or "") for page in batch["html"].to_pylist()]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())}

    return map_rows(pages.select("page_id", "url", "html"), run, "page_id long, url string, text string")
