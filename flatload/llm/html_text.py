"""Main text of web pages: markup tells blocks apart, a host suffix array finds boilerplate.

A page becomes a stream of text blocks. Elements that never hold article text (menus, scripts,
forms, ...) are left out while reading, and what a page declares to be its article is kept.
Everything else that it shows is undecided: a declared article may be just a card, and templates
seldom mark their notices and adverts. So the token streams of a host's pages are laid end to end, their suffixes sorted, and
runs of tokens found that distinct pages share. A block covered by such runs is boilerplate.

Suffixes are cut at the length of a run and sorted by digest: equal ones still meet, and a run
on every page of a large host is counted before it is shuffled.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatload.llm.common import map_arrow, read_table, settle

#: Elements whose content is no article text, wherever they stand.
DROPPED = frozenset("script style noscript template head title nav footer aside form button select textarea iframe object svg canvas dialog menu".split())
#: Elements whose raw content ends only at their own end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; any other tag starts a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Words in a class, id or role that mark an element as no article text.
MARKS = r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|sidebar|menu|nav\w*|breadcrumbs?|footer|comments?|disqus|related|share|social|popup|modal)"
#: Templates also use these words as parts of names, but an article may have a ``share-price``.
MARKED, MARKED_PART = re.compile(rf"(?:^|\s){MARKS}(?:$|\s)", re.I), re.compile(rf"(?:^|[\s_-]){MARKS}(?:$|[\s_-])", re.I)
ARTICLE = frozenset(("article", "main"))
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)", re.S)
#: The attributes of a tag up to its end. Nothing here is tried twice, however long or broken the tag.
ATTRIBUTES = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>""")
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

#: Tokens of a shared run; a shorter block counts as a run of its own.
RUN_TOKENS = 8
#: Distinct pages of a host that share a run of boilerplate.
RUN_PAGES = 3


def blocks(page: str) -> list[tuple[str, bool]]:
    """Text blocks in page order, and whether each lies in a declared article.

    A tag that the end of the page cuts off shows nothing.
    """
    found: list[tuple[str, bool]] = []
    line: list[str] = []
    open_: list[tuple[str, bool]] = []  # elements and whether they are dropped
    standing: Counter[str] = Counter()
    endless: set[str] = set()  # raw elements that have no end tag from here on
    dropped = articles = at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            found.append((text, articles > 0))
        line.clear()

    def leave() -> str:
        nonlocal dropped, articles
        name, was = open_.pop()
        standing[name] -= 1
        dropped -= was
        articles -= name in ARTICLE and not was
        return name

    while at < len(page):
        token = TOKEN.search(page, at)
        if not dropped:
            line.append(page[at:token.start() if token else len(page)])
        if not token:
            break
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        rest = ATTRIBUTES.match(page, at)
        if not rest:
            break
        at = rest.end()
        if name not in INLINE:
            close()
        if token[1]:
            while standing[name] and leave() != name:
                pass
        elif name not in VOID and not rest[1].endswith("/"):
            if name in RAW and name not in endless:
                if over := re.compile(rf"</{name}\s*>", re.I).search(page, at):
                    at = over.end()
                    continue
                endless.add(name)
            # an unclosed paragraph or list item ends where the next begins
            if name in ("p", "li") and open_ and open_[-1][0] == name:
                leave()
            mark = MARKED if articles or name in ARTICLE else MARKED_PART
            marked = name in DROPPED or name == "header" and not articles or name not in INLINE and name not in ("html", "body") and any(
                mark.search(a or b or c) for a, b, c in ATTRIBUTE.findall(rest[1]))
            open_.append((name, marked))
            standing[name] += 1
            dropped += marked
            articles += name in ARTICLE and not marked
    close()
    return found


def _runs(block: str) -> list[bytes]:
    """Digests of the runs that start at each token of a block."""
    words = block.lower().split()
    reach = max(1, len(words) - RUN_TOKENS + 1)
    return [xxhash.xxh3_128_digest(" ".join(words[i:i + RUN_TOKENS])) for i in range(reach)]


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Rows ``(id_col, url_col, text, n_chars)``, one per page.

    Blocks are joined by line feeds; a page without main text, null or empty, has text ``""``.
    What lies in a declared article stays, however often it is repeated. Any other block goes when
    more than half of its tokens lie in runs that at least ``RUN_PAGES`` pages of the host share. Null urls are one host. Page ids are integers; repeated ids are separate pages.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")))

    def parse(batch: pa.RecordBatch) -> pa.RecordBatch:
        read = [blocks(p or "") for p in batch.column(3).to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([[t for t, _ in own] for own in read], pa.list_(pa.string())),
                                           pa.array([[n for n, (_, sure) in enumerate(own) if not sure] for own in read], pa.list_(pa.int32()))], [id_col, url_col, "host", "blocks", "open"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    parsed = settle(map_arrow(pages.select(id_col, url_col, host.alias("host"), html_col),  parse,
                              f"`{id_col}` {kinds[id_col]}, `{url_col}` string, host string, blocks array<string>, open array<int>")
                    .withColumn("row", F.monotonically_increasing_id()), "page-blocks")

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(h, r, n, d, 1) for h, r, own, texts in zip(*(c.to_pylist() for c in batch.columns), strict=True) for n in own for d in _runs(texts[n])]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int32()), strict=True)],
                                             ["host", "row", "block", "run", "uses"])

    undecided = parsed.where(F.size("open") > 0)
    starts = settle(undecided.select("host", "row", "open", "blocks").mapInArrow(suffixes, "host string, row long, block int, run binary, uses int"), "host-suffixes")
    shared = starts.select("host", "run", "row").distinct().groupBy("host", "run").count().where(F.col("count") >= RUN_PAGES).drop("count")
    covered = starts.join(shared, ["host", "run"], "left_semi").groupBy("row", "block").agg(F.sum("uses").alias("shared"))
    every = starts.groupBy("row", "block").agg(F.sum("uses").alias("starts"))
    gone = every.join(covered, ["row", "block"]).where("2 * shared > starts").groupBy("row").agg(F.collect_set("block").alias("gone"))
    text = F.filter("blocks", lambda b, i: ~F.array_contains(F.coalesce("gone", F.array().cast("array<int>")), i))
    return (parsed.join(gone, "row", "left").select(id_col, url_col, F.array_join(text, "\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, folder, "pages"))
