"""The main text of web pages, by wrapper induction over the pages of a host.

Pages of one site are filled into the same frame.  The element trees of a host's
pages are aligned with its most common one by simple tree matching, so that each
place of the frame can be followed over all pages.  Places that hold the same few
texts everywhere are the frame; places whose texts vary are content.

Pages are parsed once.  After that only the distinct outlines of element trees
are aligned, and counts and texts stay in Spark's own expressions, so that a
host with very many pages needs no task of its own.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.page_blocks import page_blocks
from roadwatch.llm.storage import stored
from roadwatch.llm.texts import text_runs

# A place belongs to the frame if so many different pages or more have it, with
# at most one text for so many of them.
FRAME_PAGES, PAGES_PER_TEXT = 5, 5
_BLOCKS = "array<struct<element:int,text:string,linked:int>>"
_ARROW_BLOCKS = pa.list_(pa.struct([("element", pa.int32()), ("text", pa.string()), ("linked", pa.int32())]))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_runs(batches, "html"):
        outlines, blocks = zip(*(page_blocks(html or "") for html in batch.column("html").to_pylist()))
        found = [[{"element": e, "text": t, "linked": n} for e, t, n in page] for page in blocks]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("url"), batch.column("host"), pa.array(outlines), pa.array(found, _ARROW_BLOCKS)],
            ["id", "url", "host", "outline", "blocks"])


def _children(outline: list[list]) -> list[list[int]]:
    children, path = [[] for _ in outline], []
    for place, (depth, _) in enumerate(outline):
        del path[depth:]
        if path:
            children[path[-1]].append(place)
        path.append(place)
    return children


def align(outline: str, frame: str) -> list[str]:
    """For each element of ``outline``, its place in ``frame``.

    Simple tree matching: elements match if their labels do, and children
    match in order so that as many elements as possible find a partner.
    An element without one is placed by its label below its parent's place.
    """
    a, b = json.loads(outline), json.loads(frame)
    below_a, below_b = _children(a), _children(b)
    tables = {}

    def matched(i: int, j: int) -> int:
        if a[i][1] != b[j][1]:
            return 0
        if (i, j) not in tables:
            table = [[0] * (len(below_b[j]) + 1)]
            for x in below_a[i]:
                row = [0]
                for k, y in enumerate(below_b[j]):
                    row.append(max(row[k], table[-1][k + 1], table[-1][k] + matched(x, y)))
                table.append(row)
            tables[i, j] = table
        return tables[i, j][-1][-1] + 1

    places, pairs = {}, [(0, 0)] if matched(0, 0) else []
    while pairs:
        i, j = pairs.pop()
        places[i] = str(j)
        x, y = len(below_a[i]), len(below_b[j])
        while x and y:
            table = tables[i, j]
            if table[x][y] == table[x - 1][y]:
                x -= 1
            elif table[x][y] == table[x][y - 1]:
                y -= 1
            else:
                x, y = x - 1, y - 1
                pairs.append((below_a[i][x], below_b[j][y]))
    for i, children in enumerate(below_a):
        places.setdefault(i, a[i][1])
        for x in children:
            places.setdefault(x, f"{places[i]}/{a[x][1]}")
    return [places[i] for i in range(len(a))]


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = [align(a, b) for a, b in zip(batch.column("outline").to_pylist(), batch.column("frame").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("tree"), pa.array(places, pa.list_(pa.string()))],
                                         ["host", "tree", "places"])


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``id, url, text`` of every page: the text of its article, a line for each block.

    Left out are elements that by their kind, class, id or role hold no article
    (menus, forms, comments and so on), the frame of the page's host, and lists
    of links outside an article.  White space within a block becomes one
    space.  Null or empty pages give an empty text; pages without a host in
    their URL count as one host; repeated pages each have their row.
    """
    url = pages[url_column]
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^[^/?#]*://([^/?#]*)", 1), F.lit(""))).alias("host")
    rows = pages.select(pages[id_column].alias("id"), url.alias("url"), host, pages[html_column].alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    parsed = rows.mapInArrow(_parse, f"id {kind}, url string, host string, outline string, blocks {_BLOCKS}")
    parsed = stored(parsed.withColumn("tree", F.xxhash64("outline")), "page_blocks")

    outlines = parsed.groupBy("host", "tree").agg(F.first("outline").alias("outline"), F.count(F.lit(1)).alias("pages"))
    frames = outlines.groupBy("host").agg(F.max(F.struct("pages", "outline"))["outline"].alias("frame"))
    places = stored(outlines.join(frames, "host").mapInArrow(_align, "host string, tree long, places array<string>"), "page_places")

    block = parsed.select("host", "tree", F.xxhash64("blocks.text").alias("page"), F.inline("blocks"))
    at = block.join(places, ["host", "tree"]).groupBy("host", F.element_at("places", F.col("element") + 1).alias("place")).agg(
        F.approx_count_distinct("page").alias("pages"), F.approx_count_distinct("text").alias("texts"),
        F.sum(F.length("text")).alias("letters"), F.sum("linked").alias("linked"))
    is_frame = (F.col("pages") >= FRAME_PAGES) & (F.col("texts") * PAGES_PER_TEXT <= F.col("pages"))
    left_out = at.where(is_frame | (F.col("linked") * 2 > F.col("letters"))).select("host", "place")

    element = places.select("host", "tree", F.posexplode("places").alias("element", "place"))
    dropped = element.join(left_out, ["host", "place"]).groupBy("host", "tree").agg(F.collect_list("element").alias("dropped"))
    kept = F.filter("blocks", lambda b: F.col("dropped").isNull() | ~F.array_contains("dropped", b["element"]))
    return parsed.join(stored(dropped, "page_frames"), ["host", "tree"], "left").select(
        "id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
