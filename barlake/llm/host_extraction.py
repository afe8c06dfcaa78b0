"""Extract main texts with the container paths that the pages of a host agree on.

Every page scores its containers by all text below them that is not links, and votes for
the best. The votes are added up by host and generalised path (tags and classes, without
numbers), and texts that a host repeats from page to page are counted. A second pass takes
from each page what is under its host's winning paths, without the boxes that are repeated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import stored
from barlake.llm.page_text import Block, blocks, container

#: A path wins if it has this share of its host's votes, so a host has ten winners at most.
WINNING_SHARE = 0.1
#: A container's text belongs to the site if this share of the host's pages has it, and so many pages.
REPEATED_SHARE, REPEATED_PAGES = 0.1, 3
#: Winning paths decide what a page's article is if they hold more than this share of its own text.
HELD_SHARE = 0.2
#: A winner without an article element gives way to the container around it if that adds at most this share.
ADDED_SHARE = 0.25


def host_of(url: Column) -> Column:
    """Lower-case host name of a URL; empty text if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))


def _digest(*texts: str) -> int:
    return int.from_bytes(blake2b("\0".join(texts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


class Part(NamedTuple):
    """All blocks of a page directly in one container: their digest, and their characters outside and in links."""

    digest: int
    plain: int
    linked: int


def page_parts(page: list[Block]) -> dict[str, Part]:
    """The containers of a page by path."""
    held: dict[str, list[Block]] = defaultdict(list)
    for block in page:
        held[block.path].append(block)
    return {
        path: Part(
            _digest(path, *(b.text for b in found)),
            sum(max(0, len(b.text) - b.linked) for b in found),
            sum(b.linked for b in found),
        )
        for path, found in held.items()
    }


def _is_within(path: str, outer: str) -> bool:
    """Whether a container is ``outer`` or in it. The body speaks only for the text directly in it."""
    return path == outer or (path.startswith(f"{outer}/") and outer.rsplit("/", 1)[-1].split(".")[0] not in ("", "html", "body"))


def best_container(parts: dict[str, Part]) -> str:
    """The container a page votes for: its article or main element, else the innermost with most of its text.

    A container counts with all text below it.
    """
    below: dict[str, int] = defaultdict(int)
    for path, part in parts.items():
        names = path.split("/")
        around = ["/".join(names[:i]) for i in range(1, len(names) + 1)]
        for outer in [container(path)] if _is_article(container(path)) else around:
            below[outer] += part.plain
    articles = {path: n for path, n in below.items() if n and _is_article(path)}
    if articles:
        return max(articles, key=lambda path: (articles[path], path))
    total = sum(part.plain for part in parts.values())
    return max((path for path, n in below.items() if n * 2 >= total), key=lambda path: (path.count("/"), path))


def _is_article(path: str) -> bool:
    return path.rsplit("/", 1)[-1].split(".")[0] in ("article", "main")


def host_paths(pages: DataFrame) -> DataFrame:
    """``host, paths, repeated``: winning container paths and digests of repeated containers, from ``host, html``."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                page = blocks(html.as_py())
                parts = page_parts(page)
                whole = _digest(*(b.text for b in page))
                rows += [(host, path, p.digest, 0.0, whole) for path, p in parts.items() if p.plain]
                if any(p.plain for p in parts.values()):
                    rows.append((host, best_container(parts), None, 1.0, whole))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = pa.string(), pa.string(), pa.int64(), pa.float64(), pa.int64()
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["host", "path", "digest", "votes", "page"],
            )

    votes = stored(
        pages.select("host", "html")
        .mapInArrow(vote, "host string, path string, digest long, votes double, page long")
        .groupBy("host", "path", "digest")
        .agg(
            F.sum("votes").alias("votes"),
            F.count(F.lit(1)).alias("pages"),
            (F.min("page") < F.max("page")).alias("differ"),  # copies of one page repeat its article too
        ),
        "container-votes",
    )
    hosts = votes.groupBy("host").agg(F.sum("votes").alias("all_votes"))  # one vote for each page with text
    winners = (
        votes.groupBy("host", "path")
        .agg(F.sum("votes").alias("votes"))
        .join(hosts, "host")
        .filter(F.col("votes") >= F.col("all_votes") * WINNING_SHARE)
    )
    repeated = (
        votes.filter(F.col("digest").isNotNull() & F.col("differ") & (F.col("pages") >= REPEATED_PAGES))
        .join(hosts, "host")
        .filter(F.col("pages") >= F.col("all_votes") * REPEATED_SHARE)
    )
    both = winners.select("host", "path", F.lit(None).cast("long").alias("digest")).unionByName(
        repeated.select("host", F.lit(None).cast("string").alias("path"), "digest")
    )
    return both.groupBy("host").agg(
        F.sort_array(F.collect_list("path")).alias("paths"), F.sort_array(F.collect_list("digest")).alias("repeated")
    )


def _widened(winner: str, plain: dict[str, int]) -> str:
    """The winner, or a container around it that adds little text, such as a table beside the paragraphs."""
    held = lambda outer: sum(n for path, n in plain.items() if _is_within(path, outer))
    while not _is_article(winner) and "/" in winner:
        outer = winner.rsplit("/", 1)[0]
        if not _is_within(winner, outer) or held(outer) > held(winner) * (1 + ADDED_SHARE):
            break
        winner = outer
    return winner


def text_under(page: list[Block], paths: list[str], repeated: list[int]) -> str:
    """The article's blocks: those under the host's winning paths, without boxes that the host repeats.

    Where these hold little of the page's text, as on a page of a rare template, all from
    the first to the last container counts that the host does not repeat and that is not
    mostly links. If there is none, the page's own best container is taken.
    """
    parts, site = page_parts(page), set(repeated)
    own = {path: part.plain for path, part in parts.items() if part.digest not in site}
    winners = {_widened(path, own) for path in paths if any(_is_within(p, path) for p in parts)}
    held = {path for path in parts if any(_is_within(path, w) for w in winners)}
    boxes = {path for path in held if parts[path].digest in site and path not in winners}
    if 2 * sum(parts[path].plain for path in boxes) > sum(parts[path].plain for path in held):
        boxes = set()  # an article that other pages have too
    if sum(parts[path].plain for path in held - boxes) > HELD_SHARE * sum(own.values()):
        return "\n".join(b.text for b in page if b.path in held and b.path not in boxes)
    chosen = {path for path, part in parts.items() if path in held or (path in own and part.plain >= part.linked)}
    if not chosen and parts:
        chosen = {max(parts, key=lambda path: (parts[path].plain, path))}
    places = [i for i, b in enumerate(page) if b.path in chosen]
    inside = page[places[0] : places[-1] + 1] if places else []
    return "\n".join(b.text for b in inside if b.path in chosen or b.path in own)


def main_texts(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    ``text`` is the article without menus, headers, footers, sidebars, notices, adverts,
    forms and reader comments: one line per block, with character references decoded
    and white space as single spaces. It is empty for null or empty pages and for pages
    without article text. ``n_chars`` counts code points. Rows that repeat a page each count. Pages without a host vote together. An empty table gives an empty result; other columns are not read.
    """
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    # Stored, so that the optimizer sees whether the hosts are few enough to send to every task.
    paths = stored(host_paths(hosted), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = zip(batch["html"], batch["paths"].to_pylist(), batch["repeated"].to_pylist(), strict=True)
            texts = [text_under(blocks(page.as_py()), paths or [], repeated or []) for page, paths, repeated in known]
            yield pa.record_batch(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return (
        hosted.join(paths, "host", "left")
        .select("page_id", "url", "html", "paths", "repeated")
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
    )
