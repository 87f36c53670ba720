"""Detect boilerplate by counting repeated text across all pages of a host.

Slot numbers differ between wrappers, so slots are identified here by their DOM label path.
Layouts can share a path, where a common layout would dominate the counts of a rare one. Each text
is therefore evaluated twice: across all pages with text at its path, and across only those that
also share its layout.
"""

from collections.abc import Collection, Iterator
from hashlib import blake2b

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    greatest,
    inline,
)

from plumbline.llm.batches import map_rows
from plumbline.llm.dom import HEADING_TAGS, PROSE_TAGS, Node, parse_page
from plumbline.llm.wrappers import CONSTANT_SHARE, FRAME_TAGS, min_template_pages
from plumbline.operators.skew import join_lookup_table
from plumbline.sources.scratch import as_table

_ANY_LAYOUT = 0
_OUTLINE_SCHEMA = """host string, share long, scopes array<struct<layout: long, page: long>>,
    slots array<struct<
        path: long, least: int, is_body: boolean, size: long,
        texts: array<struct<text: long, length: int>>
    >>"""


def find_boilerplate(pages_df: DataFrame) -> DataFrame:
    """Return the host-level boilerplate ``constants`` in ``html``, per ``host`` and ``share``.

    Only hashes are stored and shuffled. Duplicates and revisions of a page are counted once.
    """

    def build_outlines(rows: Iterator[tuple]) -> Iterator[tuple]:
        for host, share, html in rows:
            yield host, share, *_build_outline(host, parse_page(html))

    outlines_df = as_table(
        map_rows(
            pages_df.select("host", "share", "html"), build_outlines, _OUTLINE_SCHEMA
        )
    )
    slots_df = outlines_df.select("host", "share", "scopes", inline("slots"))
    texts_df = slots_df.select("host", "share", "scopes", "path", inline("texts"))
    # Most texts appear on only one page and can be filtered out early by hash alone.
    repeated_df = as_table(
        texts_df.groupBy("text").count().filter("count > 1").select("text")
    )
    texts_df = join_lookup_table(texts_df, repeated_df, ["text"], "left_semi").select(
        "*", inline("scopes")
    )

    slot_key = ["layout", "path"]
    slot_stats_df = (
        slots_df.select("path", "least", "is_body", "size", inline("scopes"))
        .groupBy(*slot_key, "least", "is_body", "page")
        .agg(F.max("size").alias("size"))
        .groupBy(*slot_key, "least", "is_body")
        .agg(count("*").alias("n_pages"), F.sum("size").alias("size"))
        .filter("n_pages >= least")
    )
    doc_freq_df = texts_df.groupBy(*slot_key, "text", "length").agg(
        count_distinct("page").alias("n_holders")
    )
    boilerplate_df = (
        join_lookup_table(doc_freq_df, as_table(slot_stats_df), slot_key, "inner")
        .filter(col("n_holders") >= greatest("least", CONSTANT_SHARE * col("n_pages")))
        .withColumn(
            "fixed",
            F.sum(expr("length * n_holders")).over(Window.partitionBy(*slot_key)),
        )
        # Articles that share most of their paragraphs are near-duplicates, not boilerplate.
        .filter("NOT (is_body AND size < 2 * fixed AND fixed < size)")
        .select("layout", "text")
    )
    occurrences_df = texts_df.select("host", "share", "layout", "text")
    return as_table(
        join_lookup_table(
            occurrences_df, as_table(boilerplate_df), ["layout", "text"], "left_semi"
        )
        .groupBy("host", "share")
        .agg(collect_set(array("layout", "text")).alias("constants"))
    )


def iter_boilerplate_texts(
    host: str, page: Node, boilerplate: Collection[tuple[int, int]]
) -> Iterator[tuple[Node, str]]:
    """Yield the node and text of each block that matches the output of ``find_boilerplate``."""
    if boilerplate:
        layout = _layout_hash(page)
        for node, path, *_ in _iter_content_nodes(page, _hash(host)):
            for block in node.blocks:
                text_hash = _hash(path, block.text)
                if (_ANY_LAYOUT, text_hash) in boilerplate or (
                    layout,
                    text_hash,
                ) in boilerplate:
                    yield node, block.text


def _build_outline(host: str, page: Node) -> tuple[list[tuple], list[tuple]]:
    """Return a page's counting ``scopes``, as (layout, fingerprint) pairs, and its ``slots``."""
    slots = {}
    content = []
    furniture = []
    headings = []
    titles = []
    for node, path, in_article, in_furniture in _iter_content_nodes(page, _hash(host)):
        lengths = {_hash(path, block.text): len(block.text) for block in node.blocks}
        (furniture if in_furniture else content).extend(lengths)
        if node.tag in HEADING_TAGS and not in_furniture:
            (titles if in_article and node.tag == "h1" else headings).extend(lengths)
        if not (in_article and node.tag == "h1"):
            slot = (
                path,
                min_template_pages(node.label),
                in_article and node.tag in PROSE_TAGS,
            )
            slots.setdefault(slot, {}).update(lengths)
    # An unusual article may have a unique layout, where its revisions must count as one page.
    scopes = [
        (_ANY_LAYOUT, _hash(*(titles or content or furniture))),
        (_layout_hash(page), _hash(*(titles or headings or content or furniture))),
    ]
    return scopes, [
        (*slot, sum(text_lengths.values()), list(text_lengths.items()))
        for slot, text_lengths in slots.items()
    ]


def _iter_content_nodes(
    node: Node, path: int, in_article: bool = False, in_furniture: bool = False
) -> Iterator[tuple[Node, int, bool, bool]]:
    """Yield each candidate content node with its path hash and context flags."""
    if node.blocks:
        yield node, path, in_article, in_furniture
    for child in filter(_may_hold_content, node.children):
        yield from _iter_content_nodes(
            child,
            _hash(path, *child.label),
            in_article or node.tag == "article",
            in_furniture or (child.label.is_furniture and not _has_landmark(child)),
        )


def _layout_hash(node: Node) -> int:
    """Hash the container structure, ignoring prose elements and repeated siblings."""
    if node.label.is_furniture and not _has_landmark(node):
        return _hash(*node.label)
    child_hashes = (
        _layout_hash(child) for child in node.children if child.tag not in PROSE_TAGS
    )
    return _hash(*node.label, bool(node.blocks), *dict.fromkeys(child_hashes))


def _may_hold_content(node: Node) -> bool:
    return not node.label.is_furniture or node.tag in FRAME_TAGS


def _has_landmark(node: Node) -> bool:
    children = filter(_may_hold_content, node.children)
    return node.tag in ("main", "h1") or any(map(_has_landmark, children))


def _hash(*parts: object) -> int:
    """Return a 64-bit hash that is stable across processes."""
    digest = blake2b("\0".join(map(str, parts)).encode(), digest_size=8).digest()
    return int.from_bytes(digest, signed=True)
