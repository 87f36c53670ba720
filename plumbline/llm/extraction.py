"""Extract the main text of web pages using wrapper induction over pages from the same host."""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    xxhash64,
)

from plumbline.llm.batches import to_valid_utf8, map_rows
from plumbline.llm.boilerplate import iter_boilerplate_texts, find_boilerplate
from plumbline.llm.dom import parse_page
from plumbline.llm.wrappers import Wrapper
from plumbline.operators.skew import join_lookup_table
from plumbline.sources.scratch import as_table

# Larger hosts are split into shards of about this many pages.
PAGES_PER_SHARD = 256

_HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)"
_GROUP_CHARACTERS = 2**23


def extract_main_text(pages: DataFrame, pages_per_wrapper: int = 24) -> DataFrame:
    """Extract the main text from each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url`` and ``text``: the article's blocks, with whitespace collapsed,
    joined by spaces. Regardless of length, each page is shuffled once and parsed twice: to detect
    host-wide boilerplate, and to induce the wrapper that extracts its text. A wrapper aligns the
    trees of about ``pages_per_wrapper`` pages, so a large host has many wrappers, all using its
    host-wide boilerplate. Extraction for a single-page host relies on that page's structure alone.

    Null, empty or contentless HTML gives empty text, and malformed markup is parsed on a
    best-effort basis. Pages without a URL are treated as one host. Null ids and duplicate rows are
    preserved, and empty input gives an empty result.
    """

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (host, _), shard in groupby(rows, itemgetter(0, 1)):
            first = next(shard)
            host_boilerplate = set(map(tuple, first[2] or ()))
            for batch in _groups(
                (row[3:] for row in chain([first], shard)), pages_per_wrapper
            ):
                trees = [parse_page(source) for *_, source in batch]
                boilerplate = (
                    pair
                    for tree in trees
                    for pair in iter_boilerplate_texts(host, tree, host_boilerplate)
                )
                wrapper = Wrapper(trees, boilerplate)
                for (page_id, url, _), tree in zip(batch, trees):
                    yield page_id, url, wrapper.main_text(tree)

    df = pages.select(
        lower(regexp_extract(to_valid_utf8("url"), _HOST_PATTERN, 1)).alias("host"),
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        to_valid_utf8("html").alias("html"),
    )
    shard_counts = df.groupBy("host").agg(
        ceil(count("*") / PAGES_PER_SHARD).alias("n_shares")
    )
    # Shard by hash to spread out duplicate pages, which often have adjacent ids.
    page_hash = xxhash64("page_id", "url")
    df = join_lookup_table(df, as_table(shard_counts.filter("n_shares > 1")), ["host"])
    df = df.withColumn("share", pmod(page_hash, coalesce("n_shares", lit(1)))).drop(
        "n_shares"
    )
    sharded_pages = (
        df.repartition("host", "share")
        .join(find_boilerplate(df), ["host", "share"], "left")
        .select("host", "share", "constants", "page_id", "url", "html")
        .sortWithinPartitions("host", "share", page_hash, "html")
    )
    return map_rows(
        sharded_pages, extract_partition, "page_id long, url string, text string"
    )


def _groups(rows: Iterable[tuple], batch_size: int) -> Iterator[list[tuple]]:
    """Yield batches of pages that fit in memory, merging a small remainder into the last batch."""
    buffer, n_chars = [], 0
    for row in rows:
        buffer.append(row)
        n_chars += len(row[-1])
        if len(buffer) == 2 * batch_size or n_chars > _GROUP_CHARACTERS:
            midpoint = (len(buffer) + 1) // 2
            yield buffer[:midpoint]
            buffer = buffer[midpoint:]
            n_chars = sum(len(page[-1]) for page in buffer)
    if buffer:
        yield buffer
