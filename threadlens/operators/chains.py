"""Page chains: which landed pages a sequential fetch would have reached.

A chain is the pages of one key (``(crawl_id, videoId)`` for comment
threads, ``(crawl_id, topic)`` for searches) numbered by ``page_no``. A
sequential fetch starts at page 0, stops *after* the first page that is an
error or has no next-page token, and stops *before* a page that never landed.

The walk is computed without putting a whole chain into one task. The numbers
of landed pages become bitmaps of ``WORD`` pages, whose first zero bit is the
first missing page, and the first terminal page is a minimum. So a hot video
with a large share of all pages comes down to one small row for every 32 of
them, from a single scan of the page envelopes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.util import materialize

# Pages whose presence one number holds as bits.
WORD = 32


def dedup_pages(pages: DataFrame, key: list[str], tie: list[str] | None = None) -> DataFrame:
    """One row per ``key + page_no``: a page that landed twice counts once.

    Repeated landings are identical; should they differ, the earliest fetch
    wins, and of equally early ones the lowest by the ``tie`` columns. The window partitions by the full page key, so the output is hash
    partitioned by it, which later per-page steps reuse without a shuffle.
    """
    w = Window.partitionBy(*key, "page_no").orderBy("fetched_at", "page_token", *(tie or []))
    # Not by row number: Spark would then sort the whole pages before the shuffle too, to drop the few repeats early.
    return (pages.withColumn("_earlier", F.lag(F.lit(1)).over(w))
            .where(F.col("_earlier").isNull()).drop("_earlier"))


def page_flags(pages: DataFrame, key: list[str]) -> DataFrame:
    """One key row per landed page: ``is_error``, ``no_token`` and error ``reason``.

    Reads only the envelope columns (the scan prunes the nested items), and
    resolves a page that landed twice the same way :func:`dedup_pages` does,
    so the cut can be computed without touching the page payloads.
    """
    landing = pages.select(
        *key, "page_no",
        F.struct(F.col("fetched_at"), F.col("page_token"),
                 F.col("error").isNotNull().alias("is_error"),
                 (F.col("error").isNull() & F.col("response.nextPageToken").isNull()).alias("no_token"),
                 error_reason().alias("reason")).alias("_s"))
    first = landing.groupBy(*key, "page_no").agg(F.min("_s").alias("_s"))
    return first.select(*key, "page_no", "_s.is_error", "_s.no_token", "_s.reason")


def reached_keys(flags: DataFrame, key: list[str]) -> DataFrame:
    """Key rows of reached pages with ``ends`` ('error', 'no_token', 'gap' or
    null) and the error ``reason`` of an error page.

    ``flags`` (from :func:`page_flags`) has one row per landed page. The last page
    reached is the first terminal one or the one before the first missing one.
    """
    terminal = F.when(F.col("is_error") | F.col("no_token"), F.struct("page_no", "is_error", "reason"))
    words = (flags.where("page_no >= 0").groupBy(*key, F.expr(f"page_no DIV {WORD}").alias("_word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, page_no % {WORD})")).alias("_bits"), F.min(terminal).alias("_stop")))
    chain = Window.partitionBy(*key)
    place = F.row_number().over(chain.orderBy("_word")) - 1
    landed = F.bit_count(F.col("_bits").bitwiseXOR(F.col("_bits") + 1)) - 1  # pages from the word's first on
    start = F.col("_word") * WORD
    first_gap = F.min(F.when(F.col("_place") != F.col("_word"), F.col("_place") * WORD)
                      .when(landed < WORD, start + landed)).over(chain)
    words = (words.withColumn("_place", place)
             .withColumns({"_stop": F.min("_stop").over(chain),
                           "_gap": F.coalesce(first_gap, (F.max("_word").over(chain) + 1) * WORD)})
             .withColumn("_last", F.least(F.col("_stop.page_no"), F.col("_gap") - 1)).where(start <= F.col("_last")))
    numbers = F.sequence(start, F.least(F.col("_last"), start + WORD - 1)).cast("array<int>")
    pages = words.select(*key, "_stop", "_last", F.explode(numbers).alias("page_no"))
    last = F.col("page_no") == F.col("_last")
    stopped = last & F.coalesce(F.col("_stop.page_no") == F.col("_last"), F.lit(False))
    ends = (F.when(~last, F.lit(None).cast("string")).when(~stopped, F.lit("gap"))
            .when(F.col("_stop.is_error"), F.lit("error")).otherwise(F.lit("no_token")))
    return pages.select(*key, "page_no", ends.alias("ends"), F.when(stopped, F.col("_stop.reason")).alias("reason"))


def reached_pages(pages: DataFrame, key: list[str], keys: DataFrame | None = None) -> DataFrame:
    """The landed pages a sequential fetch reaches, each once, with ``ends``.

    ``pages`` are raw landed rows; ``keys`` are their reached key rows when
    already computed. Only the small key rows move to find the cut; the
    pages are de-duplicated once and joined on the full page key they are
    then partitioned by.
    """
    if keys is None:
        keys = reached_keys(page_flags(pages, key), key)
    # The page payloads are the large side: never broadcast them, even when
    # run-time statistics of a small run would suggest it.
    return dedup_pages(pages, key).join(keys.drop("reason").hint("merge"),
                                        key + ["page_no"], "inner")


def error_reason(error_col: str = "error"):
    """Reason of a fetch error: first detail's reason when present, else the message."""
    return F.coalesce(F.get(F.col(f"{error_col}.details"), 0)["reason"],
                      F.col(f"{error_col}.message"))


def chain_order(pages: DataFrame, key: list[str]) -> DataFrame:
    """Rebuild chains by following next-page tokens; flag unreachable pages.

    Page B follows every page whose nextPageToken equals B's page_token. The
    start page has a null page_token (the smallest page_no if several).
    ``chain_pos`` is the least number of steps from the start. The steps
    are doubled each round, so a chain of n pages takes about log2(n) rounds of
    key joins; pages without that many steps ahead of them drop out.
    Returns key, page_no, chain_pos, consistent (chain_pos = page_no).
    """
    page = key + ["page_no"]
    nodes = materialize(dedup_pages(pages, key).select(
        *page, "page_token", F.col("response.nextPageToken").alias("next_token")))
    steps = materialize(
        nodes.select(*page, F.col("next_token").alias("token"))
        .join(nodes.select(*key, F.col("page_token").alias("token"), F.col("page_no").alias("to")),
              key + ["token"])
        .select(*page, "to").distinct())
    found = materialize(nodes.where(F.col("page_token").isNull()).groupBy(*key)
                        .agg(F.min("page_no").alias("page_no")).withColumn("chain_pos", F.lit(0)))
    n_found, n_before, span = found.count(), 0, 1
    while n_found > n_before:
        ahead = found.join(steps, page).select(
            *key, F.col("to").alias("page_no"), (F.col("chain_pos") + span).alias("chain_pos"))
        found = materialize(found.union(ahead).groupBy(*page).agg(F.min("chain_pos").alias("chain_pos")))
        n_found, n_before = found.count(), n_found
        onward = steps.select(*key, F.col("page_no").alias("to"), F.col("to").alias("end"))
        steps = materialize(steps.join(onward, key + ["to"])
                            .select(*page, F.col("end").alias("to")).distinct())
        span *= 2
    return nodes.select(*page).join(found, page, "left").withColumn(
        "consistent", F.coalesce(F.col("chain_pos") == F.col("page_no"), F.lit(False)))
