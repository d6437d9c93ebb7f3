"""Web pages of many layouts whose main text is known, to measure text extraction on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.util import broadcast_if_small
from threadlens.sources.tables import Tables

WHITE_SPACE = r"\p{IsWhite_Space}+"


def main_text_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each document set in one of the page layouts, in turn by its number, with its paragraphs as ``main_text``.

    Paragraphs are the document's lines with white space tidied; a null or blank
    document gives a page without any. Without layouts there are no pages.
    """
    t = Tables(spark, root)
    count = t.page_layouts.count()
    # Layouts are numbered by counting the smaller ids, over the ids alone.
    ids = F.array_sort(F.collect_list("layout_id"))
    places = t.page_layouts.agg(ids.alias("ids")).select(F.posexplode("ids").alias("place", "layout_id"))
    layouts = broadcast_if_small(t.page_layouts.join(places, "layout_id"))
    tidy = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"),
                       lambda line: F.trim(F.regexp_replace(line, WHITE_SPACE, " ")))
    pages = t.documents.select("doc_id", F.filter(tidy, lambda line: line != "").alias("paragraphs"),
                               F.pmod("doc_id", F.lit(max(count, 1))).alias("place")).join(layouts, "place")

    def escaped(line):
        return F.replace(F.replace(F.replace(line, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))

    blocks = F.transform("paragraphs", lambda line, i: F.concat(
        F.col("para_open"), escaped(line), F.col("para_close"), F.when(i == 0, F.col("inset")).otherwise("")))
    return pages.select("doc_id", "layout_id", "family", F.concat("before", F.array_join(blocks, ""), "after").alias("html"),
                        F.array_join("paragraphs", "\n").alias("main_text"))
