"""Text helpers: white-space stripping, tokens and emoji normalization.

All of them are Spark column expressions (JVM regular expressions and
higher-order functions), so they run inside the executors without Python.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters stripped from both ends of a line: tab, line feed, vertical tab,
# form feed, carriage return, the information separators 0x1C-0x1F, next
# line (0x85) and every Unicode separator (spaces incl. no-break spaces, line
# and paragraph separators). This is the set Python's str.strip() removes.
WS_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"
STRIP_PATTERN = rf"^{WS_CLASS}+|{WS_CLASS}+$"

# A token is a maximal run of Unicode letters, numbers and underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# One extended grapheme cluster (Unicode text segmentation): a base with its
# modifiers, a joiner sequence or a flag pair stays together.
CLUSTER_PATTERN = r"(\X)"

NON_ASCII_PATTERN = r"[^\x00-\x7F]"
LETTER_PATTERN = r"\p{L}"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, like Python's ``str.strip``."""
    return F.regexp_replace(col, STRIP_PATTERN, "")


def tokens(col: Column) -> Column:
    """Lower-case the text and split it into maximal letter/number/underscore runs."""
    return F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)


def has_letter(col: Column) -> Column:
    return F.coalesce(col.rlike(LETTER_PATTERN), F.lit(False))


def name_buckets(emoji_names: DataFrame) -> tuple[Column, int]:
    """The dictionary as a constant array of small maps cluster -> ':name:', and its length.

    A map is searched entry by entry, so clusters are spread over about as
    many maps as there are entries, by their hash: a lookup then costs the same
    for a dictionary of fifty or five thousand emoji. Emoji are a fixed set of
    a few thousand, so the table is read into the plan; repeated clusters take
    the lowest name.
    """
    named = (emoji_names.where(F.col("cluster").isNotNull() & F.col("name").isNotNull())
             .groupBy("cluster").agg(F.min("name").alias("name"), F.hash("cluster").alias("hash")).collect())
    buckets: list[dict[str, str]] = [{} for _ in range(max(1, len(named)))]
    for row in named:
        buckets[row["hash"] % len(buckets)][row["cluster"]] = f":{row['name']}:"
    text = json.dumps(buckets, ensure_ascii=False)
    return F.from_json(F.lit(text), "array<map<string,string>>"), len(buckets)


def demojize(df: DataFrame, text_col: str, emoji_names: DataFrame,
             out_col: str | None = None) -> DataFrame:
    """Add ``out_col`` (default: replace ``text_col``) with emoji clusters named.

    Every whole grapheme cluster of the dictionary becomes ``:name:``; the rest
    stays. Only non-ASCII clusters are looked up, and a text without any
    non-ASCII character is returned without being split at all.
    """
    names, n = name_buckets(emoji_names)
    col = F.col(text_col)
    replaced = F.transform(
        F.regexp_extract_all(col, F.lit(CLUSTER_PATTERN), 1),
        lambda c: F.when(c.rlike(NON_ASCII_PATTERN), F.coalesce(
            F.element_at(F.get(names, F.pmod(F.hash(c), F.lit(n))), c), c)).otherwise(c))
    return df.withColumn(out_col or text_col, F.when(
        col.rlike(NON_ASCII_PATTERN), F.array_join(replaced, "")).otherwise(col))
