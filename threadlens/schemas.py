"""Explicit schemas for every table the jobs read or write.

Nothing is inferred: landed pages, ID lists and stores are always read with
these types, so a malformed file cannot silently change a column's type.
"""

from pyspark.sql.types import (ArrayType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)

ERROR = StructType([
    StructField("message", StringType()),
    StructField("details", ArrayType(StructType([StructField("reason", StringType())]))),
])

SEARCH_ITEM = StructType([
    StructField("id", StructType([StructField("videoId", StringType())])),
])

SEARCH_PAGES = StructType([
    StructField("crawl_id", LongType()),
    StructField("topic", StringType()),
    StructField("page_no", IntegerType()),
    StructField("page_token", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("error", ERROR),
    StructField("response", StructType([
        StructField("nextPageToken", StringType()),
        StructField("items", ArrayType(SEARCH_ITEM)),
    ])),
])

COMMENT_SNIPPET = StructType([
    StructField("textDisplay", StringType()),
    StructField("authorDisplayName", StringType()),
    StructField("authorChannelId", StructType([StructField("value", StringType())])),
    StructField("publishedAt", StringType()),
    StructField("likeCount", LongType()),
])

THREAD_ITEM = StructType([
    StructField("snippet", StructType([
        StructField("totalReplyCount", LongType()),
        StructField("topLevelComment", StructType([
            StructField("snippet", COMMENT_SNIPPET),
        ])),
    ])),
])

THREAD_PAGES = StructType([
    StructField("crawl_id", LongType()),
    StructField("videoId", StringType()),
    StructField("page_no", IntegerType()),
    StructField("page_token", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("error", ERROR),
    StructField("response", StructType([
        StructField("nextPageToken", StringType()),
        StructField("items", ArrayType(THREAD_ITEM)),
    ])),
])

ID_LINES = StructType([
    StructField("crawl_id", LongType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

COMMENTS = StructType([
    StructField("videoId", StringType()),
    StructField("comment", StringType()),
    StructField("author", StringType()),
    StructField("authorChannelId", StringType()),
    StructField("publishedAt", StringType()),
    StructField("likeCount", LongType()),
    StructField("replyCount", LongType()),
])

COMMENT_FIELDS = [f.name for f in COMMENTS.fields]

RESULTS = StructType([
    StructField("comment", StringType()),
    StructField("sentiment", StringType()),
    StructField("emotion", StringType()),
    StructField("intention", StringType()),
    StructField("theme", StringType()),
])

RESULT_FIELDS = [f.name for f in RESULTS.fields]

LANG_SAMPLES = StructType([
    StructField("sample_id", LongType()),
    StructField("lang", StringType()),
    StructField("text", StringType()),
])

TOPICS = StructType([
    StructField("category", StringType()),
    StructField("topic_pos", IntegerType()),
    StructField("topic", StringType()),
])

EMOJI_NAMES = StructType([
    StructField("cluster", StringType()),
    StructField("name", StringType()),
])

CLASS_NAMES = StructType([
    StructField("task", StringType()),
    StructField("class_idx", IntegerType()),
    StructField("class_name", StringType()),
])

MODEL_WEIGHTS = StructType([
    StructField("task", StringType()),
    StructField("token", StringType()),
    StructField("label_idx", IntegerType()),
    StructField("class_idx", IntegerType()),
    StructField("weight", LongType()),
])

DOCUMENTS = StructType([
    StructField("doc_id", LongType()),
    StructField("text", StringType()),
    StructField("lang", StringType()),
    StructField("source", StringType()),
])

PAGE_LAYOUTS = StructType([
    StructField("layout_id", LongType()),
    StructField("family", StringType()),
    *[StructField(part, StringType()) for part in ("before", "para_open", "para_close", "inset", "after")],
])

LANGUAGE_REPORT = StructType([
    StructField("crawl_id", LongType()),
    StructField("lang", StringType()),
    StructField("n", LongType()),
    StructField("share", DoubleType()),
    StructField("total", LongType()),
    StructField("rank", IntegerType()),
])

TABLE_SCHEMAS = {
    "search_pages": SEARCH_PAGES,
    "thread_pages": THREAD_PAGES,
    "id_lines": ID_LINES,
    "comment_store": COMMENTS,
    "label_results": RESULTS,
    "lang_samples": LANG_SAMPLES,
    "topics": TOPICS,
    "emoji_names": EMOJI_NAMES,
    "class_names": CLASS_NAMES,
    "model_weights": MODEL_WEIGHTS,
    "documents": DOCUMENTS,
    "page_layouts": PAGE_LAYOUTS,
}

# A fetched comment with its place: the crawl, video, page and item it came from.
PLACED_COMMENTS = StructType([StructField("crawl_id", LongType()), COMMENTS["videoId"], StructField("page_no", IntegerType()),
                              StructField("item_pos", IntegerType()), *[f for f in COMMENTS.fields if f.name != "videoId"]])
