"""DuckDB SQL fragments over landed pages, shared by the jobs' checking SQL.

Each job that can be stated in SQL has a constant ``<JOB>_SQL`` beside its
code in the plan modules; these fragments (reached pages, their items and
hits, cleaned list lines, token-chain order) are what those statements share.
They run over the input tables registered as views under their own names.
"""

# Unicode white space stripped from list lines, as a character class.
WS_CLASS = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]"

# Reached thread pages: per (crawl, video) from page 0, stopping after the
# first error page or page without a next token, and before a missing page.
THREAD_REACHED_SQL = """
WITH landed AS (
  SELECT DISTINCT ON (crawl_id, videoId, page_no) *
  FROM thread_pages ORDER BY crawl_id, videoId, page_no, fetched_at, page_token NULLS FIRST
), flagged AS (
  SELECT *, error IS NOT NULL AS is_error,
         error IS NULL AND response.nextPageToken IS NULL AS no_token
  FROM landed
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, videoId ORDER BY page_no) - 1 AS rn,
         min(CASE WHEN is_error OR no_token THEN page_no END)
           OVER (PARTITION BY crawl_id, videoId) AS first_terminal
  FROM flagged WHERE page_no >= 0
), cut AS (
  SELECT crawl_id, videoId,
         least(coalesce(min(CASE WHEN page_no <> rn THEN rn END), max(page_no) + 1) - 1,
               coalesce(min(first_terminal), 2147483647)) AS last_page,
         bool_or(page_no = 0) AS has_start
  FROM numbered GROUP BY crawl_id, videoId
)
SELECT f.*, CASE WHEN f.page_no <> c.last_page THEN NULL
                 WHEN f.is_error THEN 'error' WHEN f.no_token THEN 'no_token'
                 ELSE 'gap' END AS ends
FROM flagged f JOIN cut c USING (crawl_id, videoId)
WHERE c.has_start AND f.page_no >= 0 AND f.page_no <= c.last_page
"""

SEARCH_REACHED_SQL = (THREAD_REACHED_SQL.replace("videoId", "topic")
                   .replace("thread_pages", "search_pages"))

REACHED_THREAD_ITEMS_SQL = f"""
WITH reached AS ({THREAD_REACHED_SQL}),
items AS (
  SELECT crawl_id, videoId, page_no, u.pos - 1 AS item_pos, u.item
  FROM reached, LATERAL (SELECT unnest(response.items) AS item,
                                generate_subscripts(response.items, 1) AS pos) u
)
SELECT crawl_id, videoId, page_no, CAST(item_pos AS INTEGER) AS item_pos,
       item.snippet.topLevelComment.snippet.textDisplay AS comment,
       item.snippet.topLevelComment.snippet.authorDisplayName AS author,
       item.snippet.topLevelComment.snippet.authorChannelId.value AS authorChannelId,
       item.snippet.topLevelComment.snippet.publishedAt AS publishedAt,
       coalesce(item.snippet.topLevelComment.snippet.likeCount, 0) AS likeCount,
       coalesce(item.snippet.totalReplyCount, 0) AS replyCount
FROM items
"""

REACHED_SEARCH_HITS_SQL = f"""
WITH reached AS ({SEARCH_REACHED_SQL}),
items AS (
  SELECT crawl_id, topic, page_no, u.pos - 1 AS item_pos, u.item
  FROM reached, LATERAL (SELECT unnest(response.items) AS item,
                                generate_subscripts(response.items, 1) AS pos) u
)
SELECT crawl_id, topic, page_no, CAST(item_pos AS INTEGER) AS item_pos,
       item.id.videoId AS videoId
FROM items WHERE item.id.videoId IS NOT NULL
"""

NEWS_TOPICS_SQL = "(SELECT DISTINCT topic FROM topics WHERE category = 'News')"

FIRST_SEEN_SQL = f"""
SELECT crawl_id, topic, videoId,
       CAST(min(page_no * 1000000 + item_pos) // 1000000 AS INTEGER) AS first_page_no,
       CAST(min(page_no * 1000000 + item_pos) % 1000000 AS INTEGER) AS first_item_pos,
       count(*) AS hits
FROM ({REACHED_SEARCH_HITS_SQL}) h GROUP BY crawl_id, topic, videoId
"""

TOPIC_CAP_100_SQL = f"""
SELECT crawl_id, topic, videoId, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY crawl_id, topic
                               ORDER BY first_page_no, first_item_pos) AS rank
  FROM ({FIRST_SEEN_SQL}) s) r
WHERE rank <= 100
"""

NEWS_TOPIC_LISTS_SQL = f"SELECT * FROM ({TOPIC_CAP_100_SQL}) c WHERE topic IN {NEWS_TOPICS_SQL}"

ID_LINES_SQL = f"""
SELECT crawl_id, line_no, regexp_replace(line, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g') AS videoId
FROM (SELECT DISTINCT ON (crawl_id, line_no) * FROM id_lines) l
WHERE regexp_replace(line, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g') <> ''
"""

ERROR_REASON_SQL = "coalesce(error.details[1].reason, error.message)"

# Token-following order of a chain: walk from the start page (null token,
# lowest page_no) to the page whose token is the previous next-page token.
TOKEN_CHAIN_ORDER_SQL = """
WITH RECURSIVE nodes AS (
  SELECT DISTINCT ON (crawl_id, videoId, page_no) crawl_id, videoId, page_no, page_token,
         response.nextPageToken AS next_token
  FROM thread_pages ORDER BY crawl_id, videoId, page_no, fetched_at, page_token NULLS FIRST
), start AS (
  SELECT crawl_id, videoId, min(page_no) AS page_no FROM nodes
  WHERE page_token IS NULL GROUP BY crawl_id, videoId
), walk AS (
  SELECT n.crawl_id, n.videoId, n.page_no, n.next_token, 0 AS pos
  FROM nodes n JOIN start s USING (crawl_id, videoId, page_no)
  UNION ALL
  SELECT n.crawl_id, n.videoId, n.page_no, n.next_token, w.pos + 1
  FROM walk w JOIN nodes n ON n.crawl_id = w.crawl_id AND n.videoId = w.videoId
                          AND n.page_token = w.next_token
  WHERE w.pos < 100000
)
SELECT n.crawl_id, n.videoId, n.page_no, CAST(min(w.pos) AS INTEGER) AS chain_pos,
       coalesce(min(w.pos) = n.page_no, false) AS consistent
FROM nodes n LEFT JOIN walk w USING (crawl_id, videoId, page_no)
GROUP BY n.crawl_id, n.videoId, n.page_no
"""

TS_ZONED_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)$"
TS_PLAIN_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"

