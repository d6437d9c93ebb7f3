"""threadlens: comment discovery, ingestion and weak labelling as Spark jobs.

The package turns landed video-platform API pages (search results and comment
threads) into a de-duplicated, capped, language-filtered comment corpus and
labels every comment for sentiment, emotion, intention and theme.

Layout:
  sources/    explicit-schema readers and writers for pages, lists and stores
  functions/  column-level helpers (white space, tokens, emoji, scores, times)
  operators/  DataFrame -> DataFrame building blocks (chains, discovery,
              ingest, language identification, labelling, stores)
  plans/      whole jobs over a folder of tables, one function per job
  streaming/  Structured Streaming variants of the ingest and label jobs
"""

__version__ = "0.1.0"
