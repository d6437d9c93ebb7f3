"""Cross-stage reports recomputed in Python from the jobs they are built on."""

from __future__ import annotations

from collections import Counter, defaultdict

from threadlens.plans import crawl, discover, ingest, label


def test_sentiment_by_topic_composes_crawl_labels_and_topic_lists(spark, sf0001):
    labelled = crawl.crawl_to_labels(spark, sf0001).collect()
    lists = discover.topic_union(spark, sf0001).collect()
    topics_of = defaultdict(set)
    for r in lists:
        topics_of[(r.crawl_id, r.videoId)].add(r.topic)
    expected = Counter()
    for r in labelled:
        for topic in topics_of[(r.crawl_id, r.videoId)]:
            expected[(r.crawl_id, topic, r.sentiment)] += 1
    got = crawl.sentiment_by_topic(spark, sf0001).collect()
    assert {(r.crawl_id, r.topic, r.sentiment): r.n for r in got} == dict(expected)
    totals = defaultdict(float)
    for r in got:
        totals[(r.crawl_id, r.topic)] += r.share
    assert all(abs(v - 1) < 1e-9 for v in totals.values())


def test_language_share_per_topic_sums_to_one(spark, sf0001):
    rows = crawl.language_share_per_topic(spark, sf0001).collect()
    totals = defaultdict(float)
    for r in rows:
        totals[(r.crawl_id, r.topic)] += r.share
    assert rows and all(abs(v - 1) < 1e-9 for v in totals.values())


def test_stage_totals_agree_with_stage_outputs(spark, sf0001):
    got = {(r.stage, r.crawl_id): r.n for r in crawl.stage_totals(spark, sf0001).collect()}
    ids = Counter(r.crawl_id for r in discover.discovered(spark, sf0001).collect())
    kept = Counter(r.crawl_id for r in ingest.kept_comments(spark, sf0001).collect())
    to_label = label.texts_to_label(spark, sf0001).count()
    earlier = label.result_store_scan(spark, sf0001).count()
    expected = {("ids_saved", c): n for c, n in ids.items()}
    expected.update({("comments_saved", c): n for c, n in kept.items()})
    expected[("comments_to_label", None)] = to_label
    expected[("results_saved", None)] = to_label + earlier
    assert got == expected


def test_video_language_mix_laws(spark, sf001):
    for r in ingest.video_language_mix(spark, sf001, cap=30).collect():
        assert r.english <= min(30, r.examined) and r.examined <= r.items
        assert r.examined == r.items or r.english == 30


def test_landing_delay_report_matches_python(spark, sf001):
    import pyarrow.parquet as pq
    from tests.test_brute_force import _reached_pages
    rows = pq.read_table(f"{sf001}/thread_pages.parquet").to_pylist()
    landed = {}
    for p in sorted(rows, key=lambda p: (p["fetched_at"], p["page_token"] or "")):
        landed.setdefault((p["crawl_id"], p["videoId"], p["page_no"]), p["fetched_at"])
    first = {}
    for (c, v, _), t in landed.items():
        first[(c, v)] = min(t, first.get((c, v), t))
    reached = {(c, v, p["page_no"]) for (c, v), walk in _reached_pages(rows).items() for p in walk}
    expected = defaultdict(lambda: [0, 0, 0, 0.0])
    for (c, v, n), t in landed.items():
        hours = (t - first[(c, v)]).total_seconds() / 3600
        e = expected[c]
        e[0] += 1
        e[1] += hours >= 120
        e[2] += hours >= 120 and (c, v, n) in reached
        e[3] = max(e[3], hours)
    got = {r.crawl_id: [r.n_pages, r.n_late, r.n_late_reached, r.max_delay_hours]
           for r in ingest.landing_delay_report(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for c, e in expected.items():
        assert got[c][:3] == e[:3] and abs(got[c][3] - e[3]) < 1e-6


def test_crawl_language_drift_matches_previous_crawl(spark, sf0001):
    report = {(r.crawl_id, r.lang): r.share for r in ingest.ingest_language_report(spark, sf0001).collect()}
    starts = {r.crawl_id: r.s for r in spark.read.parquet(f"{sf0001}/thread_pages.parquet")
              .groupBy("crawl_id").agg({"fetched_at": "min"}).withColumnRenamed("min(fetched_at)", "s").collect()}
    order = sorted(starts, key=lambda c: (starts[c], c))
    got = {(r.crawl_id, r.lang): (r.share, r.prev_share) for r in
           ingest.crawl_language_drift(spark, sf0001).collect()}
    assert got.keys() == report.keys()
    for (c, lang), share in report.items():
        pos = order.index(c)
        prev = None if pos == 0 else report.get((order[pos - 1], lang), 0.0)
        assert got[(c, lang)] == (share, prev)
