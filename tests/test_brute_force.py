"""Jobs without SQL, checked against plain-Python versions over the test tables.

Given each item's detected language, the ingest rules (chain walk, English
cap, repeated list lines, report) are recomputed by a sequential loop, the
way a single fetcher would walk the pages; the labels are recomputed token
by token from the weight table.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import regex

from threadlens.operators.labeling import THEMES
from threadlens.plans import ingest, label


def _table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _reached_pages(pages):
    chains = defaultdict(dict)
    for p in sorted(pages, key=lambda p: (p["fetched_at"], p["page_token"] or "")):
        chains[(p["crawl_id"], p["videoId"])].setdefault(p["page_no"], p)
    out = {}
    for key, by_no in chains.items():
        walk, n = [], 0
        while n in by_no:
            walk.append(by_no[n])
            if by_no[n]["error"] is not None or by_no[n]["response"]["nextPageToken"] is None:
                break
            n += 1
        out[key] = walk
    return out


def test_ingest_matches_sequential_fetch(spark, sf001):
    cap = 30
    langs = {(r.crawl_id, r.videoId, r.page_no, r.item_pos): r.lang
             for r in ingest.language_id(spark, sf001).collect()}
    chains = _reached_pages(_table(sf001, "thread_pages"))
    expected_kept, expected_report = Counter(), Counter()
    for line in _table(sf001, "id_lines"):
        vid = line["line"].strip()
        if not vid:
            continue
        english = 0
        for page in chains.get((line["crawl_id"], vid), []):
            if english >= cap:
                break
            for pos, it in enumerate((page["response"] or {}).get("items") or []):
                text = it["snippet"]["topLevelComment"]["snippet"]["textDisplay"]
                if text is None:
                    continue
                lang = langs[(line["crawl_id"], vid, page["page_no"], pos)]
                expected_report[(line["crawl_id"], lang)] += 1
                if lang == "en":
                    english += 1
                    expected_kept[(line["crawl_id"], vid, page["page_no"], pos)] += 1
                if english >= cap:
                    break
    kept = Counter((r.crawl_id, r.videoId, r.page_no, r.item_pos)
                   for r in ingest.ingest_english_comments(spark, sf001, cap).collect())
    assert kept == expected_kept
    report = {(r.crawl_id, r.lang): r.n for r in ingest.ingest_language_report(spark, sf001, cap).collect()}
    assert report == dict(expected_report)


def _python_labels(root):
    emoji = {r["cluster"]: r["name"] for r in _table(root, "emoji_names")}
    names = defaultdict(dict)
    for r in _table(root, "class_names"):
        names[r["task"]][r["class_idx"]] = r["class_name"]
    weights = defaultdict(int)
    for r in _table(root, "model_weights"):
        weights[(r["task"], r["token"], r["label_idx"], r["class_idx"])] = r["weight"]
    word = regex.compile(r"[\p{L}\p{N}_]+")

    def normalize(text):
        return "".join(f":{emoji[c]}:" if c in emoji else c for c in regex.findall(r"\X", text))

    def labels(text):
        toks = [None] + word.findall(text.lower())
        out = {}
        for task in ("sentiment", "emotion", "intention"):
            logits = [sum(weights.get((task, t, None, c), 0) for t in toks) for c in range(len(names[task]))]
            out[task] = names[task][logits.index(max(logits))]
        margins = [sum(weights.get(("theme", t, i, 0), 0) - weights.get(("theme", t, i, 1), 0) for t in toks)
                   for i in range(len(THEMES))]
        # Doubles round to 1.0 from margins of 37 on, so the first of several such themes wins.
        chances = [1 / (1 + math.exp(min(-m, 709))) for m in margins]
        out["theme"] = THEMES[chances.index(max(chances))]
        out["rounded"] = sum(m >= 37 for m in margins) > 1
        return out

    return normalize, labels


def test_labels_match_token_by_token_sums(spark, sf001):
    normalize, labels = _python_labels(sf001)
    stored = [r["comment"] for r in _table(sf001, "comment_store") if r["comment"] is not None]
    expected = Counter()
    for text in stored:
        norm = normalize(text)
        got = labels(norm)
        expected[(norm, got["sentiment"], got["emotion"], got["intention"], got["theme"])] += 1
    assert any(labels(normalize(text))["rounded"] for text in stored)
    rows = label.new_results(spark, sf001).collect()
    assert Counter(tuple(r) for r in rows) == expected
    emoji = {r.comment: r.normalized for r in label.emoji_normalize(spark, sf001).collect()}
    assert all(emoji[t] == normalize(t) for t in set(stored))
