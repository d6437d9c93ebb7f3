"""Near-duplicate classes and links against all pairs of shingle sets in plain Python."""

from __future__ import annotations

import random

from threadlens.llm import near_duplicates as near
from threadlens.llm.common import table
from threadlens.llm.graph import components
from tests.llm.test_native import WORD, ascii_lower


def brute(rows, threshold=0.8):
    """Per row: class (smallest id) and number of other different texts it is linked to."""
    words = [tuple(WORD.findall(ascii_lower(t or ""))) for _, t in rows]
    texts = sorted(set(words))
    sets = [{w[i:i + 5] for i in range(max(1, len(w) - 4))} if w else set() for w in texts]
    root, links = list(range(len(texts))), [0] * len(texts)
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(texts)):
        for j in range(i):
            if min(len(sets[i]), len(sets[j])) >= threshold * max(len(sets[i]), len(sets[j])) and sets[i] and sets[j]:
                both = len(sets[i] & sets[j])
                if both >= threshold * (len(sets[i]) + len(sets[j]) - both):
                    links[i] += 1
                    links[j] += 1
                    root[find(i)] = find(j)
    at = {w: i for i, w in enumerate(texts)}
    groups = {}
    for (doc, _), w in zip(rows, words):
        groups.setdefault(find(at[w]), []).append((doc is None, doc))
    return sorted(((doc, min(groups[find(at[w])])[1], links[at[w]]) for (doc, _), w in zip(rows, words)), key=str)


def result(df):
    return sorted(((r.doc_id, r.class_id, r.n_links) for r in df.collect()), key=str)


def test_classes_match_all_pairs(spark, sf001):
    rows = [(r.doc_id, r.text) for r in table(spark, sf001, "documents").collect()]
    assert result(near.near_duplicate_classes(spark, sf001)) == brute(rows)


def test_large_groups_in_tiles_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(near, "SKETCH_TILE", 16)
    monkeypatch.setattr(near, "TEXT_TILE", 8)
    draw = random.Random(3)
    base = [f"w{draw.randrange(900)}" for _ in range(120)]
    rows = [(i, " ".join(base[:k] + [f"new{i}"] + base[k + 1:])) for i in range(60) for k in [draw.randrange(120)]]
    rows += [(100, None), (101, ""), (None, "..."), (102, "one two"), (103, "One, TWO!"), (104, "one two three"), (104, "one two three"),
             (105, "word " * 30000), (None, "no id here at all"), (5, rows[5][1]), (5, "another text with the same id")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    got = near.similar_documents(docs)
    assert result(got) == brute(rows)
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == got.where("is_first").select("doc_id", "row").distinct().count() < got.where("is_first").count()


def test_no_documents(spark):
    assert near.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain(spark):
    links = spark.range(50).selectExpr("id * 7 % 51 AS a", "(id + 1) * 7 % 51 AS b")
    assert {r.component for r in components(links).collect()} == {0}
    assert components(links).count() == 51
