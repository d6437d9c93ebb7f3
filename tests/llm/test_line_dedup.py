"""Repeated lines against a plain Python count, on invented and given documents."""

from __future__ import annotations

import hashlib

import pytest

from threadlens.llm import line_dedup
from threadlens.llm.common import table
from tests.llm.test_native import ascii_lower


def brute(rows):
    key = lambda line: ascii_lower(line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    order = lambda i: (i is None, i)
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(order(i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == order(i)]
        out.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def test_lines_match_a_plain_count(spark, sf001, tmp_path):
    rows = [(3, "The same long line\nshort\nown line of three"), (1, "  THE SAME long line\t\nthe same long line"),
            (2, "x\nthe same long line\n\n"), (4, None), (5, ""), (None, "the same long line\nonly without id"),
            (None, "only without id"), (6, "É same long line"), (7, "é same long line"), (3, "own line of three"),
            (8, "short\n" * 50 + "y" * 5000), (9, "y" * 5000), (9, "y" * 5000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for folder in (str(tmp_path), sf001):
        docs = [(r.doc_id, r.text) for r in table(spark, folder, "documents").collect()]
        got = line_dedup.documents_without_repeated_lines(spark, folder).collect()
        assert sorted(map(tuple, got), key=str) == brute(docs)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nothing_to_drop(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, line string")
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"] and out.count() == len(rows)


def test_columns_of_any_name_are_kept(spark):
    rows = [(1, "a line that two hold\nmine", 1, 2, 3, 4), (2, "a line that two hold", 5, 6, 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, _row int, _dropped int, _kept_ int")
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted(map(tuple, out.collect())) == [(*rows[0], 2, 0), (2, "", *rows[1][2:], 1, 1)]


def test_a_full_filter_changes_nothing(spark, sf001):
    docs = table(spark, sf001, "documents")
    small = line_dedup.drop_repeated_lines(docs, max_bits=1 << 20).select("doc_id", "text").collect()
    assert sorted(small) == sorted(line_dedup.drop_repeated_lines(docs).select("doc_id", "text").collect())
