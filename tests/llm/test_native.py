"""Chat rendering, exact copies and benchmark passages against plain Python on small invented rows."""

from __future__ import annotations

import hashlib
import re

from threadlens.config import new_run_dir
from threadlens.llm import chat, decontamination, exact_dedup
from threadlens.llm.common import table
from pyspark.sql import functions as F

SPACES = re.compile(r"[\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_each_participant_becomes_the_assistant_once(spark):
    # Chat turns made up for this test.
    turns = spark.createDataFrame(
        [(1, 0, "system", "Be kind.", 9), (1, 1, "ann", "Hello", 9), (1, 2, "bob", None, 9),
         (1, 3, "ann", "Bye", 9), (2, None, None, "Alone", 9), (3, 0, "system", "No one speaks", 9)],
        "conv_id long, turn long, role string, text string, part long")
    rows = {(r.conv_id, r.perspective): r for r in chat.rotate_perspectives(turns).collect()}
    assert set(rows) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    ann = rows[1, "ann"]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
                        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>")
    assert [ann.text[s.start:s.end] for s in ann.targets] == ["Hello<|im_end|>", "Bye<|im_end|>"]
    assert [rows[1, "bob"].text[s.start:s.end] for s in rows[1, "bob"].targets] == ["<|im_end|>"]


def plain_rendering(turns, perspective):
    """The whole dialogue (speaker, text) in one text, and the spans trained on."""
    text, spans = "", []
    for k, (speaker, said) in enumerate(turns):
        header = "assistant" if speaker == perspective else "system" if speaker == "system" else f"user name={speaker}"
        text += ("\n" if k else "") + f"<|im_start|>{header}\n"
        if speaker == perspective:
            spans.append((len(text), len(text) + len(said) + len("<|im_end|>")))
        text += said + "<|im_end|>"
    return text, spans


def test_long_dialogues_are_rendered_whole_for_everyone(spark):
    # Chat turns made up for this test: twelve instructions first, one speaker who leaves early, very long texts.
    turns = [("system", f"rule {i}") for i in range(12)] + [("eve", "hi"), ("ann", "é" * 100_000)]
    turns += [("ann" if i % 2 else "bob", f"t{i}") for i in range(986)]
    rows = spark.createDataFrame([(7, 1_700_000_000 + i * 977, *t) for i, t in enumerate(turns)],
                                 "conv_id long, turn long, role string, text string").repartition(5)
    for part_turns in (64, 256, 5000):
        parts = {}
        for r in chat.rotate_perspectives(rows, part_turns=part_turns).orderBy("part").collect():
            assert r.n_turns <= part_turns
            parts.setdefault(r.perspective, []).append(r)
        assert set(parts) == {"ann", "bob", "eve"}
        for who, own in parts.items():
            text, spans, at = "", [], 0
            for r in own:
                spans += [(at + s.start, at + s.end) for s in r.targets]
                text, at = text + r.text, at + len(r.text)
            assert (text, spans) == plain_rendering(turns, who)


def test_no_dialogues_give_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.rotate_perspectives(none).count() == 0


def brute_copies(rows):
    digest = {i: hashlib.sha256(SPACES.sub(" ", r[1] or "").encode()).hexdigest() for i, r in enumerate(rows)}
    groups = {}
    for i, d in digest.items():
        groups.setdefault(d, []).append(i)
    first = {d: min((rows[i][0] is None, rows[i][0]) for i in m)[1] for d, m in groups.items()}
    return sorted((str(rows[i][0]), str(first[d]), len(groups[d]), d) for i, d in digest.items())


def test_exact_copies_match_plain_grouping(spark, sf001, tmp_path):
    odd = [(5, "a  b"), (3, "a\tb"), (9, "a b"), (9, "a b"), (None, None), (7, ""), (8, " "), (2, "é b"), (1, "é b")]
    spark.createDataFrame(odd, "doc_id long, text string").write.parquet(f"{tmp_path}/odd/documents.parquet")
    for folder in (f"{tmp_path}/odd", sf001):
        rows = [(r.doc_id, r.text) for r in table(spark, folder, "documents").collect()]
        got = exact_dedup.exact_copies(spark, folder).collect()
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == brute_copies(rows)
        assert sum(r.kept for r in got) == len({r.text_sha256 for r in got})


def test_index_outlives_the_table_name(spark):
    path = new_run_dir(spark, "test-index")
    rows = lambda *r: spark.createDataFrame(r, "doc_id long, digest string")
    index = exact_dedup.open_index(spark, path, buckets=4)
    exact_dedup.add_delivery(rows((4, "x"), (5, "x"), (6, "y")), index)
    spark.sql(f"DROP TABLE {index}")
    index = exact_dedup.open_index(spark, path, buckets=4)
    exact_dedup.add_delivery(rows((1, "x"), (7, "z")), index)
    exact_dedup.add_delivery(rows(), index)
    assert sorted(map(tuple, spark.table(index).select("digest", "keep_id").collect())) == [("x", 4), ("y", 6), ("z", 7)]


def test_index_buckets_grow_with_the_digests():
    assert [exact_dedup.buckets_for(n) for n in (0, 10**6, 10**9, 10**13)] == [64, 64, 954, 100_000]


def brute_passages(docs, items, size=10):
    windows = {}
    for item, text in items:
        w = WORD.findall(ascii_lower(text or ""))
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    out = []
    for doc, text in docs:
        w = WORD.findall(ascii_lower(text or ""))
        hit, found = set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if items_of := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= items_of
        out.append((doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()))
    return sorted(out, key=str)


def test_passages_match_a_search_of_every_window(spark, sf001, tmp_path):
    docs = [(1, "The cat sat on the mat, the cat sat on the mat again and again today"), (2, None), (3, ""),
            (4, "É ABC Hello"), (5, "hello the the the the the the the the the the the the"), (6, "é abc x")]
    items = [(1, "cat sat on the mat the cat sat on the mat again"), (2, "HELLO"), (3, None), (4, "..."),
             (10, " the" * 11), (11, "É abc")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for folder in (str(tmp_path), sf001):
        want = brute_passages([(r.doc_id, r.text) for r in table(spark, folder, "documents").collect()],
                              [(r.item_id, r.text) for r in table(spark, folder, "benchmark").collect()])
        got = decontamination.benchmark_overlap(spark, folder).collect()
        assert sorted((tuple(r)[:5] for r in got), key=str) == want
        assert all(r.contaminated == (r.n_hit > 0) for r in got)


def test_an_empty_benchmark_hits_nothing(spark):
    docs = spark.createDataFrame([(1, "one two"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.n_words, len(r.spans)) for r in decontamination.find_passages(docs, none).collect()) \
        == [(0, 0, 0), (1, 2, 0)]
    assert decontamination.drop_contaminated(docs.withColumn("items", F.lit(1)), none).count() == 2
