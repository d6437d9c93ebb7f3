"""Packed sequences against the tokenizer: an exact round trip, no gaps, little padding."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from threadlens.llm import packing
from threadlens.llm.common import table


def expected(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [e.ids + [0] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def check(rows, docs):
    """Rows of pieces hold each document once and lie side by side in their sequences."""
    ids = dict(zip([d for d, _ in docs], expected([t for _, t in docs])))
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert by_doc.keys() == ids.keys()
    for doc, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.start)
        at = 0
        for r in pieces:
            assert (r.start, r.doc_tokens) == (at, len(ids[doc]))
            part = np.array(ids[doc][at:at + r.length], "<u4").tobytes()
            assert r.ids_crc32 == zlib.crc32(part)
            at += r.length
        assert at == len(ids[doc])
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.WINDOW
    return sum(r.length for r in rows), len(by_sequence)


def test_documents_come_back_whole(spark, sf001):
    docs = [(r.doc_id, r.text) for r in table(spark, sf001, "documents").collect()]
    used, sequences = check(packing.packed_documents(spark, sf001).collect(), docs)
    assert used > 0.99 * sequences * packing.WINDOW


def test_odd_texts(spark, tmp_path):
    docs = [(1, None), (2, ""), (3, "a <|endoftext|> b"), (4, "x" * 20000), (5, "naïve 👍🏽 \r\n\t  end  "), (6, "it's  we'LL")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    check(packing.packed_documents(spark, str(tmp_path)).collect(), docs)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, packing.ranks_path()).count() == 0


def test_neighbours_share_telling_tokens():
    pieces = [np.array([1, 2, 3, 9]), np.array([4, 5, 6, 9]), np.array([1, 2, 7, 9]), np.array([5, 6, 8, 9])]
    rarity = np.ones(packing.VOCABULARY)
    rarity[9] = 0.01
    placed = [p for p, *_ in packing.fill_windows(pieces, rarity, 8)]
    assert placed == [0, 2, 1, 3]


def test_neighbours_are_scored_with_every_token():
    draw = np.random.default_rng(3)
    pieces = [draw.zipf(1.3, 300) % 2000 for _ in range(60)]
    sets = [set(p.tolist()) for p in pieces]
    rarity = np.array([np.log1p((60 - n + 0.5) / (n + 0.5)) for n in (sum(t in s for s in sets) for t in range(2000))])
    index = packing.ShardIndex(pieces, np.append(rarity, np.zeros(packing.VOCABULARY - 2000)))
    mean = np.mean([len(p) for p in pieces])
    for seed in range(60):
        want = []
        for p in pieces:
            uses = np.array([(p == t).sum() for t in sets[seed]])
            norm = packing.K1 * (1 - packing.B + packing.B * len(p) / mean)
            want.append((rarity[list(sets[seed])] * uses * (packing.K1 + 1) / (uses + norm)).sum())
        assert np.allclose(index.scores(seed), want, rtol=1e-4)
        order = list(index.neighbours(seed, np.arange(60) != seed))
        assert seed not in order and np.all(np.diff(np.array(want)[order]) < 1e-3)


def test_very_long_white_space(spark, tmp_path):
    # White space made up for this test.
    runs = " " * 1_500_000, "\n" * 1_500_000, " \n" * 60_000
    docs = list(enumerate([runs[0], f"a{runs[0]}b", f"{runs[1]}.", f"x{runs[2]}<|endoftext|>{runs[2]}\u00a0y's"]))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    check(packing.packed_documents(spark, str(tmp_path)).collect(), docs)
