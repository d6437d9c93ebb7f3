"""Stores saved as one indented JSON array: read by many tasks, and recovered when cut off. All comments are made up."""

from __future__ import annotations

import json
import os

from threadlens.schemas import COMMENTS
from threadlens.sources.stores import read_json_store, salvage_json_arrays

ROWS = [("v1", 'a "quoted" }\n  {\n  },\n]', "é\U0001F44D", None, None, 12, None), (None, None, None, None, None, None, None),
        ("v2", "\\", "[", "]", "2025-01-02T03:04:05Z", 0, -3), ("v1", 'a "quoted" }\n  {\n  },\n]', "é\U0001F44D", None, None, 12, None)]


def array_text(rows):
    return json.dumps([dict(zip(COMMENTS.names, row)) for row in rows], indent=2, ensure_ascii=False).encode()


def test_a_large_array_is_read_by_many_tasks(spark, tmp_path):
    rows = [(f"v{i % 7}", f"comment {i} é\n  {{", "a", None, None, i, 0) for i in range(4000)]
    (tmp_path / "store.json").write_bytes(array_text(rows))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        found, bad = read_json_store(spark, f"{tmp_path}/store.json", COMMENTS, multiline=True)
        assert found.rdd.getNumPartitions() > 5
        assert bad == 0 and sorted(map(tuple, found.collect())) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_damaged_file_is_left_out_and_the_others_are_read(spark, tmp_path):
    (tmp_path / "a.json").write_bytes(array_text(ROWS))
    (tmp_path / "b.json").write_bytes(array_text(ROWS)[:-1])
    (tmp_path / "c.json").write_bytes(b"[]")
    (tmp_path / "d.json").write_bytes(json.dumps([{"comment": "on one line"}]).encode())
    (tmp_path / "e.json").write_bytes(array_text(ROWS).replace(b"12", b"1x2"))
    found, bad = read_json_store(spark, str(tmp_path), COMMENTS, multiline=True)
    assert bad == 2
    want = [*ROWS, (None, "on one line", None, None, None, None, None)]
    assert sorted(map(str, found.collect())) == sorted(str(r) for r in spark.createDataFrame(want, COMMENTS).collect())


def test_every_whole_object_before_a_cut_is_recovered(spark, tmp_path):
    text = array_text(ROWS)
    ends = [i + 4 for i in range(len(text)) if text.startswith(b"\n  }", i)]
    assert len(ends) == len(ROWS)
    cuts = sorted({*range(0, len(text), 7), *(e + d for e in ends for d in (-1, 0, 1)), len(text)} - {0})
    os.makedirs(tmp_path / "files")
    for cut in cuts:
        (tmp_path / "files" / f"{cut:05}.json").write_bytes(text[:cut])
    found = salvage_json_arrays(spark, f"{tmp_path}/files", COMMENTS, f"{tmp_path}/out").collect()
    whole = {cut: sum(e <= cut for e in ends) for cut in cuts}
    want = [row for cut in cuts for row in ROWS[:whole[cut]]]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    files = {int(r.file[-10:-5]): r for r in spark.read.parquet(f"{tmp_path}/out/files").collect()}
    for cut in cuts:
        assert files[cut].records == whole[cut]
        lost = cut - max([1, *[e for e in ends if e <= cut]])
        assert abs(files[cut].bytes_lost - lost) <= len(",\n  {"), cut
    assert files[len(text)].bytes_lost == 0
