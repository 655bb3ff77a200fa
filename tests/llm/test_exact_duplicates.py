"""Exact duplicates against grouping in plain Python, on small made-up rows."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from feedlens.llm.exact_duplicates import exact_duplicates, remember_texts

SCHEMA = "doc_id long, text string, keep string, digest int"


def _write(spark, path, rows, mode="append"):
    rows = [(*row, "own", i) for i, row in enumerate(rows)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode(mode).parquet(path)


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    keep = {text: max(ids, key=lambda i: (i is not None, i or 0)) for text, ids in groups.items()}
    return sorted(
        str((doc_id, keep[text or ""], len(groups[text or ""]), sha256((text or "").encode()).hexdigest())) for doc_id, text in rows
    )


ROWS = [
    (1, "same"), (2, "Same"), (3, "same"), (9, "same"), (4, None), (5, ""), (6, " "), (7, "é\x00"), (8, "é\x00"),
    (9, "same"), (None, "lone"), (None, "same"), (10, "long " * 50_000), (11, "long " * 50_000), (12, "long " * 50_000 + "."),
]


@pytest.mark.parametrize("digest", [lambda text: F.sha2(text, 256), lambda text: F.length(text) % 3], ids=["sha256", "colliding"])
def test_groups_equal_plain_grouping(spark, scratch, digest):
    _write(spark, f"{scratch}/docs", ROWS)
    found = exact_duplicates(spark, f"{scratch}/docs", digest=digest).collect()
    assert sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in found) == _expected(ROWS)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({text or "" for _, text in ROWS}) and all(r.doc_id == r.keep_id for r in kept)


def test_a_later_run_reads_only_new_files(spark, scratch):
    _write(spark, f"{scratch}/docs", ROWS[:7])
    remember_texts(spark, f"{scratch}/docs", f"{scratch}/state", files_per_batch=1)
    _write(spark, f"{scratch}/docs", ROWS[7:])
    found = exact_duplicates(spark, f"{scratch}/docs", f"{scratch}/state").collect()
    assert sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in found) == _expected(ROWS)
    again = remember_texts(spark, f"{scratch}/docs", f"{scratch}/state")
    assert again.agg(F.sum("copies")).first()[0] == len(ROWS)


def test_an_empty_table_gives_no_rows(spark, scratch):
    _write(spark, f"{scratch}/docs", [])
    assert exact_duplicates(spark, f"{scratch}/docs").count() == 0
