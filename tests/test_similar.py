"""The set-similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

from feedlens.operators import similar


def test_similar_sets_are_found_among_few_candidates(spark, monkeypatch):
    rng = random.Random(5)
    common = [f"w{i}" for i in range(120)]
    sets = [set(rng.sample(common, rng.choice((1, 2, 3, 7, 8, 9, 10, 30, 60)))) for _ in range(500)]
    sets += [set(rng.sample(sorted(s), (2 * len(s) + 2) // 3)) | {f"x{i}"} for i, s in enumerate(sets[:150])]
    rows = [(i, sorted(s), rng.randrange(3)) for i, s in enumerate(sets)]
    rows = [(i, words, slot, 10 * slot + i % 10, 10 * slot + i % 10, 10) for i, words, slot in rows]
    want = {
        frozenset((a[0], b[0])) for a in rows for b in rows
        if a[0] < b[0] and abs(a[3] - b[3]) <= 10 and 3 * len(sets[a[0]] & sets[b[0]]) >= len(a[1]) + len(b[1])
    }
    met, compared = similar._met, []
    monkeypatch.setattr(similar, "_met", lambda *args: compared.append(met(*args)) or compared[-1])
    df = spark.createDataFrame(rows, "id bigint, words array<string>, slot bigint, low bigint, high bigint, width bigint")
    found = [frozenset(row) for row in similar.similar_sets(df).collect()]
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 100
    assert compared[0].union(compared[1]).distinct().count() < 2 * len(want)
