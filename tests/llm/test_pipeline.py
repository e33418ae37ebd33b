"""The corpus pipeline and its passages against plain loops over the small documents."""

from __future__ import annotations

import re

import corpus_pipeline
from callstream.llm import quality
from callstream.llm.text import read_documents


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_pipeline_keeps_one_of_each_text(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    good = quality.keep_good(read_documents(spark, small_dir), labels).select("doc_id", "text").collect()
    want, seen = {}, set()
    for row in sorted(good):
        plain = re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "")
        if plain not in seen:
            w = words_of(row.text)
            want[row.doc_id] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
        seen.add(plain)
    group = {i: i for i in want}
    for a in want:
        for b in want:
            if a < b and 100 * len(want[a] & want[b]) >= 80 * len(want[a] | want[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    assert {p.doc_id for p in pieces} == set(group.values())
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 4096
