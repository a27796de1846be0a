"""The whole pipeline over a small folder of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline(spark, scratch):
    draw = random.Random(2)
    words = "the of and to in is that it was for on with as be at by this had not are but from or have an they which one you were".split()

    def text(n: int) -> str:
        return " ".join(draw.choice(words) + draw.choice(["", "", " river", " house", " winter"]) for _ in range(n))

    rows = [(i, text(120), "en", f"s{i % 2}", 0) for i in range(40)]
    passage = text(30)
    rows += [(50, rows[0][1], "en", "s0", 0), (51, f"{rows[1][1]} more", "en", "s1", 0), (52, f"{text(60)} {passage} {text(60)}", "en", "s0", 0),
             (53, "#### 1234 ||||", "en", "s0", 0), (54, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    ids = {r.doc_id for r in found}
    # Copies, the passage and what isn't language are gone; the mixture takes each document left once or twice.
    assert ids and ids <= set(range(40)) and len(found) >= len(ids) and all(r.n_tokens > 1 for r in found)
