"""The corpus pipeline as a whole, on rows made up for the test."""

from __future__ import annotations

import random

from snapmart.llm import bpe


def test_pipeline_stages(spark, tmp_path):
    import corpus_pipeline

    random.seed(9)
    english = "the river runs past an old mill where two brothers kept bees and sold honey to travellers on northern roads".split()
    texts = [" ".join(random.choices(english, k=80)) for _ in range(12)]
    item = " ".join(random.choices(english, k=30))
    texts += [texts[0], "12345 !!", f"{texts[1]} {item}", f"{texts[2][:200]} write to a.b@shop.example.org", None]
    docs = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r["doc_id"]: r["token_ids"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(rows) == [*range(12), 15]
    decoded = bpe.encoding(bpe.read_ranks()).decode(rows[15])
    assert "a.b@shop" not in decoded and "@" in decoded
    assert bpe.encoding(bpe.read_ranks()).decode(rows[3]) == texts[3]
