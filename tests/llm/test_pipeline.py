"""The whole preparation of a document table, on texts made up for the test."""

import random

import corpus_pipeline


def test_repeated_rows_and_missing_ids_keep_their_text(spark, tmp_path):
    rng = random.Random(6)
    pool = ["".join(rng.choice("abcdefghijklmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(2000)]
    texts = [" ".join(rng.choice(pool) for _ in range(60)) for _ in range(8)]
    ids = [0, 1, 1, None, None, 5, 6, 7]
    rows = [(i, t, "en", "web", len(t)) for i, t in zip(ids, texts)]
    rows += [rows[0], rows[0], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # The mix takes the texts left by the other stages once each.
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in found) == sorted((i is None, i or 0) for i in ids)
    assert len({tuple(r.ids) for r in found}) == len(texts) and all(r.n_tokens >= 60 for r in found)
