"""The corpus pipeline on documents whose ids are missing or repeat."""

import random

import corpus_pipeline


def text(seed: int) -> str:
    """About 900 bytes of invented words, made up for the test."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ko", "mi", "lu", "te"]) for _ in range(rng.randint(2, 4))) for _ in range(130))


def test_rows_with_null_and_repeated_ids_pass_all_stages_once(spark, scratch_dir):
    leak = text(99)
    rows = [(i, text(i)) for i in range(20)]
    rows += [(3, text(3)), (4, text(50)), (None, text(51)), (None, text(52)), (None, text(52)), (None, text(5)), (30, text(6)), (None, leak), (7, leak + " end")]
    docs = [(i, t, "en", "web", len(t)) for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(3) \
        .write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, " ".join(leak.split()[20:60]))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch_dir)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "copies"]
    wanted = [(i, text(i)) for i in range(20)] + [(4, text(50)), (-1, text(51)), (-1, text(52))]
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in got.collect()) == sorted(wanted)
