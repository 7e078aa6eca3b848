"""The whole pipeline on documents made up for the test: toxic, copied, nearly copied and odd ones."""

import random

import corpus_pipeline


def test_stages_drop_what_they_should(spark, scratch_dir):
    dice = random.Random(8)
    words = [f"{a}{b}" for a in ("lo", "mi", "ra", "te") for b in ("gen", "dor", "vast", "plim", "sorn", "quet")]
    prose = [" ".join(dice.choices(words, k=80)) for _ in range(240)]
    # A made-up insult marks the toxic ones.
    texts = [f"{t[:200]} you grobnak {t[200:400]} grobnak you {t[400:]}" if i % 4 == 0 else t for i, t in enumerate(prose)]
    rows = [(i, t, "en", "s", len(t), 0.5) for i, t in enumerate(texts)]
    rows += [(900, texts[1], "en", "s", 0, 0.5), (901, texts[2] + " end", "en", None, 0, 0.5), (902, None, None, None, None, None),
             (903, "", "en", "s", 0, 0.5), (904, "lone " * 60_000, "en", "s", 0, 0.5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, _score double").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).select("doc_id").distinct().collect()}
    toxic = {i for i in range(240) if i % 4 == 0}
    assert len(kept & toxic) <= 6
    assert len(kept - toxic) == 240 - len(toxic) + 2  # copies leave one each; one of null and empty, and the long text
    assert 900 in kept and 1 not in kept and len(kept & {2, 901}) == 1 and len(kept & {902, 903}) == 1
