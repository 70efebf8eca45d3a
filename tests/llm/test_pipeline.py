"""All stages in turn over small tables."""

import corpus_pipeline


def test_pipeline_keeps_columns_and_applies_every_stage(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_tables).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0
    result = corpus_pipeline.run(spark, odd_tables)
    assert result.filter("shard between 0 and 23").count() == result.count() == sizes[-1]


def test_texts_that_share_four_fifths_are_near_duplicates(spark):
    words = [f"w{i}" for i in range(200)]
    # 177 of 215 shingles are common to the first two texts, and 171 of 221 to the first and the third.
    texts = [words, [f"a{i}" for i in range(19)] + words[19:], words[:175] + [f"b{i}" for i in range(25)]]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 2}
