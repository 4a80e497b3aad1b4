"""Intermediate tables of texts take little room."""

import random

from ordermart.llm.storage import stored


def test_stored_texts_are_smaller_than_by_default(spark, scratch):
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(500)]
    texts = spark.createDataFrame([(" ".join(draw.choices(words, k=200)),) for _ in range(500)], "text string").coalesce(1)
    texts.write.parquet(f"{scratch}/default")
    kept = stored(texts, "texts")
    assert sorted(kept.collect()) == sorted(texts.collect())

    def size(df):
        return df.select("_metadata.file_path", "_metadata.file_size").distinct().groupBy().sum("file_size").first()[0]

    assert size(kept) < 0.85 * size(spark.read.parquet(f"{scratch}/default"))
