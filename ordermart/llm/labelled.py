"""Bounded samples of labelled documents to fit a classifier on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int, *, id_col: str = "doc_id",
                    text_col: str = "text") -> pd.DataFrame:
    """At most ``most`` rows ``(text, label)``, chosen by a hash of the id, so reruns agree.

    Rows without a label or a text are left out. Only the chosen ids, whose
    number is bounded, are broadcast to the documents.
    """
    key = F.xxhash64(F.col(id_col).cast("string"))
    chosen = (
        labels.where(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"), key.alias("_order"))
        .orderBy("_order", "_id").limit(most)
    )
    found = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).dropna()
    found = found.join(F.broadcast(chosen), "_id").toPandas()
    return found.sort_values(["_order", "_id", "text"], ignore_index=True)[["text", "label"]]
