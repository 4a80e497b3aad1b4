"""Held-out accuracy of the two classifiers, and what they do with odd input.

The labelled texts come from the test tables; the others are made up for the test.
"""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermart.llm import queries
from ordermart.llm.quality_network import learn_network, score_quality
from ordermart.llm.toxic_grammar import clause_match, learn_grammar, score_toxicity


@pytest.mark.parametrize("query, label, least", [(queries.quality_scores, "quality", 0.95), (queries.toxicity_scores, "toxic", 0.7)])
def test_held_out(spark, query, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = query(spark, folder)
    rows = scores.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("score", label).collect()
    ones, zeros = ([r.score for r in rows if r[label] == k] for k in (1, 0))
    better = sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros) / (len(ones) * len(zeros))
    assert better >= least
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_odd_texts(spark):
    sample = spark.createDataFrame([("fine words here", 1.0), ("x", 1.0)], "text string, label double").toPandas()
    docs = spark.createDataFrame([(1, None, 2), (1, "", 2), (2, "ab" * 400_000, 2)], "doc_id long, text string, score int")
    for scored in (score_quality(docs, learn_network(sample)), score_toxicity(docs, learn_grammar(sample)),
                   score_quality(docs, learn_network(sample[:0])), score_toxicity(docs, learn_grammar(sample[:0]))):
        rows = scored.collect()
        assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)
        assert scored.where(F.lit(False)).isEmpty()


@pytest.mark.parametrize("symbols, match", [
    (["insult"], "insult"), (["target", "insult"], "aimed insult"), (["insult", "target"], "aimed insult"),
    (["target", "negation", "insult"], "denied"), (["report", "target", "insult"], "reported"), (["threat", "target"], "aimed threat"),
    (["negation", "insult", "insult"], "insult"), (["target"], None),
])
def test_clauses(symbols, match):
    assert clause_match(symbols) == match


@pytest.mark.parametrize("text", ["you are an *idiot*", "#scum", "$trash$ people", "...moron", "(\"loser\")"])
def test_insults_between_punctuation(text):
    grammar = learn_grammar(pd.DataFrame({"text": [], "label": []}))
    assert grammar.score(text) > grammar.score("a fine day")
