"""The corpus operations applied to a folder of tables, with the parameters for regular use.

Every function takes a Spark session and the folder, reads whole tables and
returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import language_model
from ordermart.llm.collocations import collocations
from ordermart.llm.decontamination import find_benchmark_items
from ordermart.llm.fingerprint import compare_with_edited
from ordermart.llm.labelled import labelled_sample
from ordermart.llm.license_rules import LICENSE_RULES
from ordermart.llm.license_scan import scan_licenses
from ordermart.llm.mixing import mix_sources
from ordermart.llm.ngram_join import similarity_classes
from ordermart.llm.personal_data import detect_personal_data
from ordermart.llm.quality_network import QualityNetwork, learn_network, score_quality
from ordermart.llm.toxic_grammar import learn_grammar, score_toxicity
from ordermart.llm.url_examples import labelled_urls
from ordermart.llm.url_filter import example_table, judge_urls, learn_url_classifier
from ordermart.llm.word_bpe import WordBpe, encode_texts
from ordermart.sources.tables import read_table

URL_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)
#: The most labelled documents that a classifier is fitted on.
QUALITY_SAMPLE = 2_000
TOXICITY_SAMPLE = 8_000
KEEP_QUALITY_FROM = 0.3
TOXIC_FROM = 0.5


def fold(doc_id: Column) -> Column:
    """One of five folds of the documents, by a checksum of the id."""
    return F.crc32(doc_id.cast("string")) % 5


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's address, by rule or else by the classifier."""
    model = learn_url_classifier(example_table(spark, labelled_urls()))
    return judge_urls(read_table(spark, tables_dir, "pages"), model, URL_RULES)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of texts that share nine tenths of their three-word shingles."""
    return similarity_classes(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a model learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id")) == 1
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score",
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence named or reproduced in a document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"), LICENSE_RULES)


def quality_network(spark: SparkSession, tables_dir: str) -> QualityNetwork:
    """The quality network, fitted on a bounded sample of the labelled documents outside the first fold."""
    labels = read_table(spark, tables_dir, "labels").where(fold(F.col("doc_id")) != 0)
    return learn_network(labelled_sample(read_table(spark, tables_dir, "documents"), labels, "quality", QUALITY_SAMPLE))


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of good quality."""
    docs = read_table(spark, tables_dir, "documents")
    return _judged(score_quality(docs, quality_network(spark, tables_dir)), KEEP_QUALITY_FROM)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold(F.col("doc_id")) != 0)
    grammar = learn_grammar(labelled_sample(docs, labels, "toxic", TOXICITY_SAMPLE))
    return _judged(score_toxicity(docs, grammar), TOXIC_FROM)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document the mix of all sources takes."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"), "source", "draws"
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited version and with the next document."""
    return compare_with_edited(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of the plainly written part."""
    found = detect_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("plain_spans", 256).alias("base_sha256"), "spans"
    )


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to.

    ``vocabulary`` is the path of a word-end BPE file, by default the one in the
    folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), WordBpe(path))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two or three words."""
    return collocations(read_table(spark, tables_dir, "documents"))
