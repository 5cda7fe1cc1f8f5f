"""From raw documents to token ids: the stages of the corpus pipeline, in order.

Each stage takes (spark, docs, base_dir) with ``docs`` as the stage before left them, and all
but the last return the columns of ``docs``. ``run`` writes what a stage returns and reads
it back, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.bpe_codec import encode
from orderlens.llm.decontamination import find_leaks
from orderlens.llm.jaccard_join import similar_documents
from orderlens.llm.jobs import word_vocabulary
from orderlens.llm.language import UNKNOWN, fit_languages, predict_language
from orderlens.llm.stored import stored
from orderlens.sources.tables import read_table

# A text of which nothing is known scores 1 / languages; up to this multiple, the score says nothing.
BY_CHANCE = 1.001


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``dropped``; documents without an id stay."""
    return docs.join(stored(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents without letters, and those that resemble no known language more than the others.

    If the documents name no language to learn, all with letters stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    recognised = F.lit(len(model.languages) == 1) | (F.col("score") * len(model.languages) > BY_CHANCE)
    return predict_language(docs, model).where((F.col("lang_pred") != UNKNOWN) & recognised).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies (five words, 0.8).

    Rows that repeat a doc_id with the same text are one document and stay once.
    """
    groups = similar_documents(docs, size=5, percent=80)
    kept = _without(docs, groups.where("doc_id != component_id"))
    repeated = stored(kept.groupBy("doc_id").count().where("count > 1 and doc_id is not null"), "repeated")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark question, also with other numbers and names."""
    return _without(docs, find_leaks(docs, read_table(spark, base_dir, "benchmark")))


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents as token ids, with their number."""
    return encode(docs, word_vocabulary()).select(
        "doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("known languages", keep_known_languages),
    ("one of similar documents", keep_one_of_similar),
    ("no benchmark questions", drop_benchmark_leaks),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
