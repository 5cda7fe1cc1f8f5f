"""Jobs over a folder of Parquet tables: each reads whole tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.bpe_codec import encode_and_decode
from orderlens.llm.bpe_vocabulary import BpeVocabulary, load_vocabulary
from orderlens.llm.decontamination import find_leaks
from orderlens.llm.jaccard_join import similar_documents
from orderlens.llm.language import fit_languages, predict_language
from orderlens.llm.main_text import extract_main_text
from orderlens.llm.near_vectors import link_vectors
from orderlens.llm.phrases import mine_phrases
from orderlens.llm.shard_tree import balanced_tree, grown, number_within, place
from orderlens.llm.stored import stored
from orderlens.llm.token_counts import count_tokens
from orderlens.llm.url_rules import judge_urls
from orderlens.sources.tables import read_table

SHARDS = 24
CONTEXT_TOKENS = 2048
# Host, path and verdict of each rule.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def word_vocabulary(folder: str | None = None) -> BpeVocabulary:
    """The 49k-word vocabulary in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return load_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def embedding_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's number of near copies and the group they connect it to."""
    return link_vectors(read_table(spark, base_dir, "embeddings"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule that decides about each page's address, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard, its place there, and its shard once there is one more."""
    tree = balanced_tree(SHARDS)
    text = F.coalesce("text", F.lit(""))
    placed = stored(read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        place("doc_id", tree).alias("shard"), place("doc_id", grown(tree)).alias("grown_shard")), "placed")
    numbered = number_within(placed, "shard", ["doc_id", "size", "text_crc32", "grown_shard"])
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, word_vocabulary()).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    rest = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    model = fit_languages(docs.where(rest != 2))
    return predict_language(docs, model).select(
        "doc_id", F.coalesce(rest == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encode_and_decode(docs, word_vocabulary()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark questions that stand in documents, also with other numbers and names."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of every document under links between nearly equal sets of word triples."""
    return similar_documents(read_table(spark, base_dir, "documents"))


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases that stand out most in each language's documents."""
    return mine_phrases(read_table(spark, base_dir, "documents"))
