"""The operators applied to whole tables of a folder, with the parameters that production uses."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.credentials import find_credentials
from quarry.llm.embeddings import near_duplicate_vectors
from quarry.llm.language import predicted_language, train_languages
from quarry.llm.lines import drop_repeated_lines
from quarry.llm.mixing import mix_documents
from quarry.llm.packing import pack_documents
from quarry.llm.quality import quality_score, train
from quarry.llm.rules import apply_rules
from quarry.llm.sharding import shard_documents
from quarry.llm.simhash import near_duplicates
from quarry.llm.webpages import extract_main_text
from quarry.sources.tables import read_table


def vocabulary() -> str:
    """The vocabulary file that packing uses, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), vocabulary())


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards, with the shard each would have among 41."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"), 40)
    return placed.withColumn("law", F.lit("key"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of 150 % of the corpus takes from every document, sources weighing 3, 1, 2 in turn."""
    choices, sources = mix_documents(read_table(spark, tables_dir, "documents"), F.array("source"))
    own = choices.withColumn("of", F.col("sources")[0])
    return own.join(sources, F.col("of").eqNullSafe(F.col("source")), "left").select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, fingerprints at most 4 bits apart."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts, and whether the quality rules keep it."""
    return apply_rules(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document. A quarter of the labels, by a checksum of the id, is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document. A quarter of the documents, by a checksum of the id, is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(train_languages(docs.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest of the spans of fixed patterns, and all spans as text, for every document."""
    found = find_credentials(read_table(spark, tables_dir, "documents"))

    def joined(array: str) -> Column:
        return F.concat_ws(",", F.expr(f"transform({array}, x -> concat_ws(':', x.kind, x.start, x.end))"))

    counts = [F.size(F.expr(f"filter(spans, x -> x.kind = '{kind}')")).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex", "format")]
    ordered = "array_sort(spans, (a, b) -> CASE WHEN a.start < b.start THEN -1 WHEN a.start > b.start THEN 1 ELSE 0 END)"
    return found.select("doc_id", *counts, F.sha2(joined("filter(spans, x -> x.kind != 'format')"), 256).alias("base_sha256"),
                        joined(ordered).alias("spans"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    found = extract_main_text(read_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, each line kept only where it, or one like it, stands first in the corpus."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))
