"""From crawled documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and all documents that the one before it kept. ``run`` writes each
result as Parquet to the shared folder and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.llm.lines import drop_repeated_lines
from quarry.llm.mixing import mix_documents
from quarry.llm.packing import pack_documents
from quarry.llm.quality import quality_score, train
from quarry.llm.queries import vocabulary
from quarry.llm.simhash import near_duplicates
from quarry.sources.tables import read_table

#: Scores below this are of bad quality.
GOOD = 0.7


def with_row_id(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored ``row_id`` that no two rows share, as document ids may be null or repeat."""
    return docs if "row_id" in docs.columns else stored(docs.withColumn("row_id", F.monotonically_increasing_id()))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a classifier, trained on the table ``labels``, rejects."""
    return docs.where(quality_score(train(docs, read_table(spark, tables_dir, "labels"))) >= GOOD)


def drop_line_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep of every group of equal or similar lines the first; ``n_chars`` follows the text.

    Rows get their ``row_id`` here, which is stored with the result.
    """
    return drop_repeated_lines(docs).withColumns({
        "n_chars": F.char_length("text").cast("long"), "row_id": F.monotonically_increasing_id()})


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest document id, if any has one."""
    docs = with_row_id(docs)
    groups = near_duplicates(docs, shingle=4, radius=4, id_col="row_id").select(F.col("row_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_id"))
    kept = docs.select("doc_id", "row_id").join(groups, F.col("row_id") == F.col("row")).groupBy("component_id").agg(
        first.alias("first")).select(F.col("first.row_id").alias("kept_row"))
    return docs.join(kept, F.col("row_id") == F.col("kept_row"), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document that the mix reads twice comes as two rows."""
    docs = with_row_id(docs)
    placed = docs.withColumn("doc_id", F.coalesce("doc_id", "row_id"))
    choices, _ = mix_documents(placed, F.array("source"), keep=["row_id"])
    copies = choices.where("copies > 0").select(F.col("row_id").alias("chosen"), "copies")
    return docs.join(copies, F.col("row_id") == F.col("chosen")).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))).select([c for c in docs.columns if c != "row_id"])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_line_repeats),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, on the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
