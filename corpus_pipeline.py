"""Prepare documents for training: drop toxic, copied and contaminated texts, then tokenize the rest.

Each stage takes a session, the documents that the stage before it kept, and the folder with the
other tables.  All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import byte_pairs, toxicity
from vitrine.llm.contamination import contaminated
from vitrine.llm.exact_duplicates import exact_duplicates
from vitrine.llm.lookup import split_by_list
from vitrine.llm.near_duplicates import near_duplicate_classes
from vitrine.llm.storage import stored

#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.7
#: Share of a benchmark item's words that a clean document may not reach.
ITEM_SHARE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a classifier trained on the labelled ones does not find toxic; a null text counts as empty."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    network = toxicity.learn(docs, labels, "doc_id", "text", "toxic")
    scored = toxicity.score(docs, "text", network, "_toxicity")
    return scored.filter(F.col("_toxicity") < TOXIC_SCORE).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text: of its documents the one with the largest id.  Null and empty texts are equal.

    Texts are compared whole; the rows that go are then named by their id and the SHA-256 of their text.
    """
    sha = "__sha256"
    copies = exact_duplicates(docs, "doc_id", "text").filter("group_size > 1")
    copies = stored(copies.select(F.col("doc_id").alias("__id"), F.unhex("text_sha256").alias("__sha"), "kept"), "repeated-texts")
    # rows that repeat both id and text are all marked as kept
    listed = stored(copies.groupBy("__id", "__sha").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n")).filter("NOT kept OR n > 1"), "listed-copies")
    marked, single = split_by_list(docs, F.xxhash64("doc_id"), listed, F.xxhash64("__id"))
    marked = marked.withColumn(sha, F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col(sha) == F.col("__sha"))
    rest = marked.join(listed, same, "left_anti")
    once = marked.join(listed.filter("kept"), same, "left_semi").dropDuplicates(["doc_id", sha])
    return single.union(rest.select(docs.columns)).union(once.select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; one without words is in no group."""
    groups = near_duplicate_classes(docs, "doc_id", "text", shingle_words=5, threshold=0.8)
    groups = stored(groups.select("doc_id", "kept"), "near-decisions")
    dropped = groups.filter("NOT kept").join(groups.filter("kept"), "doc_id", "left_anti").select("doc_id").distinct()
    dropped = stored(dropped, "dropped-ids")
    listed, others = split_by_list(docs, F.xxhash64("doc_id"), dropped, F.xxhash64("doc_id"))
    return others.union(listed.join(dropped, "doc_id", "left_anti").select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that do not hold a benchmark item or a long part of one, in whatever order of its passages.

    A null or empty text holds nothing and stays.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return contaminated(docs, items, "text", "text", ITEM_SHARE).filter("NOT contaminated").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids and their number, and whether decoding them gives the text back; null and empty texts have none."""
    encoded = byte_pairs.encode(docs, "text", byte_pairs.read_definition(), decoded_column="_decoded")
    return encoded.withColumn("round_trip", F.col("_decoded") == F.coalesce("text", F.lit(""))).drop("_decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark contamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
