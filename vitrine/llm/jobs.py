"""Runnable corpus jobs: each takes a session and the folder that holds the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import byte_pairs, toxicity
from vitrine.llm.contamination import contaminated
from vitrine.llm.exact_duplicates import exact_duplicates
from vitrine.llm.language_model import score_texts
from vitrine.llm.line_duplicates import duplicate_lines
from vitrine.llm.near_duplicates import near_duplicate_classes
from vitrine.llm.page_text import main_text
from vitrine.llm.personal_data import STRICT, find_personal_data
from vitrine.llm.url_rules import host_word_rules, judge_urls, site_rules

#: Whole sites and parts of them whose verdict is settled; the longest that fits a URL counts.
SITE_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, similarity of 0.8 or more."""
    return near_duplicate_classes(_read(spark, folder, "documents"), "doc_id", "text", shingle_words=4, threshold=0.8)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of all documents with the same text stays."""
    return exact_duplicates(_read(spark, folder, "documents"), "doc_id", "text")


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document: token counts and digests of the ids and of the decoded text."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_pairs.encode(docs, "text", byte_pairs.read_definition(tokenizer), decoded_column="decoded")
    digests = {"ids_sha256": F.sha2("token_ids", 256), "decoded_sha256": F.sha2("decoded", 256)}
    return encoded.select("doc_id", "n_tokens", *(value.alias(name) for name, value in digests.items()))


def _chosen(spare: int, parts: int) -> Column:
    """Rows whose CRC-32 of the id as text leaves ``spare`` when divided by ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == spare


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them; the rest are held out."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    network = toxicity.learn(docs, labels.filter(~_chosen(1, 3)), "doc_id", "text", "toxic")
    return toxicity.score(docs.select("doc_id", "text"), "text", network).select(
        "doc_id", _chosen(1, 3).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the strict kinds, their digest, and all spans as text."""

    def listed(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(_read(spark, folder, "documents"), "doc_id", "text")
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in STRICT]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(_read(spark, folder, "pages"), "page_id", "url", "html")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from nine tenths of them; the rest are held out."""
    return score_texts(_read(spark, folder, "documents"), "doc_id", "text", ~_chosen(0, 10))


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar lines over all documents, and which line of each group stays."""
    return duplicate_lines(_read(spark, folder, "documents"), "doc_id", "text")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share half of the words of a benchmark item, or a long passage, with it."""
    docs, items = _read(spark, folder, "documents").select("doc_id", "text"), _read(spark, folder, "benchmark")
    return contaminated(docs, items, "text", "text", 0.5).filter("contaminated").select("doc_id", "contaminated")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by its URL: settled sites first, then unwanted words in host names."""
    rules = site_rules(spark, SITE_RULES).unionByName(host_word_rules(spark))
    pages = _read(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, "url", rules).select("page_id", "host", "path", "rule", "verdict")
