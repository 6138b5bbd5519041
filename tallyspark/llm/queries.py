"""One job per operator over a folder of corpus tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import anchored_simhash, collocations, decontamination, licenses, order_minhash, piece_offsets, quality_rules, repeats, site_trees, token_files, url_vocabulary


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages leave of each document: counts of removed bytes and runs, and a digest of the rest."""
    cut = repeats.without_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("remaining", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document."""
    return order_minhash.duplicate_classes(spark, table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items found."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document, and whether the rules keep it."""
    judged = quality_rules.judge(spark, table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to files and describes each document as read back from them."""
    return token_files.token_digests(token_files.write_token_files(spark, table(spark, folder, "documents")))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, digest of the text decoded from them, and the bytes its pieces span."""
    encoded = piece_offsets.encode_pieces(table(spark, folder, "documents"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("long").alias("n_bytes"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    return site_trees.extract_text(spark, table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_removed")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of each page is allowed or blocked, and by which rule."""
    return url_vocabulary.judge_urls(table(spark, folder, "pages")).select("page_id", "host", "path", "rule", "verdict", "strict", "soft")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences of each file of the repositories, its own or those of the nearest folder above it."""
    files = table(spark, folder, "source_files").select("file_id", F.concat_ws("/", F.col("repo_id").cast("string"), "path").alias("path"), "content")
    found = licenses.file_licenses(files, text_col="content")
    return files.select("file_id", "path").join(found, "path")


def fingerprint_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the class that close fingerprints link it to."""
    found = anchored_simhash.fingerprint_classes(spark, table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose parts stand together most often beyond chance."""
    return collocations.collocations(spark, table(spark, folder, "documents"))
