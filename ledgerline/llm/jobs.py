"""The corpus jobs bound to a folder of input tables: f(spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    chat,
    contamination,
    fill_middle,
    language_model,
    near_vectors,
    packing,
    personal_data,
    quality,
    repair,
    set_join,
    token_files,
    toxicity,
    warc,
)
from ledgerline.llm.folds import fold
from ledgerline.llm.tokens import tokenizer_file
from ledgerline.sources.tables import read_table


def page_archives(spark: SparkSession, d: str) -> DataFrame:
    """Archives all pages as compressed WARC files and lists the records read back from them."""
    archives = warc.write_archives(read_table(spark, d, "pages"))
    return warc.read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def toxicity_scores(spark: SparkSession, d: str) -> DataFrame:
    """Scores all documents for toxicity; a fifth of them is held out from training."""
    docs, held_out = read_table(spark, d, "documents"), fold("doc_id", 5) == 0
    classifier = toxicity.fit(docs, read_table(spark, d, "labels").where(~held_out))
    return toxicity.score(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, d: str) -> DataFrame:
    """Scores all documents with a language model; a tenth of them is held out from training."""
    docs, held_out = read_table(spark, d, "documents"), fold("doc_id", 10) == 0
    return language_model.score(docs, docs.where(~held_out)).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_shards(spark: SparkSession, d: str) -> DataFrame:
    """Stores all documents' token ids as wavelet-matrix shards and reads each document's ids back."""
    docs = read_table(spark, d, "documents")
    shards = token_files.write_shards(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_documents(shards).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, d: str) -> DataFrame:
    """Finds email and IP addresses, payment cards and phone numbers in all documents."""
    found = personal_data.find(read_table(spark, d, "documents"))
    counts = [personal_data.count("base", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.as_text("base"), 256).alias("base_sha256"),
                        personal_data.as_text("spans").alias("spans"))


def similar_documents(spark: SparkSession, d: str) -> DataFrame:
    """Links all documents whose sets of three-word shingles are at least 90 % alike."""
    return set_join.components_of_similar(read_table(spark, d, "documents"), words=3, percent=90)


def packed_sequences(spark: SparkSession, d: str) -> DataFrame:
    """Packs all documents into training sequences of 2048 tokens."""
    pieces = packing.pack(read_table(spark, d, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def benchmark_overlap(spark: SparkSession, d: str) -> DataFrame:
    """Reports for every document the words and the benchmark items of shared ten-word passages."""
    found = contamination.occurrences(read_table(spark, d, "documents"), read_table(spark, d, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def formatted_conversations(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Formats the conversations for training and summarises what is read back from the result."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    return chat.summarise(chat.format_turns(conversations, tokenizer), tokenizer)


def near_duplicate_vectors(spark: SparkSession, d: str) -> DataFrame:
    """Finds embeddings of equal labels with a cosine of at least 0.98 and names one of each group to keep."""
    return near_vectors.near_duplicates(read_table(spark, d, "embeddings"), threshold=0.98)


def fill_in_middle_texts(spark: SparkSession, d: str) -> DataFrame:
    """Rewrites all documents for learning to fill in a middle, and restores them from the result."""
    new = fill_middle.rearrange(read_table(spark, d, "documents"))
    return new.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                      F.sha2(fill_middle.restored(F.col("form"), F.col("text")), 256).alias("restored_sha256"))


def quality_verdicts(spark: SparkSession, d: str) -> DataFrame:
    """Judges all documents by their repetition and by the lines that their source repeats."""
    judged = quality.judge(read_table(spark, d, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         F.col("failed").alias("base_failed"), "kept", "n_removed")


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Repairs the conversations and sums up what was wrong and what was done."""
    return repair.summarise(repair.repair(conversations))
