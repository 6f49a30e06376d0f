"""The operators applied to whole tables, with production parameters.

Every function takes a session and a folder of tables and returns the operator's complete
result as compact columns: counts, checksums and ids in place of long texts and id lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeweave.llm.archives import read_archives, write_archives
from timeweave.llm.digests import edit_report, entropy_ranks
from timeweave.llm.grammar import read_token_shards, write_token_shards
from timeweave.llm.lines import drop_repeated_lines
from timeweave.llm.main_text import main_text
from timeweave.llm.packing import pack
from timeweave.llm.personal_data import KINDS, find_personal_data
from timeweave.llm.sentencepiece import decode, encode
from timeweave.llm.storage import new_path, read
from timeweave.llm.toxicity import fit, score_texts
from timeweave.llm.vectors import near_vectors


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training windows of 2048 tokens: the place of every piece."""
    pieces = pack(read(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def compressed_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents' token ids written as grammar-compressed shards and read back."""
    path = new_path(spark, "token-shards")
    write_token_shards(read(spark, sf_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    found = read_token_shards(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Similarity digests of all documents and of an edited copy of each, compared."""
    docs = read(spark, sf_dir, "documents")
    found = edit_report(docs, entropy_ranks(docs), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.base64("fingerprint").alias("fingerprint"),
        F.base64("edited_fingerprint").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned only from labelled ones that are not held out."""
    docs, labels = read(spark, sf_dir, "documents").select("doc_id", "text"), read(spark, sf_dir, "labels")
    scored = score_texts(docs, fit(docs, labels.where(~_held_out())))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all web pages, without menus, adverts and other page furniture."""
    return main_text(read(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings with their near copies (cosine of 0.95 or more), labels aside."""
    return near_vectors(read(spark, sf_dir, "embeddings"))


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents encoded as SentencePiece ids and decoded again."""
    model = tokenizer_file("piece_bpe_32k.model")
    found = decode(encode(read(spark, sf_dir, "documents"), model), model)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.xxhash64("ids").alias("ids_hash"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without lines that repeat others anywhere, exactly or nearly."""
    return drop_repeated_lines(read(spark, sf_dir, "documents")).select("doc_id", "text", "lines_removed")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents: counts per kind and the place of every finding."""
    found = find_personal_data(read(spark, sf_dir, "documents"))

    def listed(spans: str) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")

    counts = (count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS))
    return found.select("doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All web pages written as WARC archives and read back, with every digest checked."""
    found = read_archives(write_archives(read(spark, sf_dir, "pages"), new_path(spark, "archives")), payloads=False)
    digest = F.when(F.col("intact"), F.col("payload_digest")).otherwise(F.raise_error(F.lit("a record does not match its digest")))
    pages = found.where(F.col("record_type").isin("response", "revisit"))
    return pages.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
