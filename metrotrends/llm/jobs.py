"""The corpus jobs by name: each takes ``(spark, root)``, reads its tables below ``root`` and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrotrends.llm import (alignment, conversation_trie, exact_dedup, mixing, near_dups, packing, quality_model, quality_rules, repeats,
                             secret_scan, similar_vectors, toxicity)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from, by CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == fold


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of texts that are equal without white space."""
    return exact_dedup.mark_copies(table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of the labels."""
    out = held_out(4, 2)
    scored = toxicity.score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"), ~out, keep=["doc_id"])
    return scored.select("doc_id", out.alias("held_out"), "toxicity.score", "toxicity.predicted")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    out = held_out(5, 0)
    scored = quality_model.score_quality(table(spark, root, "documents"), table(spark, root, "labels"), ~out, keep=["doc_id"])
    return scored.select("doc_id", out.alias("held_out"), "quality.score", "quality.predicted")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by rule, a digest of the rules' spans, and all spans as text."""
    found = secret_scan.find_secrets(table(spark, root, "documents"), keep=["doc_id"])
    ruled = F.filter("secrets", lambda s: s["kind"] != "model")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(ruled).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, with checksums of their token ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.piece_checksums(packing.pack(table(spark, root, "documents"), path))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without passages that earlier documents have."""
    return repeats.remove_repeats(table(spark, root, "documents"), with_text=False)


def quality_rules_report(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts, line labels and verdict for every document."""
    judged = quality_rules.apply_rules(table(spark, root, "documents"), table(spark, root, "labels"), keep=["doc_id"])
    return judged.select("doc_id", *(f"rules.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                             "base_failed", "kept", "content_words")))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_dups.mark_near_copies(table(spark, root, "documents"))


def without_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The documents with one of each group of near copies: the one with the smallest id."""
    return near_dups.drop_near_copies(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document the weighted mix of sources takes."""
    return mixing.mix_sizes(table(spark, root, "documents"))


def token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens that a byte-level and a piece tokenizer make of every document correspond."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment.compare_tokenizers(table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all embeddings."""
    return similar_vectors.group_similar(table(spark, root, "embeddings"))


def conversation_tree(spark: SparkSession, root: str) -> DataFrame:
    """Which conversations share their first turns, after every fifth one has lent its start to the next four."""
    return conversation_trie.build_trie(conversation_trie.rebuilt_paths(table(spark, root, "conversations")))
