"""One job per operator: read a table of the given folder, apply the operator to all of it, return its report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm.chat_format import format_conversations, learned_text, parse_turns, text_part
from tasador.llm.decontamination import find_leaks
from tasador.llm.hidden_markov import score_texts
from tasador.llm.language_id import identify_language, train
from tasador.llm.packing import pack_documents
from tasador.llm.piece_encoding import decode_ids, encode_texts
from tasador.llm.quality_rules import evaluate_rules, passes, rule_ablation
from tasador.llm.repeated_passages import remove_repeated_passages
from tasador.llm.secret_scan import KINDS, find_secrets, listed
from tasador.llm.similarity_join import linked_groups
from tasador.llm.text_columns import computed_once
from tasador.llm.token_store import token_index, write_tokens
from tasador.session import land, scratch_path
from tasador.sources.tables import read_table


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one holds the same 50 words, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by at least 90 % common three-word shingles."""
    return linked_groups(read_table(spark, sf_dir, "documents"), n=3, percent=90)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold at least 80 % of a benchmark item's five-word shingles."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def _stored_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rule ledger of every document, stored without the texts, so that policies need no second look at them."""
    return land(evaluate_rules(read_table(spark, sf_dir, "documents").select("doc_id", "text")).select("doc_id", "ledger"),
                scratch_path(spark, "quality-ledger"))


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measurements of every document, its failed rules as bits and the verdict of the full policy."""
    return _stored_ledger(spark, sf_dir).select(
        "doc_id", *[f"ledger.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes("length-and-repetition")).alias("base_failed"), passes("full").alias("kept"), "ledger.failures")


def quality_rule_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per quality rule: the documents that fail it, and those that only this rule rejects."""
    return rule_ablation(_stored_ledger(spark, sf_dir))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds credentials: counts by pattern and all spans."""
    found = find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["rank"] == KINDS.index(kind))).cast("long")
    base = F.filter("secrets", lambda x: x["rank"] < KINDS.index("random"))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text, store them, and digest what the stored texts say."""
    texts = format_conversations(turns.withColumn("parts", text_part(F.col("text"))))
    stored = land(texts, scratch_path(turns.sparkSession, "conversations"))
    said = F.array_join(F.transform(parse_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    stored = stored.select("*", computed_once(learned_text(F.col("formatted"), F.col("loss"))).alias("learned"))
    return stored.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
                         F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the token ids of every document and list, from the files, where each one lies."""
    path = scratch_path(spark, "tokens")
    write_tokens(read_table(spark, sf_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_index(spark, path)


def encoded_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids, end id included, and of the text they decode to."""
    model = _tokenizer("piece_bpe_32k.model")
    coded = decode_ids(encode_texts(read_table(spark, sf_dir, "documents"), model), model)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=2)


def _fold(folds: int):
    """A fixed share of documents by id, for holding some out of training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    found = identify_language(docs, train(docs.where(_fold(3) != 1)))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of every document under the hidden Markov model, which six sevenths of them train."""
    docs = read_table(spark, sf_dir, "documents")
    return score_texts(docs.select("doc_id", "text", (_fold(7) == 2).alias("held_out")))
