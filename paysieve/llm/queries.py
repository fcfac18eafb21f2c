"""Predefined corpus queries: each applies one operator to a whole table in ``data_dir``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.chat import ChatTemplate, audit_conversations, format_conversations
from paysieve.llm.decontamination import find_benchmark_overlap
from paysieve.llm.frames import null_as_empty
from paysieve.llm.html_extraction import extract_main_text, infer_wrappers
from paysieve.llm.language import identify_language, train_language_model
from paysieve.llm.lm_scoring import score_texts
from paysieve.llm.near_duplicates import similarity_join
from paysieve.llm.piece_encoding import encode_pieces
from paysieve.llm.piece_vocabulary import PieceVocabulary
from paysieve.llm.quality_classifier import score_quality, train_line_model
from paysieve.llm.quality_rules import apply_quality_rules, fit_log_ratios
from paysieve.llm.repeated_spans import find_repeated_spans
from paysieve.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
CHAT_TOKENIZER = "byte_bpe_50k.json"


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. A null id gets a null fold, so it is neither trained on nor held out."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item ids."""
    overlap_df = find_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. One fifth of the documents are held out of training."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_language(
        docs, train_language_model(docs.filter(_assign_fold(5) != 0))
    )
    return predictions_df.select(
        "doc_id", _assign_fold(5).eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's surface statistics and rule results. Documents labelled good form the trusted set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_df = read_table(spark, data_dir, "labels").filter(F.col("quality") == 1)
    return apply_quality_rules(docs, fit_log_ratios(docs, trusted_df)).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at Jaccard similarity 0.8 on five-word shingles."""
    return similarity_join(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links", "copy_of"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings; return per-document removal counts and a digest of the remainder."""
    num_bytes = F.octet_length(null_as_empty("text")).cast("long")
    return find_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    vocabulary = PieceVocabulary.load(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents"), vocabulary, verify=True
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it is at least 0.7. One quarter of the labels are held out."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_quality(
        docs,
        train_line_model(
            docs, read_table(spark, data_dir, "labels").filter(_assign_fold(4) != 2)
        ),
    )
    predicted = (F.col("score") >= 0.7).cast("int")
    return scored_df.select(
        "doc_id",
        _assign_fold(4).eqNullSafe(2).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 90% of the documents."""
    scored_df = score_texts(
        read_table(spark, data_dir, "documents"), training=_assign_fold(10) != 0
    )
    held_out = _assign_fold(10).eqNullSafe(0).alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format the conversations in ``turns`` and audit what can be recovered from each one's text and loss mask."""
    template = ChatTemplate(get_tokenizer_path(CHAT_TOKENIZER, tokenizer_dir))
    return audit_conversations(format_conversations(turns, template), template)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page using the wrapper inferred for its host."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, infer_wrappers(pages))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
