"""Corpus pipeline from raw documents to token IDs: filter by language, deduplicate, decontaminate and tokenise.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and
``benchmark`` tables. All stages but the last return the same columns as ``docs``. Stages accept any input rows,
including an empty DataFrame; nulls, ties and duplicate rows are handled as documented by the underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.decontamination import drop_contaminated
from paysieve.llm.frames import stored, workspace
from paysieve.llm.language import keep_identified, train_language_model
from paysieve.llm.near_duplicates import drop_near_duplicates
from paysieve.llm.piece_encoding import encode_pieces
from paysieve.llm.piece_vocabulary import PieceVocabulary
from paysieve.llm.queries import PIECE_MODEL, get_tokenizer_path
from paysieve.llm.repeated_spans import remove_repeated_spans
from paysieve.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop those that clearly match no known language.

    Documents whose text is null or has no letters are dropped. If there are no language labels to train on,
    all documents are dropped.
    """
    return keep_identified(docs, train_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte span, drop documents left empty, and recompute ``n_chars``."""
    return remove_repeated_spans(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a flag for whether the encoding round-trips."""
    vocabulary = PieceVocabulary.load(get_tokenizer_path(PIECE_MODEL))
    return encode_pieces(docs, vocabulary, verify=True).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with workspace(spark) as materialize:
        for name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return stored(last_stage(spark, docs, sf_dir), last_name)
