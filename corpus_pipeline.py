"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.decontamination import uncontaminated
from logweave.llm.neardup import near_duplicates
from logweave.llm.packing import pack, token_pieces
from logweave.llm.quality import corpus_quality_model, quality_score
from logweave.llm.tokens import tokenizer_path
from logweave.llm.toxicity import corpus_toxicity_model, toxicity_score
from logweave.operators.stage import scratch_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts (a score of 0.3 or more)."""
    model = corpus_quality_model(spark, sf_dir, docs)
    return docs.where(quality_score("text", model) >= 0.3)


def civil_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7."""
    model = corpus_toxicity_model(spark, sf_dir, docs)
    return docs.where(toxicity_score("text", model) < 0.7)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id. Documents without id stay."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return uncontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces of token ids with their places in training sequences of 1024 tokens."""
    return pack(token_pieces(docs, tokenizer_path(), end_id=2, capacity=1024), capacity=1024)


STAGES = [
    ("quality classifier", good_documents),
    ("toxicity", civil_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each one's result is written as Parquet and read by the next."""
    folder = scratch_folder(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
