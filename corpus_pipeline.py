"""From raw documents to packed training sequences: the stages in order, each over all that the last one kept.

Every stage takes the session, the documents and the folder of the tables, and returns a DataFrame;
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankprep.llm import mixing, near_duplicates, packing, personal_data, toxicity
from rankprep.runtime import table_path, written


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the model learned from the labelled ones calls toxic."""
    model = toxicity.learned_model(docs, spark.read.parquet(table_path(tables, "labels")))
    whole = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document"), "text")
    return toxicity.with_toxicity(whole, model).filter("score < 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.masked_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences."""
    return packing.training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
