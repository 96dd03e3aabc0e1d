"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns a
DataFrame, which is written as Parquet and read again for the next one.  All
but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlog.llm.contamination import contamination
from flatlog.llm.languages import UNKNOWN, learn_languages, predict_languages
from flatlog.llm.near_copies import near_copies
from flatlog.llm.packing import sequence_pieces, training_sequences
from flatlog.llm.personal_data import mask_personal_data
from flatlog.llm.texts import saved
from flatlog.sources.logs import read_table


def keep_readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in some language, labelled or not; those without a letter, or without a text, go."""
    model = learn_languages(docs, F.lit(True))
    whole = docs.select("text", F.struct(*docs.columns).alias("document"))  # no column of the documents can clash
    return predict_languages(whole, model).filter(~F.col("lang_pred").eqNullSafe(UNKNOWN)).select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest id, of each group of copies and near copies.

    Of rows that share an id one stays, chosen by a hash of its text.  Rows
    without an id are not compared and all stay.
    """
    named = docs.filter("doc_id is not null")
    kept = near_copies(named).filter("kept").select("doc_id").distinct()
    shared = named.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    one = named.join(shared, "doc_id", "left_semi").withColumn("_nth", first).filter("_nth = 1").select(docs.columns)
    once = named.join(shared, "doc_id", "left_anti").select(docs.columns).union(one)
    return once.join(kept, "doc_id", "left_semi").select(docs.columns).union(docs.filter("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that repeat too much of the benchmark."""
    found = contamination(docs, read_table(spark, folder, "benchmark")).filter("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mask_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts masked and ``n_chars`` counted anew."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of each document in the training sequences: their place there and their token ids."""
    return sequence_pieces(training_sequences(docs))


STAGES = [
    ("language", keep_readable),
    ("near_copies", keep_one_copy),
    ("contamination", drop_contaminated),
    ("personal_data", mask_personal),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to ``documents``; the result of the last one."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
