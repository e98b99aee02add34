"""Prepare the documents of a corpus for training a language model.

Each stage takes (spark, docs, root) and returns the documents it keeps, with the columns it
got; the last one returns their token ids.  ``root`` is the folder of the tables, which also
holds the labels and the benchmark.  ``run`` applies the stages in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm import bpe, decontamination, line_dedup, near_dedup, quality
from erpflow.llm.tables import stored
from erpflow.sources.tables import read_table


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python 500 at a time; by default 10,000 go at once, which takes far more memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    bound_batches(spark)
    model = quality.train(docs, read_table(spark, root, "labels"))
    return quality.score(docs, model, out_col="__score").where("__score >= 0.5").drop("__score")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete passages that an earlier document holds; a document that only repeats goes."""
    bound_batches(spark)
    kept = line_dedup.drop_repeated_lines(docs).where("lines_removed = 0 or text != ''")
    return kept.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
                           .cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    bound_batches(spark)
    dropped = near_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    bound_batches(spark)
    found = decontamination.find(docs, read_table(spark, root, "benchmark"))
    return found.where("size(hit_spans) = 0").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts; ``exact`` tells that the ids decode to the same text."""
    bound_batches(spark)
    vocabulary = bpe.default_vocabulary()
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", "lang", "source", "ids", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [("quality classifier", keep_good), ("line dedup", drop_repeated_passages),
          ("near-duplicates", keep_one_of_each), ("benchmark decontamination", drop_contaminated),
          ("tokenization", tokenize)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
