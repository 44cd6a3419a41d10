"""From raw documents to token files: the stages of a training corpus, each over all that the last one kept.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; `run` writes each result to the
shared folder and reads it back, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwerk.llm.leaks import benchmark_passages
from ledgerwerk.llm.mixing import mix_sources
from ledgerwerk.llm.near_duplicates import near_duplicate_components
from ledgerwerk.llm.store import stored, table
from ledgerwerk.llm.token_files import encoded_documents
from ledgerwerk.llm.toxicity import toxicity_scores, train_from_labels


def with_rows(docs: DataFrame) -> DataFrame:
    """`docs` with equal rows reduced to one, and `_row`, a number of its own for each row, in the order of doc_id.

    It is doc_id itself unless that is null or repeated somewhere.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    return stored(docs.distinct().orderBy(F.asc_nulls_last("doc_id")).withColumn("_row", F.monotonically_increasing_id()),
                  "numbered-documents")


def by_row(rows: DataFrame) -> DataFrame:
    """`rows` under their row numbers instead of doc_id."""
    return rows.drop("doc_id").withColumnRenamed("_row", "doc_id")


def without(rows: DataFrame, found: DataFrame) -> DataFrame:
    """`rows` but for those whose number is a doc_id of `found`."""
    return rows.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").drop("_row")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that score 0.5 or more for toxicity."""
    rows, model = with_rows(docs), train_from_labels(docs, table(spark, data_dir, "labels"))
    return without(rows, toxicity_scores(by_row(rows), model).where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates: five-word shingles, 80 % overlap."""
    rows = with_rows(docs)
    return without(rows, near_duplicate_components(by_row(rows), percent=80, size=5).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage."""
    rows = with_rows(docs)
    return without(rows, benchmark_passages(by_row(rows), table(spark, data_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Read small sources up to one and a half times; a document read twice stands in two rows."""
    times = mix_sources(docs, max_repeats=1.5).groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source")).agg(
        (F.max("epoch") + 1).cast("int").alias("_times"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    repeated = docs.join(times, same).withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return repeated.select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token-id files and return each document's place in them."""
    return encoded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
