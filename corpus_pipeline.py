"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage except the last
returns exactly the ``documents`` columns, recomputing ``n_chars`` if it can modify the text. Nulls in ``lang``,
``source`` and ``n_chars`` do not affect which rows are kept, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from namesake.llm import lines, quality, queries, secrets, simhash
from namesake.llm.tables import read_corpus_table
from namesake.session import build_session
from namesake.workspace import resolve_output_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling towards those labelled high quality. Drops null and blank texts."""
    return quality.filter_by_resampling(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "labels")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents left blank as a result. Keeps null texts."""
    deduped_df = lines.remove_repeated_runs(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_n_chars(
        deduped_df.filter((col("removed_lines") == 0) | col("text").rlike(r"\S"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. Null and blank texts form a single cluster."""
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and null texts stay null."""
    return _recompute_n_chars(secrets.redact_secrets(docs.select(*DOCUMENT_COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into evenly mixed sequences and return the chunks with their IDs. A null text is one EOS token."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet under the stage name and reading it back."""
    output_path = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_path}/{stage_name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_path}/{stage_name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        .fillna({"n_chars": 0})
        .select(*DOCUMENT_COLUMNS)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
