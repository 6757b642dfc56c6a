"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains `documents`, `labels` and `benchmark`. Each stage consumes the previous stage's output. Results
are materialized as Parquet under `spark.checkpoint.dir`, so losing an executor recomputes at most part of one stage.
Every stage except the last preserves its input columns, regardless of their names, and all stages accept an empty
DataFrame.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm import contamination, pieces, queries, repeats, simhash, toxicity
from roadmart.session import session_builder
from roadmart.sources.scratch import materialize, temporary_table
from roadmart.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on `labels`. Keeps null or empty texts and duplicate rows."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per SimHash cluster and deduplicate identical rows. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every duplicated 200-byte substring, and drop documents that become empty as a result.

    `n_chars` is updated for modified texts. All other rows, including those with null or empty text, are unchanged.
    """
    return repeats.remove_repeats(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Keeps null or empty texts and uncontaminated duplicate rows."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with sampled `piece_ids`, plus `n_pieces` and `lossless`. Null or empty text yields no pieces."""
    encoded_df = pieces.sample_pieces(docs, queries.tokenizer_path(queries.PIECE_MODEL))
    return encoded_df.withColumn("n_pieces", F.size("piece_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each temporary table is released as soon as the next one is materialized."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in intermediate_stages:
            with stack.pop_all():
                docs = stack.enter_context(temporary_table(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run_pipeline(
        session_builder("corpus-pipeline").getOrCreate(), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
