"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous one. Results are materialized as Parquet in shared
storage, so losing an executor only requires recomputing part of one stage.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from farelake.llm.decontamination import remove_contaminated
from farelake.llm.near_dedup import drop_near_duplicates
from farelake.llm.packing import assemble_sequences, pack_documents
from farelake.llm.quality_rules import (
    drop_rejected,
    get_harm_labels,
    train_quality_model,
)
from farelake.llm.substring_dedup import drop_repeated_passages
from farelake.llm.tables import read_benchmark, read_documents, read_labels
from farelake.runtime.scratch import materialize
from farelake.runtime.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, empty, low-quality and toxic texts using the base rules and classifier.

    Toxicity filtering is skipped if the labels contain no toxicity information.
    """
    labels = read_labels(spark, sf_dir)
    model = train_quality_model(
        read_documents(spark, sf_dir), labels, get_harm_labels(labels)
    )
    return drop_rejected(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group. Ids are unique after this stage."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty."""
    return drop_repeated_passages(docs, {"n_chars": length("text").cast("long")})


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents sharing a word 10-gram with the benchmark. An empty benchmark drops none."""
    return remove_contaminated(docs, read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequence segments with their token ids. Empty input yields no rows."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the padded sequences as Parquet."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder to write the sequences to")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
