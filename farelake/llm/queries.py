"""Report queries that run each operator on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
)

from farelake.llm import cotraining, html_extraction, page_archives, quality_rules, warc
from farelake.llm.decontamination import find_overlaps
from farelake.llm.near_dedup import near_duplicate_groups
from farelake.llm.packing import pack_documents
from farelake.llm.substring_dedup import cut_repeated_passages
from farelake.llm.tables import read_benchmark, read_documents, read_labels, read_pages
from farelake.llm.url_filter import Rule, filter_urls
from farelake.runtime.scratch import create_scratch_folder

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: word counts, matched items and match position."""
    overlaps_df = find_overlaps(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return overlaps_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
        get("matches.start", 0).alias("first_match_start"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text metrics, `kept` flag, and quality and toxicity probabilities."""
    docs_df = read_documents(spark, data_dir)
    labels_df = read_labels(spark, data_dir)
    model = quality_rules.train_quality_model(
        docs_df, labels_df, quality_rules.get_harm_labels(labels_df)
    )
    return quality_rules.score_quality(docs_df, model)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document segment's position in the packed training sequences and its checksum."""
    return pack_documents(read_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def co_trained_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability from its content, its metadata and both."""
    docs_df = read_documents(spark, data_dir)
    return cotraining.score_documents(
        docs_df, cotraining.co_train(docs_df, read_labels(spark, data_dir))
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = read_pages(spark, data_dir)
    model = html_extraction.train_extractor(
        html_extraction.compose_labelled_pages(pages_df)
    )
    return html_extraction.extract_main_text(pages_df, model).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_blocks",
        "n_kept_blocks",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and list the removals per document."""
    return cut_repeated_passages(read_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, normalise them, and read the records back via the indexes."""
    scratch_dir = create_scratch_folder(spark, "warc")
    archives = page_archives.write_archives(
        read_pages(spark, data_dir), f"{scratch_dir}/streams"
    )
    results_df = warc.normalize_archives(archives, f"{scratch_dir}/indexed")
    if failure := results_df.filter("error IS NOT NULL").first():
        raise OSError(f"{failure.source} cannot be read back: {failure.error}")
    records_df = warc.read_records(warc.read_index(spark, f"{scratch_dir}/indexed"))
    return page_archives.records_to_pages(records_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate groups by the similarity of their word bigram sets."""
    return near_duplicate_groups(read_documents(spark, data_dir), shingle_words=2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by a rule or a model trained on rule-matched URLs."""
    return filter_urls(read_pages(spark, data_dir), URL_RULES).drop("url")
