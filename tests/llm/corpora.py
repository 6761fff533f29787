"""Helpers for building small test corpora. All texts, including low-quality ones, are synthetic."""

import re
import string
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farelake.runtime.frames import create_small_df

SYLLABLES = "ka lo mi ne su ta ri vo pe du ché ßo ña".split()
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "One",
    "ÉCOLE école no\xa0break 日本語のテキスト。 🙂🙂 \x00nul \x1c",
    "x" * 5000,
    "ha " * 400,
    "line\nline\n\n \n \nline\r\nline",
]
# Names that collide with columns the operators use internally.
CONFLICTING_COLUMN_NAMES = """kept count winner n_words seed start bucket root group range place digest shard
    held_out quality content passages words tree rule verdict host payload a.b""".split()


def prose(seed: int, words: int) -> str:
    rng = Random(seed)
    word_syllables = (rng.choices(SYLLABLES, k=rng.randint(2, 4)) for _ in range(words))
    return " ".join(map("".join, word_syllables))


def junk(seed: int, words: int) -> str:
    return " ".join(f"{word.upper()}$$$" for word in prose(seed, words).split())


def rude(seed: int, words: int) -> str:
    """Generate toxic text: prose followed by a made-up insult with a seed-specific suffix."""
    return f"{prose(seed, words)} Grumbax{seed}!"


def replace_words(text: str, step: int, seed: int = 0) -> str:
    """Return `text` with one in every `step` words replaced."""
    words = text.split()
    for i in range(step // 2, len(words), step):
        words[i] = f"changed{seed}x{i}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(LOWER_CASE))


def make_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def make_documents_df(
    spark: SparkSession, texts: list | dict, num_partitions: int = 3
) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_small_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def read_column(data_dir: str, table_name: str, column: str) -> dict:
    """Read `column` into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))
