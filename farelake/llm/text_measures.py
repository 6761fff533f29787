"""Length, symbol and repetition metrics for texts. Words are split on ASCII whitespace."""

import numpy as np
import pyarrow as pa

from farelake.llm.arrays import coverage_mask, mix64, row_sums, run_start_mask
from farelake.llm.text import TextBlock, Words, byte_class

REPEAT_WINDOW_WORDS = 8
SYMBOL = byte_class(rb"[#*$%&|<>]")
# In UTF-8, every code point has exactly one non-continuation byte.
WORD_CHARACTER_START = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")


def compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute metrics for each text. All metrics are zero for null or empty texts.

    - `n_words`, `word_chars`: number of words and of code points in those words
    - `n_symbols`: number of characters in `#*$%&|<>`
    - `n_lines`, `n_dup_lines`: number of non-blank lines and of those duplicating an earlier line
    - `n_repeat_words`: number of words covered by an 8-gram that occurs more than once in the text
    """
    block = TextBlock(texts)
    words = Words(block)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in block.texts
    ]
    return {
        "n_words": words.counts,
        "word_chars": block.count(WORD_CHARACTER_START),
        "n_symbols": block.count(SYMBOL),
        "n_lines": np.array([len(lines) for lines in lines_per_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    positions, hashes = words.windows(REPEAT_WINDOW_WORDS)
    hashes ^= mix64(np.arange(len(words.block)))[words.owners[positions]]
    order = np.argsort(hashes)
    is_group_start = run_start_mask(hashes[order])
    starts = positions[order[~(is_group_start & np.roll(is_group_start, -1))]]
    return row_sums(
        coverage_mask(starts, starts + REPEAT_WINDOW_WORDS, len(words)), words.bounds
    )
