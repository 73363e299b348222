"""Language-agnostic text features for distinguishing prose from menus, spam and noise."""

import string
from collections import Counter
from operator import eq

import numpy as np

from orderlake.llm.arrays import ASCII_WHITESPACE, byte_lookup_table

# Each byte class produces one feature: the fraction of the text's bytes in that class.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": ASCII_WHITESPACE,
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "brackets": b"()<>[]{}",
    "symbols": b"#$%&*+/=@\\^_`|~",
    "non_ascii": bytes(range(0x80, 0x100)),
}
BYTE_CLASS_TABLE = np.array(
    [byte_lookup_table(members) for members in BYTE_CLASSES.values()], np.float64
)
SENTENCE_ENDS = (b".", b"!", b"?", b'"')
SHORT_WORD, LONG_WORD = 3, 15

FEATURE_NAMES = (
    *BYTE_CLASSES,
    "n_words",
    "word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_word_pairs",
    "words_per_line",
    "distinct_lines",
    "finished_lines",
)


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return one feature row per text, in ``FEATURE_NAMES`` order. Empty text yields all zeros."""
    return np.array([_extract_feature_row(text) for text in texts]).reshape(
        len(texts), len(FEATURE_NAMES)
    )


def _extract_feature_row(text: bytes) -> list[float]:
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    return [
        *(BYTE_CLASS_TABLE @ byte_counts / max(len(text), 1)),
        len(words),
        word_lengths.sum() / n_words,
        np.count_nonzero(word_lengths <= SHORT_WORD) / n_words,
        np.count_nonzero(word_lengths >= LONG_WORD) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        len(set(zip(words, words[1:], strict=False))) / max(len(words) - 1, 1),
        len(words) / n_lines,
        len(set(lines)) / n_lines,
        sum(line.endswith(SENTENCE_ENDS) for line in lines) / n_lines,
    ]
