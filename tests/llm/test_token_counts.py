import os
import random
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlake.llm import encoders
from orderlake.llm.encoders import ENCODERS
from orderlake.llm.token_counts import count_tokens, encode_in_chunks
from tests.compare import sort_rows, collect_rows
from tests.llm.corpus import documents, edge_case_rows, generate_text

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]

# Synthetic fragments whose tokens change when they are split at a chunk boundary.
EDGE_CASE_TEXTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "</s>",
        "it's",
        "'ll",
        "''re",
        "1234567",
        "ΟΔΟΣ",
        "İ",
    ),
    *(" ", " ", " " * 70, "\n\n", "a" * 150, "=" * 131, "é", "e" + "̣" * 40 + "̂"),
    *("日本語", "😀🧪", "한국어", "the quick brown fox", "▁"),
]


def path_of(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_tokenizer(name: str) -> Callable[[str], list[int]]:
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=str(path_of(name))).encode
    tokenizer = Tokenizer.from_file(str(path_of(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_encoding_and_cached_counts_match_reference_tokenizer(
    name, monkeypatch
):
    monkeypatch.setattr(encoders, "CACHED_CHARS", 5000)
    encoder = ENCODERS[path_of(name).suffix](path_of(name).read_bytes())
    reference_encode = load_reference_tokenizer(name)
    rng = random.Random(0)
    for _ in range(150):
        text = "".join(rng.choices(EDGE_CASE_TEXTS, k=rng.randint(0, 60)))
        chunks = encode_in_chunks(
            encoder, text, rng.randint(1, 200), rng.randint(1, 80)
        )
        assert list(chain.from_iterable(chunks)) == reference_encode(text)
        assert encoder.count(text) == len(reference_encode(text))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_prose_yields_many_chunks_and_long_word_widens_overlap(name):
    encoder = ENCODERS[path_of(name).suffix](path_of(name).read_bytes())
    reference_encode = load_reference_tokenizer(name)
    text = f"{generate_text(1, 2000)} {'a' * 9000} {generate_text(2, 2000)}"
    chunks = list(encode_in_chunks(encoder, text, 500, 100))
    assert list(chain.from_iterable(chunks)) == reference_encode(text)
    assert len(chunks) > 30 and max(map(len, chunks)) > 1000


@pytest.mark.parametrize("name", [TOKENIZER_FILES[0], TOKENIZER_FILES[2]])
def test_counts_match_reference_tokenizer_on_edge_cases(spark, name):
    rows = [*edge_case_rows(), (1, "a<|endoftext|>b")]
    reference_encode = load_reference_tokenizer(name)
    expected = [
        (n, len((text or "").encode()), len(reference_encode(text or "")))
        for n, text in rows
    ]
    counts_df = count_tokens(documents(spark, rows), path_of(name).as_uri())
    assert collect_rows(counts_df) == sort_rows(expected)


def test_rejects_unsupported_tokenizer_extension(spark):
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(documents(spark, []), "vocabulary.txt")
