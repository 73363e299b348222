"""Exact token counts for texts of any length, using overlapping chunks.

Tokenization needs many times the text's size in memory, and splitting the text changes the tokens
at the split. Long texts are therefore encoded in overlapping chunks. Adjacent chunks are spliced at
a shared token boundary (a barrier), away from both chunk edges, where their tokens match up to the
next barrier. From that point, the later chunk is aligned with the tokenization of the full text.
If an overlap contains no splice point, its size is doubled.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.documents import text_or_empty
from orderlake.llm.encoders import ENCODERS, Encoder, Encoding
from orderlake.storage import read_bytes

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` (both 0 for null text).

    ``tokenizer_path`` is a local path or URI to a ``tokenizers`` ``.json`` file or a
    ``sentencepiece`` ``.model`` file. Its contents are shipped to executors in the UDF closure. No
    BOS or EOS tokens are added, and special tokens in the text follow the library's behaviour.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    if not (load_encoder := ENCODERS.get(Path(tokenizer_path).suffix)):
        raise ValueError(f"{tokenizer_path} must end in one of {', '.join(ENCODERS)}")
    if urlsplit(tokenizer_path).scheme:
        tokenizer_bytes = read_bytes(documents.sparkSession, tokenizer_path)
    else:
        tokenizer_bytes = Path(tokenizer_path).read_bytes()

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder(tokenizer_bytes)

        def count_text_tokens(value: pa.Scalar) -> int:
            text = value.as_py().decode(errors="replace")
            # A single chunk needs no splicing, so skip computing offsets.
            if len(text) <= chunk_chars + overlap_chars:
                return encoder.count(text)
            return sum(
                map(len, encode_in_chunks(encoder, text, chunk_chars, overlap_chars))
            )

        for texts in batches:
            yield pa.array(map(count_text_tokens, texts), pa.int64())

    text_bytes = text_or_empty().cast("binary")
    return documents.select(
        "doc_id",
        F.length(text_bytes).cast("long").alias("n_bytes"),
        count_tokens_udf(text_bytes).alias("n_tokens"),
    )


def encode_in_chunks(
    encoder: Encoder,
    text: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> Iterator[Sequence[int]]:
    """Yield the token IDs of the full text in consecutive, non-overlapping slices."""

    def encode_chunk(start: int, end: int) -> _Chunk:
        return _Chunk(start, min(end, len(text)), encoder.encode(text[start:end]))

    current = encode_chunk(0, chunk_chars + overlap_chars)
    n_consumed = 0
    overlap = overlap_chars
    while current.end < len(text):
        next_chunk = encode_chunk(current.end - overlap, current.end + chunk_chars)
        if splice := _find_splice_point(
            current, n_consumed, next_chunk, encoder.margin
        ):
            yield current.encoding.ids[n_consumed : splice[0]]
            current = next_chunk
            n_consumed = splice[1]
            overlap = overlap_chars
        else:
            current = encode_chunk(current.start, current.end + overlap)
            overlap = 2 * overlap
    yield current.encoding.ids[n_consumed:]


class _Chunk(NamedTuple):
    start: int
    end: int
    encoding: Encoding

    def segments(self, min_offset: int, max_offset: int) -> dict[tuple, int]:
        """Map each segment between barriers in the given text range to its first token index."""
        ids, spans, barriers = self.encoding
        segment_starts = {}
        for start_idx, end_idx in zip(barriers, barriers[1:], strict=False):
            span = self.start + spans[start_idx][0], self.start + spans[end_idx][0]
            if min_offset <= span[0] < span[1] <= max_offset:
                segment_starts[span, tuple(ids[start_idx:end_idx])] = start_idx
        return segment_starts


def _find_splice_point(
    left: _Chunk, n_consumed: int, right: _Chunk, margin: int
) -> tuple[int, int] | None:
    """Return the token index of a shared segment in each chunk, or None if there is no match.

    The first ``n_consumed`` tokens of ``left`` are skipped.
    """
    overlap = right.start + margin, left.end - margin
    right_segments = right.segments(*overlap)
    for segment, left_idx in left.segments(*overlap).items():
        if left_idx >= n_consumed and segment in right_segments:
            return left_idx, right_segments[segment]
    return None
