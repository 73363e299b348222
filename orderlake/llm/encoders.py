"""A common interface for third-party tokenizers that also reports safe split points."""

from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import chain, pairwise, product
from typing import NamedTuple, Protocol

CACHED_CHARS = 1 << 22
# One sample per word class that pre-tokenizers distinguish, plus "" for consecutive spaces.
WORD_KINDS = (
    "",
    "the",
    "The",
    "7",
    "!",
    "'s",
    "\n",
    "語",
    "\N{COMBINING ACUTE ACCENT}",
)


class Encoding(NamedTuple):
    """Token ids with their character spans.

    A *barrier* is a safe split point: the index of a token that can never merge with the previous
    one. Text between two barriers is encoded independently of its context.
    """

    ids: Sequence[int]
    spans: Sequence[tuple[int, int]]
    barriers: Sequence[int]


class Encoder(Protocol):
    # Maximum number of characters affected by a split inside a special token.
    margin: int

    def count(self, text: str) -> int: ...

    def encode(self, text: str) -> Encoding: ...


class PretokenizingEncoder:
    """Wraps a ``tokenizers`` model. Each pre-token is encoded separately, so starts at a barrier.

    If the tokenizer splits on spaces and discards them, a word's tokens do not depend on context.
    In that case, per-word token counts are kept in a bounded cache to avoid re-encoding.
    """

    def __init__(self, model_bytes: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encode = partial(self._tokenizer.encode, add_special_tokens=False)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.margin = max(map(len, added_tokens), default=1)
        self._counts_by_word = " " not in "".join(added_tokens) and self._drops_spaces()
        self._word_sizes, self._cached_chars = {}, 0

    def count(self, text: str) -> int:
        if not self._counts_by_word:
            return len(self._encode(text))
        if self._cached_chars > CACHED_CHARS:
            self._word_sizes, self._cached_chars = {}, 0
        words = text.split(" ")
        if uncached := list(set(words).difference(self._word_sizes)):
            token_counts = Counter(
                self._encode(uncached, is_pretokenized=True).word_ids
            )
            self._word_sizes.update(
                (word, token_counts[i]) for i, word in enumerate(uncached)
            )
            self._cached_chars += sum(map(len, uncached))
        return sum(map(self._word_sizes.get, words))

    def encode(self, text: str) -> Encoding:
        encoded = self._encode(text)
        barriers = [
            i for i, (a, b) in enumerate(pairwise(encoded.word_ids), 1) if a != b
        ]
        return Encoding(encoded.ids, encoded.offsets, barriers)

    def _drops_spaces(self) -> bool:
        words = list(chain.from_iterable(product(WORD_KINDS, repeat=2)))
        per_word_ids = [token for word in words for token in self._encode(word).ids]
        return self._encode(" ".join(words)).ids == per_word_ids


class SentencePieceEncoder:
    """Wraps a ``sentencepiece`` model. Characters never adjacent in a piece form a barrier."""

    def __init__(self, model_bytes: bytes):
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_proto=model_bytes)
        self._pieces = [
            self._processor.id_to_piece(n) for n in range(len(self._processor))
        ]
        self._joinable = {pair for piece in self._pieces for pair in pairwise(piece)}
        self.margin = max(map(len, self._pieces))

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def encode(self, text: str) -> Encoding:
        encoded = self._processor.encode(text, out_type="offset_mapping")
        ids, spans = encoded["ids"], encoded["offsets"]
        barriers = [
            i
            for i, (a, b) in enumerate(pairwise(ids), 1)
            if (self._pieces[a][-1], self._pieces[b][0]) not in self._joinable
            and spans[i - 1][0] < spans[i][0]
        ]
        return Encoding(ids, spans, barriers)


ENCODERS = {".json": PretokenizingEncoder, ".model": SentencePieceEncoder}
