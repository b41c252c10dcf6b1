"""Byte-level BPE tokenization and fast, exact token counting with a published vocabulary."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from dockpulse.llm.arrays import segment_sums
from dockpulse.llm.texts import Texts

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that the published byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_REMEMBERED_WORDS, _REMEMBERED_BYTES = 300_000, 64


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer. Its ranks are serialized with the job, so executors need no rank file."""

    ranks: bytes

    @staticmethod
    def load(path: str | None = None) -> Tokenizer:
        """Load a rank file, defaulting to the standard vocabulary in ``TOKENIZER_DIR``."""
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return Tokenizer(rank_file.read_bytes())

    @property
    def end_of_text(self) -> int:
        """The end-of-text token ID, which is the first ID after the vocabulary."""
        return self._encoding.n_vocab

    def encode(self, text: bytes) -> list[int]:
        """Encode UTF-8 text as token IDs, treating special tokens as ordinary text."""
        return self._encoding.encode_ordinary(text.decode(errors="replace"))

    def count(self, column: pa.Array) -> np.ndarray:
        """Count the tokens :meth:`encode` returns per text, encoding each distinct word only once.

        Texts are split where whitespace follows a visible character, since no token crosses that
        boundary. Visible characters are printable ASCII and two-byte characters from U+00C0 up.
        """
        texts = Texts.of(column)
        data = texts.data
        is_visible = (data > 0x20) & (data < 0x7F)
        is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & (
            (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        )
        is_boundary[texts.bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = Texts(data, word_offsets).to_arrow().dictionary_encode()
        cache = self._known_counts
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        counts = [cache.get(word) or self._count_word(word) for word in distinct_words]
        tokens_per_word = np.array(counts, np.int64)[words.indices.to_numpy()]
        return segment_sums(
            tokens_per_word, np.searchsorted(word_offsets, texts.bounds)
        )

    def __reduce__(self) -> tuple:
        """Pickle only the ranks, excluding the cached encoding and token counts."""
        return Tokenizer, (self.ranks,)

    def _count_word(self, word: bytes) -> int:
        count = len(self.encode(word))
        if (
            len(word) <= _REMEMBERED_BYTES
            and len(self._known_counts) < _REMEMBERED_WORDS
        ):
            self._known_counts[word] = count
        return count

    @cached_property
    def _known_counts(self) -> dict[bytes, int]:
        return {}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
