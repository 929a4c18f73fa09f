"""Token ids of whole texts by the tokenizers library, each distinct word encoded once per batch.

Works for tokenizers whose tokens never cross white space. Texts are cut at spaces and
line ends, the distinct words are encoded, and every text's ids are then gathered from
them, all on Arrow and NumPy arrays.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose ids are worked out at a time (one longer text is taken alone).
BATCH_BYTES = 12 << 20
#: Plain words encoded in one call, parted by spaces.
CALL_WORDS = 256
# Letters that are one code point in any normal form and stay one letter in lower case.
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
# Signs that make one token run after a letter; apostrophes and angle brackets do not.
SIGNS = "[.,;:!?()#*$%&|-]+"


def text_slices(batches: Iterable[pa.RecordBatch], column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or of one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def joined_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def joined_values(values: pa.Array, ends: np.ndarray) -> pa.Array:
    """Large texts or binaries put together up to each end: the same bytes, cut at fewer places."""
    _, offsets, content = values.buffers()
    cuts = np.frombuffer(offsets, np.int64)[np.concatenate([[0], ends])]
    return pa.Array.from_buffers(values.type, len(ends), [None, pa.py_buffer(cuts), content])


class TextIds:
    """Ids of texts for one tokenizer definition."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        parsed = json.loads(definition)
        suffix = parsed["model"]["end_of_word_suffix"]
        if not suffix:
            raise ValueError("only tokenizers that mark the ends of words are supported")
        self.tokenizer = Tokenizer.from_str(definition)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in parsed["model"]["vocab"].items() if token.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each word has.

        Letters alone and signs alone end with the only token that ends a word, so many such
        words are encoded in one call and told apart afterwards.
        """
        plain = pc.match_substring_regex(words, f"^({LETTER}+|{SIGNS})$").to_numpy(zero_copy_only=False)
        simple, other = (words.filter(pa.array(mask)).to_pylist() for mask in (plain, ~plain))
        calls = [" ".join(simple[n : n + CALL_WORDS]) for n in range(0, len(simple), CALL_WORDS)]
        together = np.fromiter(chain.from_iterable(self._encode(calls)), np.uint32)
        apart = self._encode(other)
        counts = np.zeros(len(words), np.int64)
        counts[plain] = np.diff(np.flatnonzero(self.ends_word[together]), prepend=-1)
        counts[~plain] = [len(ids) for ids in apart]
        starts = np.zeros(len(words), np.int64)
        starts[plain] = np.cumsum(counts[plain]) - counts[plain]
        starts[~plain] = len(together) + np.cumsum(counts[~plain]) - counts[~plain]
        found = np.concatenate([together, np.fromiter(chain.from_iterable(apart), np.uint32)])
        return found[joined_ranges(starts, counts)], counts

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (null: none) in one array, and where each text's ids end."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        # Signs after a letter and before a space are a word of their own.
        texts = pc.replace_substring_regex(texts, f"({LETTER})({SIGNS})([ \n]|$)", r"\1 \2\3")
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        distinct = words.values.dictionary_encode()
        found, counts = self._word_ids(distinct.dictionary)
        place = distinct.indices.to_numpy()
        lengths = counts[place]
        ids = found[joined_ranges((np.cumsum(counts) - counts)[place], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[words.offsets.to_numpy()[1:]]
        return ids, ends


@lru_cache(maxsize=1)
def text_ids(definition: str) -> TextIds:
    """The encoder of a definition, kept for the next task of the same Python worker."""
    return TextIds(definition)
