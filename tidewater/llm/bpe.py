"""BPE encoding and decoding by a depth-first walk over the trie of distinct words.

The BPE encoding of a prefix is settled by its last token: the one token that ends the
prefix and may stand after the last token of what precedes it. Sorted distinct words
visit their trie depth first, so the last tokens of a shared prefix are found once and
serve every word below it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import added, corpus_table, with_columns
from tidewater.llm.text_ids import LETTER, SIGNS, joined_values, text_slices

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words, and chunks of text, whose encodings a Python worker keeps before it starts afresh.
CACHED_WORDS = 500_000
#: Bytes of text encoded at a time (one longer text is taken alone).
BATCH_BYTES = 4 << 20
#: Chunks cut into words in one call, parted by spaces.
CALL_CHUNKS = 1000
#: How many last characters tell how long a token can be.
ENDING = 3
NEVER = float("inf")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition; by default from the folder named by TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as source:
        return source.read()


class WordTrieEncoder:
    """Token ids of words given in the tokenizer's byte alphabet."""

    def __init__(self, model: dict):
        self.ids = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.made_from: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = (self.ids[left], self.ids[right])
            self.merge_rank[pair] = rank
            self.made_from.setdefault(self.ids[left + right], (rank, *pair))
        self.known_pairs: dict[tuple[int, int], bool] = {}
        # A token counts only if merging its own characters produces it.
        reachable = set()
        for token, (rank, left, right) in self.made_from.items():
            parts = all(part not in self.made_from or part in reachable for part in (left, right))
            if parts and self._stay_apart(left, right, rank):
                reachable.add(token)
        self.tokens = {
            text: token for text, token in self.ids.items()
            if token in reachable or token not in self.made_from and len(text.removesuffix(self.word_end)) == 1
        }
        # The longest token with given last characters; those of one or two characters are not listed.
        self.longest: dict[str, int] = {}
        for text in self.tokens:
            stem = text.removesuffix(self.word_end)
            if len(stem) >= ENDING:
                ending = text[len(stem) - ENDING :]
                self.longest[ending] = max(len(stem), self.longest.get(ending, 0))

    def _stay_apart(self, left: int, right: int, until: float = NEVER) -> bool:
        """Whether no merge crosses the border between two tokens before merge ``until``.

        Walks back through the merges that built both tokens, latest first. At each
        moment the pieces that touch the border would merge if their merge came before
        the merges that took them up; among equal merges the leftmost goes first.
        """
        left_taken = right_taken = until
        while True:
            crossing = self.merge_rank.get((left, right))
            if crossing is not None and crossing < left_taken and crossing <= right_taken:
                if crossing != until:
                    return False
            left_made = self.made_from.get(left, (-1,))
            right_made = self.made_from.get(right, (-1,))
            if left_made[0] < 0 and right_made[0] < 0:
                return True
            if left_made[0] > right_made[0]:
                left_taken, left = left_made[0], left_made[2]
            else:
                right_taken, right = right_made[0], right_made[1]

    def _may_follow(self, left: int, right: int) -> bool:
        pair = (left, right)
        known = self.known_pairs.get(pair)
        if known is None:
            if len(self.known_pairs) > 1_000_000:
                self.known_pairs.clear()
            known = self.known_pairs[pair] = self._stay_apart(left, right)
        return known

    def _last_token(self, text: str, end: int, states: list[tuple[int, int]], suffix: str = "") -> tuple[int, int]:
        """The last token of ``text[:end]`` and where it starts."""
        longest = self.longest.get(text[max(0, end - ENDING) : end] + suffix, ENDING - 1)
        for start in range(max(0, end - longest), end):
            token = self.tokens.get(text[start:end] + suffix)
            if token is not None and (start == 0 or self._may_follow(states[start - 1][0], token)):
                return token, start
        raise ValueError(f"no token ends {text[:end]!r}")

    def encode(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """The ids of each distinct word."""
        found: dict[str, tuple[int, ...]] = {}
        path, states = "", []
        for word in sorted(set(words)):
            stem = word[:-1]
            shared = 0
            for a, b in zip(path, stem):
                if a != b:
                    break
                shared += 1
            del states[shared:]
            for end in range(shared + 1, len(stem) + 1):
                states.append(self._last_token(stem, end, states))
            path = stem
            token, start = self._last_token(word, len(word), states, self.word_end)
            ids = [token]
            while start:
                token, start = states[start - 1]
                ids.append(token)
            found[word] = tuple(ids[::-1])
        return found


class TextCodec:
    """Ids and decoded text of whole texts, put together from chunks between spaces.

    Spaces and line ends always part tokens, so a chunk has the same ids wherever it
    stands and is encoded once per worker.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        parsed = json.loads(definition)
        if parsed.get("decoder") or parsed["model"].get("continuing_subword_prefix"):
            raise ValueError("only tokenizers that decode to tokens parted by spaces are supported")
        library = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.added = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        self.text_of = {token: text for text, token in (parsed["model"]["vocab"] | self.added).items()}
        self.trie = WordTrieEncoder(parsed["model"])
        self.words: dict[str, tuple[bytes, str]] = {}
        self.chunks: dict[str, tuple[bytes, str]] = {}

    def _pieces(self, chunk: str) -> list[str | int]:
        """A chunk's words in the byte alphabet, and the ids of added tokens in it."""
        pieces: list[str | int] = []
        for part in self.added_pattern.split(chunk) if "<" in chunk else (chunk,):
            if part in self.added:
                pieces.append(self.added[part])
            elif part:
                pieces += [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part))]
        return pieces

    def _all_pieces(self, chunks: Iterable[str]) -> dict[str, list[str | int]]:
        """The pieces of every chunk; those without added tokens and white space are cut together."""
        pieces: dict[str, list[str | int]] = {}
        plain = []
        for chunk in chunks:
            if "<" not in chunk and chunk.split() == [chunk]:
                plain.append(chunk)
            else:
                pieces[chunk] = self._pieces(chunk)
        for first in range(0, len(plain), CALL_CHUNKS):
            own = plain[first : first + CALL_CHUNKS]
            text = self.normalizer.normalize_str(" ".join(own))
            words = self.splitter.pre_tokenize_str(text)
            end = at = 0
            for chunk, part in zip(own, text.split(" "), strict=True):
                end += len(part) + 1
                start = at
                while at < len(words) and words[at][1][0] < end:
                    at += 1
                pieces[chunk] = [word for word, _ in words[start:at]]
        return pieces

    def learn(self, chunks: set[str]) -> None:
        """Encodes the chunks that are not known yet."""
        if len(self.chunks) > CACHED_WORDS:
            self.chunks.clear()
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        missing = self._all_pieces(chunk for chunk in chunks if chunk not in self.chunks)
        words = {piece for pieces in missing.values() for piece in pieces if isinstance(piece, str)}
        for word, ids in self.trie.encode(word for word in words if word not in self.words).items():
            self.words[word] = self._result(ids)
        for chunk, pieces in missing.items():
            known = [self.words[piece] if isinstance(piece, str) else self._result((piece,)) for piece in pieces]
            self.chunks[chunk] = known[0] if len(known) == 1 else (b"".join([ids for ids, _ in known]), "".join([text for _, text in known]))

    def _result(self, ids: tuple[int, ...]) -> tuple[bytes, str]:
        """The ids as bytes, and the tokens' texts, each after a space."""
        return pack(f"<{len(ids)}I", *ids), " " + " ".join([self.text_of[i] for i in ids])

    def encode_decode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Little-endian 32-bit ids of each text and the text they decode to.

        Only distinct chunks are looked up; every text's results are then gathered from theirs.
        """
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        # Signs after a word are a chunk of their own, so that the word is the same with and without them.
        texts = pc.replace_substring_regex(texts, f"({LETTER})({SIGNS})([ \n]|$)", r"\1 \2\3")
        cut = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        distinct, ends = cut.values.dictionary_encode(), cut.offsets.to_numpy()[1:]
        chunks = distinct.dictionary.to_pylist()
        self.learn(set(chunks))
        known = [self.chunks[chunk] for chunk in chunks]
        ids = pa.array([ids for ids, _ in known], pa.large_binary()).take(distinct.indices)
        decoded = pa.array([decoded for _, decoded in known], pa.large_string()).take(distinct.indices)
        return joined_values(ids, ends), pc.utf8_slice_codeunits(joined_values(decoded, ends), 1)


@lru_cache(maxsize=1)
def _codec(definition: str) -> TextCodec:
    return TextCodec(definition)


def encode_decode(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Adds ``token_ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` to every row.

    A null text counts as empty: no ids and an empty decoded text. Special tokens'
    strings in a text become their ids, as in the tokenizers library. Other columns
    stay, except former ones with the two new names.
    """
    docs = docs.drop("token_ids", "decoded")
    schema = added(docs.schema, "token_ids binary, decoded string")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        for batch in text_slices(batches, text, BATCH_BYTES):
            ids, decoded = codec.encode_decode(batch[text])
            yield with_columns(batch, {"token_ids": ids.cast(pa.binary()), "decoded": decoded.cast(pa.string())})

    return docs.mapInArrow(encode, schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents with digests of their ids and of the decoded texts."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_decode(docs, tokenizer_json(tokenizer)).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
