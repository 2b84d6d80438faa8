"""Exact byte-pair encoding of texts by dynamic programming over prefixes.

Byte-pair encodings are prefix-stable: for every prefix of a word there is one
token that its encoding ends with, and the tokens before it encode the rest.
An automaton of all vocabulary strings reports each token that ends at a
position; the right one is the token that may follow the last token of the
prefix before it. Following these stored tokens backwards gives the ids that
repeated merging would give, without searching for merges in the word.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import normalize

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = 0x400
BATCH_CHARS = 1_000_000
#: Different words and pairs of tokens that a process remembers at most; beyond that it starts anew.
MEMORY_WORDS = 160_000
MEMORY_PAIRS = 200_000
#: The pre-tokeniser's split pattern: contractions, letters, single digits, other signs.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
_INFORMATION_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
_CHUNKS = regex.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {b: chr(b) for b in plain}
    rest = (b for b in range(256) if b not in shown)
    return [c for _, c in sorted((shown | {b: chr(256 + n) for n, b in enumerate(rest)}).items())]


class PairTable:
    """Vocabulary strings, merge ranks, and which token may follow which.

    Inside, a word's last character is moved up by ``WORD_END``, so that a
    token at the end of a word differs from the same letters within it.
    """

    def __init__(self, definition: str) -> None:
        loaded = json.loads(definition)
        model = loaded["model"]
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.names = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.letters = {i: self._inner(t) for t, i in model["vocab"].items() if t not in self.special}
        self.rules = [tuple(map(self._inner, pair)) for pair in model["merges"]]
        self.ranks = {pair: n for n, pair in enumerate(self.rules)}
        self.built_by = {left + right: n for n, (left, right) in enumerate(self.rules)}
        self._alone: dict[int, bool] = {}
        self.known_pairs: dict[int, bool] = {}

    def _inner(self, token: str) -> str:
        if token.endswith(self.end):
            token = token.removesuffix(self.end)
            return token[:-1] + chr(ord(token[-1]) + WORD_END)
        return token

    def merged(self, letters: str) -> list[str]:
        """Apply merges to a short string, always the earliest rule first."""
        parts = list(letters)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 30), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stands_alone(self, token: int) -> bool:
        """Whether merging a token's letters gives that token."""
        known = self._alone.get(token)
        if known is None:
            known = self._alone[token] = self.merged(self.letters[token]) == [self.letters[token]]
        return known

    def follows(self, before: int, token: int) -> bool:
        """Whether both tokens stay apart when their letters are merged; -1 stands for a word's start.

        The merges that built both tokens are undone, the latest first. Each
        step shows two parts that once met at the border; the tokens stay
        apart if no rule joined such parts before they grew on.
        """
        if before < 0 or not self.stands_alone(token):
            return self.stands_alone(token)
        left, right, limit = self.letters[before], self.letters[token], len(self.rules)
        while self.ranks.get((left, right), limit) >= limit:
            left_rank, right_rank = self.built_by.get(left, -1), self.built_by.get(right, -1)
            if left_rank == right_rank == -1:
                return True
            if left_rank > right_rank:
                left, limit = self.rules[left_rank][1], left_rank
            else:  # of equal rules the one further left comes first, so the border's own rank counts too
                right, limit = self.rules[right_rank][0], right_rank + 1
        return False


class SubwordEncoder:
    """Encodes and decodes texts with a lower-casing byte-level vocabulary with word ends."""

    def __init__(self, definition: str) -> None:
        self.table = PairTable(definition)
        self._bytes = byte_letters()
        self._matches = ahocorasick.Automaton()
        for token, letters in self.table.letters.items():
            self._matches.add_word(letters, (token, len(letters)))
        self._matches.make_automaton()
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.table.special)) + ")")
        self._words: dict[str, tuple[int, ...]] = {}

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        if piece.isascii() and piece.isprintable():
            letters = piece  # such bytes stand for themselves
        else:
            letters = "".join([self._bytes[b] for b in piece.encode("utf-8", "replace")])
        letters = letters[:-1] + chr(ord(letters[-1]) + WORD_END)
        # The token that ends each prefix; the entry behind them, also reached as -1, is the word's start.
        last = [None] * len(letters) + [-1]
        pairs = self.table.known_pairs
        for at, (token, size) in self._matches.iter(letters):
            if last[at] is None:
                before = last[at - size]
                pair = before << 32 | token
                try:
                    fits = pairs[pair]
                except KeyError:
                    fits = pairs[pair] = self.table.follows(before, token)
                if fits:
                    last[at] = token
        ids, at = [], len(letters) - 1
        while at >= 0:
            token = last[at]
            ids.append(token)
            at -= len(self.table.letters[token])
        ids.reverse()
        return tuple(ids)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        pieces = PIECES.findall(word)
        if len(pieces) == 1:
            return self._encode_piece(word)
        ids: list[int] = []
        for piece in pieces:
            known = self._words.get(piece)
            if known is None:
                known = self._words[piece] = self._encode_piece(piece)
            ids.extend(known)
        return tuple(ids)

    def _encode_plain(self, text: str) -> list[int]:
        text = normalize("NFC", text).replace("Σ", "σ").lower()
        found = _CHUNKS.findall(text) if _INFORMATION_SEPARATORS.search(text) else text.split()
        words = self._words
        for word in set(found):
            if word not in words:
                words[word] = self._encode_word(word)
        return list(chain.from_iterable(map(words.__getitem__, found)))

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; strings of special tokens give their ids."""
        special = self.table.special
        if any(token in text for token in special):
            ids: list[int] = []
            for part in self._special.split(text):
                ids.extend([special[part]] if part in special else self._encode_plain(part))
        else:
            ids = self._encode_plain(text)
        if len(self._words) > MEMORY_WORDS:
            self._words.clear()
        if len(self.table.known_pairs) > MEMORY_PAIRS:
            self.table.known_pairs.clear()
        return ids

    def forget(self) -> None:
        """Release what was learned of words; the vocabulary stays."""
        self._words.clear()
        self.table.known_pairs.clear()

    def decode(self, ids: list[int]) -> str:
        """The tokens' strings joined by spaces, as a vocabulary without a decoder states them."""
        return " ".join(map(self.table.names.__getitem__, ids))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> SubwordEncoder:
    """The process's encoder, so that tasks share one vocabulary."""
    return SubwordEncoder(definition)


def encode_texts(texts: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``token_ids`` array<int> and ``decoded`` of each whole text.

    ``vocabulary`` is a tokenizer's JSON definition; it is read where the job
    starts and sent to the tasks, so executors need no copy of the file. Null
    and empty texts have no ids and decode to an empty string. Repeated rows
    stay. Only ``doc_id`` and ``text`` are read.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = texts.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)

        def packed(ids: list, tokens: list[list[int]]) -> pa.RecordBatch:
            decoded = [encoder.decode(t) for t in tokens]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(tokens, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                ["doc_id", "token_ids", "decoded"],
            )

        for batch in batches:
            ids, tokens, chars = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                text = text.as_py() or ""
                ids.append(doc_id)
                tokens.append(encoder.encode(text))
                chars += len(text)
                if chars > BATCH_CHARS:
                    yield packed(ids, tokens)
                    ids, tokens, chars = [], [], 0
            if ids:
                yield packed(ids, tokens)
        encoder.forget()
        pa.default_memory_pool().release_unused()

    columns = texts.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(encode, "doc_id bigint, token_ids array<int>, decoded string")


def token_digests(encoded: DataFrame) -> DataFrame:
    """``n_tokens`` and SHA-256 digests of ids and decoded text, to compare encodings of a corpus."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
