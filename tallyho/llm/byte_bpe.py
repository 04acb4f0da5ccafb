"""Byte-level BPE: encode texts to token ids by a rank file, and decode ids to bytes.

A text is cut into pre-tokens by the vocabulary's split pattern. A minimal perfect hash resolves
pre-tokens that are tokens themselves; any other is merged from its bytes, lowest rank first, with
a heap over a linked list, in O(n log n) for n bytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.batches import Remembered, compute

#: Split pattern published with the rank files. `\s` stands for Unicode white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Entries that a task remembers before it starts its memory anew; no effect on results.
REMEMBERED = 699_000


class PerfectHash:
    """Minimal perfect hash from byte strings to the numbers given with them."""

    def __init__(self, numbers: dict[bytes, int]):
        self.size = len(numbers)
        self.buckets = self.size // 2 + 1
        for self.seed in range(100):
            if self._build(numbers):
                return
        raise ValueError("no perfect hash found")

    def _build(self, numbers: dict[bytes, int]) -> bool:
        groups = defaultdict(list)
        for key in numbers:
            bucket, first, step = self._places(key)
            groups[bucket].append((first, step, key))
        self.shift = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * self.size
        self.values = [0] * self.size
        free = None
        for bucket, group in sorted(groups.items(), key=lambda item: -len(item[1])):
            if len(group) == 1:  # takes any slot that is left; a negative shift names it
                free = iter([i for i, k in enumerate(self.keys) if k is None]) if free is None else free
                shift, slots = -1, [next(free)]
                shift -= slots[0]
            else:
                for shift in range(self.size):
                    slots = [(first + shift * step) % self.size for first, step, _ in group]
                    if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                        break
                else:
                    return False
            self.shift[bucket] = shift
            for slot, (_, _, key) in zip(slots, group):
                self.keys[slot], self.values[slot] = key, numbers[key]
        return True

    def _places(self, key: bytes) -> tuple[int, int, int]:
        h = xxhash.xxh3_64_intdigest(key, self.seed)
        return (h & 0xFFFFFFFF) % self.buckets, h >> 32, 1 + (h >> 17) % self.size

    def get(self, key: bytes) -> int | None:
        """The key's number, or None for any other byte string."""
        h = xxhash.xxh3_64_intdigest(key, self.seed)
        shift = self.shift[(h & 0xFFFFFFFF) % self.buckets]
        slot = -1 - shift if shift < 0 else ((h >> 32) + shift * (1 + (h >> 17) % self.size)) % self.size
        return self.values[slot] if self.keys[slot] == key else None


class Vocabulary:
    """Tokens by rank, with the split pattern that they were made for."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
        self.hash = PerfectHash(ranks)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        self.pattern = pattern

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a file with a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}, pattern)


class Encoder:
    """Encodes texts; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(vocabulary.pattern).findall
        self.pairs = _PairRanks(vocabulary)
        self.pieces = Remembered(self._piece, REMEMBERED // 3)
        self.first = Remembered(self._unit, REMEMBERED)
        self.spaced = Remembered(lambda word: self._unit(" " + word), REMEMBERED)

    def encode(self, text: str) -> bytes:
        if _INNER_SPACE(text):  # a run of white space must stay together
            return b"".join(map(self.first.__getitem__, self.split(text)))
        head, *words = text.split(" ")  # no pre-token reaches across a single space
        return self.first[head] + b"".join(map(self.spaced.__getitem__, words))

    def _unit(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def _piece(self, text: str) -> bytes:
        data = text.encode()
        known = self.vocabulary.hash.get(data)
        ids = self._merge(data) if known is None else (known,)
        return pack("<%dI" % len(ids), *ids)

    def _merge(self, data: bytes) -> list[int]:
        """Merge bytes by rank. The heap holds rank and position; an entry whose pair has changed is passed over."""
        ids, end, pairs = list(map(self.vocabulary.bytes.__getitem__, data)), len(data), self.pairs
        after, before = list(range(1, end + 1)), list(range(-1, end))
        heap = [rank << 32 | i for i in range(end - 1) if (rank := pairs[ids[i] << 32 | ids[i + 1]]) >= 0]
        heapify(heap)
        while heap:
            rank = heappop(heap)
            at = rank & 0xFFFFFFFF
            rank >>= 32
            gone = after[at]
            if gone == end or (own := ids[at]) < 0 or pairs[own << 32 | ids[gone]] != rank:
                continue
            ids[at], ids[gone] = rank, -1
            after[at] = right = after[gone]
            before[right] = at
            if right < end and (found := pairs[rank << 32 | ids[right]]) >= 0:
                heappush(heap, found << 32 | at)
            left = before[at]
            if left >= 0 and (found := pairs[ids[left] << 32 | rank]) >= 0:
                heappush(heap, found << 32 | left)
        return [i for i in ids if i >= 0]


class _PairRanks(dict):
    """Rank of two neighbouring tokens' joined bytes, -1 if they are no token; keyed by left << 32 | right."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, pair: int) -> int:
        tokens = self.vocabulary.tokens
        rank = self.vocabulary.hash.get(tokens[pair >> 32] + tokens[pair & 0xFFFFFFFF])
        if len(self) >= REMEMBERED:
            self.clear()
        self[pair] = -1 if rank is None else rank
        return self[pair]


_INNER_SPACE = re.compile(r"\s ").search


def encode(df: DataFrame, text: str, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Replace column `text` by binary column `ids`: the whole text's token ids, 4 bytes each.

    A null text counts as empty. Special-token strings are ordinary text. Repeated rows stay.
    """
    def start():
        encode_text = Encoder(vocabulary).encode
        return lambda texts: ((encode_text(t or ""),) for t in texts)

    return compute(df, [text], f"`{ids}` binary", start)


def decode(df: DataFrame, ids: str, vocabulary: Vocabulary, decoded: str = "decoded") -> DataFrame:
    """Add binary column `decoded`: the bytes that the tokens in `ids` stand for. Null ids: empty."""
    def start():
        token = vocabulary.tokens.__getitem__
        return lambda values: ((b"".join(map(token, np.frombuffer(v or b"", "<u4").tolist())),) for v in values)

    return compute(df, [ids], f"`{decoded}` binary", start, keep=df.columns)


def byte_bpe_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of ids and decoded bytes.

    `rank_file` defaults to `byte_bpe_multi_50k.tiktoken` in the folder TOKENIZER_DIR.
    """
    vocabulary = Vocabulary.read(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, "text", vocabulary), "ids", vocabulary)
    return coded.select("doc_id", F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
