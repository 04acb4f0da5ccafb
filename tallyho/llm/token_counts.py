"""Token counts by a compiled finite-state tokenizer, without making the tokens.

BPE with word ends is compiled into a deterministic transducer: a transition reads one symbol of a
word and emits by how much the token count changes. A state holds, for every position at which a
token that is still growing may have begun, the vocabulary prefix read since, the last token before
it and the count there. States are made when first reached.

Texts are cut into chunks. A chunk's state map is a constant with an open end on either side: the
tokens between its first and last break, and the unfinished runs before and after them. Maps compose
associatively: folded by halves they yield a text's count, and a prefix scan by halves yields the
count up to every chunk's end.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, reduce
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyho.llm.batches import compute

TOKENIZER_FILE = "word_bpe_49k.json"
LIMIT = 2048
CHUNK = 1 << 16
#: States, and counts of runs, that a task holds before it starts anew; no effect on results.
REMEMBERED = 200_000
#: Words that are too long, or too few, to be read side by side; no effect on results.
LONG, FEW = 256, 16
NEVER = float("inf")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Transducer:
    """Deterministic transducer of a BPE vocabulary whose words end in a special suffix."""

    def __init__(self, merges: list[tuple[str, str]], symbols: list[str], end: str):
        self.end = end
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {left + right: (left, right) for left, right in merges}
        #: trie over the tokens' symbols: (node, symbol) leads to a node; some nodes are tokens
        self.grow: dict[tuple[int, str], int] = {}
        self.token: dict[int, str] = {}
        for token in (*symbols, *(s + end for s in symbols), *self.parts):
            node = 0
            for symbol in self.symbols(token):
                node = self.grow.setdefault((node, symbol), len(self.grow) + 1)
            self.token[node] = token
        self.inner = {node for node, _ in self.grow}
        self.letters = symbols
        self.spines: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.reset()

    def symbols(self, token: str) -> list[str]:
        """A token's symbols; the word end belongs to the last one."""
        if len(token) > len(self.end) and token.endswith(self.end):
            letters = list(token[:-len(self.end)])
            return [*letters[:-1], letters[-1] + self.end]
        return list(token)

    def reset(self) -> None:
        #: state: (trie node read since a start, last token before the start, count there minus count here)
        self.states: list[tuple[tuple[int, str, int], ...]] = [((0, "", 0),)]
        self.numbers = {self.states[0]: 0}
        self.fits: dict[tuple[str, str], bool] = {}
        #: steps[state, column]: next state * 256 + 128 + emitted tokens, or -1 before it is made
        self.steps = np.full((1024, 64), -1, np.int32)
        self.columns = np.full(512, -1)  # by byte, plus 256 for a word's last one

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of every word; all words of common length read their next symbol together."""
        if len(self.states) > REMEMBERED:
            self.reset()
        if len(words) < FEW or max(map(len, words)) > LONG:
            short = [w for w in words if len(w) <= LONG] if len(words) >= FEW else []
            counts = dict(zip(short, self.count(short).tolist())) if len(short) >= FEW else {}
            return np.array([counts[w] if w in counts else self._count_one(w) for w in words], np.int64)
        length = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-length, kind="stable")
        at, length = (np.cumsum(length) - length)[order], length[order]
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        data[at + length - 1] += 256
        state, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for k in range(length.max(initial=0)):
            n = np.searchsorted(-length, -k)  # words longer than k
            symbol = data[at[:n] + k]
            step = self._step(state[:n], symbol)
            if (new := np.flatnonzero(step < 0)).size:
                for pair in np.unique(state[new] << 9 | symbol[new]).tolist():
                    self._compile(pair >> 9, pair & 511)
                step = self._step(state[:n], symbol)
            total[:n] += (step & 255) - 128
            state[:n] = step >> 8
        out = np.empty_like(total)
        out[order] = total
        return out

    def _count_one(self, word: bytes) -> int:
        state = total = 0
        for symbol in (*word[:-1], word[-1] + 256):
            column = self.columns.item(symbol)
            step = self.steps.item(state, column) if column >= 0 else -1
            if step < 0:
                self._compile(state, symbol)
                step = self.steps.item(state, self.columns.item(symbol))
            total += (step & 255) - 128
            state = step >> 8
        return total

    def _step(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        column = self.columns[symbol]
        return np.where(column < 0, -1, self.steps[state, column])

    def _compile(self, state: int, symbol: int) -> None:
        """Make the transition: exactly one token that ends here continues a valid tokenization."""
        last_one = symbol > 255
        letter = self.letters[symbol & 255] + self.end * last_one
        grown = [(node, last, count) for read, last, count in self.states[state]
                 if (node := self.grow.get((read, letter)))]
        token, emitted = next((self.token[node], count + 1) for node, last, count in grown
                              if node in self.token and self._fit(last, self.token[node]))
        # After a word's last symbol nothing follows, so the state needs no memory.
        after = self.states[0] if last_one else (
            *((node, last, count - emitted) for node, last, count in grown if node in self.inner), (0, token, 0))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
            if len(self.states) > len(self.steps):
                self.steps = np.vstack([self.steps, np.full_like(self.steps, -1)])
        if self.columns[symbol] < 0:
            self.columns[symbol] = self.columns.max() + 1
            if self.columns[symbol] == self.steps.shape[1]:
                self.steps = np.hstack([self.steps, np.full((len(self.steps), 32), -1, np.int32)])
        self.steps[state, self.columns[symbol]] = self.numbers[after] << 8 | emitted + 128

    def _fit(self, left: str, right: str) -> bool:
        """Whether BPE leaves the two tokens side by side when it meets their joined text.

        Merges happen by rank, leftmost first. So the two stay apart unless, while both grow, the
        parts that touch can merge before either is merged into its own token.
        """
        if not left:
            return True
        known = self.fits.get((left, right))
        if known is None:
            known, before, after = True, self._spine(left, 1), self._spine(right, 0)
            i = j = 0
            while True:
                (a, a_taken), (b, b_taken) = before[i], after[j]
                rank = self.ranks.get((a, b), NEVER)
                if rank < a_taken and rank <= b_taken and rank < NEVER:
                    known = False
                    break
                if a_taken == b_taken == NEVER:
                    break
                if a_taken <= b_taken:
                    i += 1
                else:
                    j += 1
            self.fits[left, right] = known
        return known

    def _spine(self, token: str, side: int) -> list[tuple[str, float]]:
        """The parts that lie at one side of a token as it is merged, each with the rank that ends it."""
        if (token, side) not in self.spines:
            parts = self.parts.get(token)
            inner = self._spine(parts[side], side) if parts else []
            closed = [*inner[:-1], (parts[side], self.ranks[parts])] if parts else []
            self.spines[token, side] = [*closed, (token, NEVER)]
        return self.spines[token, side]


@dataclass(frozen=True)
class Chunk:
    """State map of a stretch of text: an open run, the tokens after it, and another open run.

    Without a break the whole stretch is in `head`, and `tail` is None.
    """

    head: str
    tokens: int = 0
    tail: str | None = None


class Counter:
    """Counts the tokens of texts as the tokenizer file defines them."""

    def __init__(self, definition: str):
        self.definition = definition
        spec = json.loads(definition)
        model, splits = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or model["continuing_subword_prefix"] or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("only byte-level BPE with word ends and lower case is supported")
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.split = regex.compile(splits[0]["pattern"]["Regex"]).findall
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.transducer = Transducer(merges, byte_symbols(), model["end_of_word_suffix"])
        self.runs: dict[str, int] = {"": 0}
        self.counts: dict[bytes, int] = {}  # by word

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of every text. Only whole texts are counted, so the open ends of chunks are read once."""
        return [self._tokens(self.fold(maps)) for maps in self._maps(texts, CHUNK)]

    def offsets(self, texts: list[str], size: int = CHUNK) -> list[list[int]]:
        """For every text, the tokens up to the end of each of its chunks of `size` characters."""
        return [list(map(self._tokens, self.scan(maps))) for maps in self._maps(texts, size)]

    def _maps(self, texts: list[str], size: int) -> list[list[Chunk]]:
        # Only a space or a line feed is a break: no token reaches across one.
        cut = [[text[i:i + size].replace("\n", " ").split(" ") for i in range(0, len(text), size)] or [[""]] for text in texts]
        self.learn({run for chunks in cut for runs in chunks for run in (runs if len(chunks) == 1 else runs[1:-1])})
        return [[Chunk(runs[0]) if len(runs) == 1 else Chunk(runs[0], sum(map(self.runs.__getitem__, runs[1:-1])), runs[-1])
                 for runs in chunks] for chunks in cut]

    def _tokens(self, whole: Chunk) -> int:
        """Tokens of a text from its start to the end of its last chunk."""
        return self.run(whole.head) + whole.tokens + self.run(whole.tail or "")

    def fold(self, maps: list[Chunk]) -> Chunk:
        """The state map of all chunks together, joined by halves."""
        while len(maps) > 1:
            maps = [reduce(self.join, maps[i:i + 2]) for i in range(0, len(maps), 2)]
        return maps[0]

    def join(self, left: Chunk, right: Chunk) -> Chunk:
        """Compose two neighbouring state maps; associative."""
        if left.tail is None:
            return Chunk(left.head + right.head, right.tokens, right.tail)
        if right.tail is None:
            return Chunk(left.head, left.tokens, left.tail + right.head)
        return Chunk(left.head, left.tokens + self.run(left.tail + right.head) + right.tokens, right.tail)

    def scan(self, maps: list[Chunk]) -> list[Chunk]:
        """Prefix scan: scan the joined pairs, then fill in every other position."""
        if len(maps) == 1:
            return maps
        pairs = self.scan([reduce(self.join, maps[i:i + 2]) for i in range(0, len(maps), 2)])
        return [pairs[i // 2] if i % 2 or i == len(maps) - 1 else self.join(pairs[i // 2 - 1], m) if i else m
                for i, m in enumerate(maps)]

    def run(self, text: str) -> int:
        """Tokens of one run between breaks."""
        if text not in self.runs:
            self.learn({text}, forget=False)
        return self.runs[text]

    def learn(self, runs: set[str], forget: bool = True) -> None:
        """Count the tokens of all runs that are not known yet."""
        if forget and len(self.runs) > 4 * REMEMBERED:
            self.runs, self.counts = {"": 0}, {}
        new = [run for run in runs if run not in self.runs]  # a set difference would go through all known runs
        parts = list(map(self.words, new))
        words = [word for word in set(chain.from_iterable(parts)) if word not in self.counts]
        self.counts.update(zip(words, self.transducer.count(words).tolist()))
        for run, part in zip(new, parts):
            self.runs[run] = sum(map(self.counts.__getitem__, part))
        for run in new:
            if not run.isascii() and self._too_new(run):
                self.runs[run] = len(self.library.encode(run, add_special_tokens=False))
            elif self.special.search(run):
                self.runs[run] += len(self.special.findall(run))

    def words(self, run: str) -> list[bytes]:
        """Normalised words of a run. Special tokens are found in the raw text and left out."""
        out = []
        for part in self.special.split(run):
            lower = part.lower() if part.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            out += map(str.encode, self.split(lower))
        return out

    @staticmethod
    def _too_new(run: str) -> bool:
        """Whether a character is newer than Python's tables; the tokenizer's library may know its class."""
        return any(unicodedata.category(c) == "Cn" for c in run)

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)


#: Characters of text that are cut and counted at once.
GROUP = 1 << 22


def groups(texts: list[str | None], size: int = GROUP) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists that end once they hold `size` characters."""
    held, length = [], 0
    for text in texts:
        held.append(text or "")
        length += len(held[-1])
        if length >= size:
            yield held
            held, length = [], 0
    if held:
        yield held


@lru_cache(maxsize=1)
def counter(definition: str) -> Counter:
    """The worker's counter, kept from task to task for the states that it has compiled."""
    return Counter(definition)


def count_tokens(df: DataFrame, text: str, definition: str) -> DataFrame:
    """Replace column `text` by `n_tokens`; `definition` is the tokenizer file's content. Null: no tokens."""
    def start():
        count = counter(definition).count
        return lambda texts: ((n,) for group in groups(texts) for n in count(group))

    return compute(df, [text], "n_tokens long", start)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether the tokens exceed a context of 2048.

    `tokenizer_file` defaults to `word_bpe_49k.json` in the folder TOKENIZER_DIR.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(documents, "text", definition).withColumn("over_limit", F.col("n_tokens") > LIMIT)
