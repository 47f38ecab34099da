"""Token counts of a byte-level BPE vocabulary by rank-synchronous merging.

The distinct pre-tokens of many texts are laid out as one ragged numpy array.
Each pass applies, in every pre-token at once, its lowest-ranked pair; the
symbols that are left when no pair has a rank are the tokens. Counting needs no
shuffle: it is one pass over the texts.
"""

from __future__ import annotations

import json
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE vocabularies of this family cut text before merging.
PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

_NO_RANK = np.iinfo(np.int64).max
_CACHED_PRE_TOKENS = 300_000
_PIECES_AT_ONCE = 200_000


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class RankMerger:
    """Merge ranks of a vocabulary, and the merging of many pre-tokens at once."""

    def __init__(self, definition: dict):
        vocabulary, merges = definition["model"]["vocab"], definition["model"]["merges"]
        symbols = _byte_symbols()
        self.byte_ids = np.array([vocabulary[symbols[b]] for b in range(256)], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.special = [t["content"] for t in definition.get("added_tokens", []) if t["content"]]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], _NO_RANK)

    def token_counts(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Tokens that each pre-token ends up as; pre-tokens are not empty."""
        lengths = np.array([len(p) for p in pre_tokens], np.int64)
        counts = np.zeros(len(pre_tokens), np.int64)
        owner = np.repeat(np.arange(len(pre_tokens)), lengths)
        symbols = self.byte_ids[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        while len(symbols):
            rank = np.full(len(symbols), _NO_RANK)
            inside = np.flatnonzero(owner[1:] == owner[:-1])
            rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            left = np.diff(first, append=len(symbols))
            lowest = np.minimum.reduceat(rank, first)
            done = lowest == _NO_RANK
            counts[owner[first[done]]] = left[done]
            lowest = np.repeat(lowest, left)
            keep = lowest != _NO_RANK
            hits = np.flatnonzero(keep & (rank == lowest))
            # In a run such as "aaaa" neighbouring pairs overlap: every other one merges.
            position = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, position, 0))
            hits = hits[(position - run) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            keep[hits + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts


class TokenCounter:
    """Counts tokens of texts; pre-tokens seen before are looked up, up to a fixed number."""

    def __init__(self, merger: RankMerger):
        self.merger = merger
        self.known: dict[str, int] = {}
        self.pattern = regex.compile(PRE_TOKEN)
        self.special = regex.compile("|".join(map(regex.escape, merger.special))) if merger.special else None

    def _pieces(self, text: str):
        parts = self.special.split(text) if self.special else [text]
        yield len(parts) - 1, ()
        for part in parts:
            if len(part) <= _PIECES_AT_ONCE:
                yield 0, self.pattern.findall(part)
            else:
                found = (m[0] for m in self.pattern.finditer(part))
                while some := list(islice(found, _PIECES_AT_ONCE)):
                    yield 0, some

    def count(self, texts: list[str]) -> list[int]:
        totals, waiting, held = [0] * len(texts), [], 0
        for i, text in enumerate(texts):
            for special, pieces in self._pieces(text):
                totals[i] += special
                if pieces:
                    waiting.append((i, pieces))
                    held += len(pieces)
                if held >= _PIECES_AT_ONCE:
                    self._settle(waiting, totals)
                    waiting, held = [], 0
        self._settle(waiting, totals)
        return totals

    def _settle(self, waiting: list[tuple[int, list[str]]], totals: list[int]) -> None:
        if len(self.known) > _CACHED_PRE_TOKENS:
            self.known.clear()
        new = list({p for _, pieces in waiting for p in pieces if p not in self.known})
        if new:
            self.known.update(zip(new, self.merger.token_counts([p.encode() for p in new]).tolist()))
        for i, pieces in waiting:
            totals[i] += sum(map(self.known.__getitem__, pieces))


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in column ``into``.

    ``tokenizer_file`` is a byte-level BPE definition in the JSON format of the
    ``tokenizers`` library; it is read once, here, and travels with the job. The
    strings of its special tokens count as one token each; none is added. Null
    and empty texts have 0 tokens. A column already called ``into`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        merger = RankMerger(json.load(f))
    counters: list[TokenCounter] = []

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if not counters:
            counters.append(TokenCounter(merger))
        return pd.Series(counters[0].count(texts.tolist()), dtype="int64")

    return docs.withColumn(into, count(F.coalesce(F.col(text), F.lit(""))))
