"""Byte-level BPE: token ids of whole texts from a table of merge ranks, and back.

Each match of the split pattern is encoded by itself, so a word always gets the
same ids. A block of texts is therefore encoded by its distinct words: all words
lie side by side in one array of tokens, an inverted index leads from the token
that a pair would form to the places of such pairs, and the merges are replayed
in rank order over the whole block, looking again only at the neighbours of what
was merged. Words already met by a worker keep their ids.
"""

from __future__ import annotations

import base64
from bisect import bisect_right
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ..functions.shipping import ship_with_tasks
from .text_blocks import add_from_text

#: The split pattern published with the 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words held at a time while splitting one text, and words whose ids a worker remembers.
WORDS_AT_ONCE = 500_000
REMEMBERED_WORDS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class FormedTokens(dict):
    """The token that two neighbours ``a, b`` would form, or -1, under the key ``a << 32 | b``."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.token = ranks, {rank: token for token, rank in ranks.items()}

    def __missing__(self, pair: int) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        made = self[pair] = self.ranks.get(self.token[pair >> 32] + self.token[pair & 0xFFFFFFFF], -1)
        return made


class MergeReplay:
    """Encodes batches of words by replaying the merges of a rank table over all of them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte = [ranks.get(bytes([b]), -1) for b in range(256)]
        if min(self.byte) < 0:
            raise ValueError("the rank table lacks a single byte")
        self.formed = FormedTokens(ranks)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids as little-endian unsigned 32-bit integers."""
        tokens: list[int] = []
        starts: list[int] = []
        for word in words:
            starts.append(len(tokens))
            whole = self.ranks.get(word)
            if whole is None:
                tokens.extend(map(self.byte.__getitem__, word))
            else:
                tokens.append(whole)
        size = len(tokens)
        # The place of the next and of the previous token in the same word; -1 at its ends.
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        for start in starts:
            if start < size:
                before[start] = -1
            if start:
                after[start - 1] = -1
        if size:
            after[-1] = -1
        formed = self.formed
        places: dict[int, list[int]] = {}
        for i, j in enumerate(after):
            if j >= 0 and (made := formed[tokens[i] << 32 | tokens[j]]) >= 0:
                if made in places:
                    places[made].append(i)
                else:
                    places[made] = [i]
        order = list(places)
        heapify(order)
        while order:
            made = heappop(order)
            waiting: set[int] = set()
            for i in sorted(places.pop(made)):
                j = after[i]
                if j < 0 or tokens[i] < 0 or formed[tokens[i] << 32 | tokens[j]] != made:
                    continue  # a neighbour was merged away since this place was noted
                if waiting and bisect_right(starts, i) in waiting:
                    fresh = [(made, i)]  # an earlier merge came up in this word and goes first
                else:
                    fresh = []
                    tokens[i], tokens[j] = made, -1
                    right = after[i] = after[j]
                    left = before[i]
                    if right >= 0:
                        before[right] = i
                        if (new := formed[made << 32 | tokens[right]]) >= 0:
                            fresh.append((new, i))
                    if left >= 0 and (new := formed[tokens[left] << 32 | made]) >= 0:
                        fresh.append((new, left))
                for new, place in fresh:
                    if new < made:
                        waiting.add(bisect_right(starts, i))
                    if new in places:
                        places[new].append(place)
                    else:
                        places[new] = [place]
                        heappush(order, new)
        flat = np.array(tokens, dtype=np.int64)
        left_over = flat >= 0
        ends = np.concatenate([[0], np.cumsum(left_over)])
        ids = flat[left_over].astype("<u4").tobytes()
        bounds = (ends[np.array([*starts, size], dtype=np.int64)] * 4).tolist()
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


class TextEncoder:
    """Encodes texts word by word; ``known`` holds the ids of words met so far."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, known: dict[str, bytes]):
        self.replay, self.split, self.known = MergeReplay(ranks), regex.compile(pattern), known

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = list(words)
        self.known.update(zip(new, self.replay.encode([w.encode() for w in new])))

    def encode_long(self, text: str) -> bytes:
        found = (m[0] for m in self.split.finditer(text))
        out = []
        while words := list(islice(found, WORDS_AT_ONCE)):
            self.learn(set(words))
            out.append(b"".join(map(self.known.__getitem__, words)))
        return b"".join(out)

    def encode(self, texts: list[str]) -> list[bytes]:
        if sum(map(len, texts)) > 4 * WORDS_AT_ONCE:
            if len(texts) == 1:
                return [self.encode_long(texts[0])]
            half = len(texts) // 2
            return self.encode(texts[:half]) + self.encode(texts[half:])
        split = [self.split.findall(t) for t in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (packed little-endian unsigned 32-bit integers).

    The whole text is encoded, special tokens are ordinary text, and a null text
    is read as empty, which has no tokens. Repeated rows stay. Other columns pass
    through unless they have the name of a new one.
    """
    shared = df.sparkSession.sparkContext.broadcast({"ranks": ranks, "known": {}})

    def prepare():
        # A worker keeps its copy of the broadcast table, and with it the words of earlier tasks.
        encoder = TextEncoder(shared.value["ranks"], pattern, shared.value["known"])

        def compute(texts: list[str]) -> list[pa.Array]:
            ids = encoder.encode(texts)
            return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]

        return compute

    return add_from_text(df, text, "n_tokens bigint, token_ids binary", prepare)


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes that packed token ids stand for; null ids give no bytes."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def prepare():
        token = {rank: token for token, rank in shared.value.items()}
        tokens = pa.array([token.get(i) for i in range(max(token, default=-1) + 1)], pa.large_binary())

        def compute(packed: list[bytes]) -> list[pa.Array]:
            # All tokens of the block are laid side by side; a text is what lies between its first and last.
            taken = tokens.take(pa.array(np.frombuffer(b"".join(x or b"" for x in packed), "<u4")))
            if taken.null_count:
                raise ValueError("an id stands for no token")
            ends = np.cumsum([0, *(len(x or b"") // 4 for x in packed)])
            places = np.frombuffer(taken.buffers()[1], np.int64)[ends].astype(np.int32)
            return [pa.Array.from_buffers(pa.binary(), len(packed), [None, pa.py_buffer(places), taken.buffers()[2]])]

        return compute

    return add_from_text(df, ids, "decoded binary", prepare)


ship_with_tasks(__name__)
