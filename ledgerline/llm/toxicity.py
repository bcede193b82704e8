"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Documents are labelled as a whole. The words and word beginnings that set toxic
documents apart from clean ones label the single tokens of the training
documents; the field learns from those tokens' spelling and order. Its
forward-backward marginals then say for every token of a text how likely it is
part of a toxic span.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .text_blocks import add_from_text

#: Bounds of the training sample: documents of either label, and the longest text taken.
SAMPLE_DOCUMENTS = 2500
SAMPLE_CHARS = 20_000
#: Tokens are read in chains of this length, with so many more on both sides to settle the marginals.
CHAIN, MARGIN = 240, 8
REMEMBERED_WORDS = 400_000
_STRIPPED = re.compile(r"^\W+|\W+$")


def features(token: str) -> list[str]:
    """What the field knows of a token: the word, its first 4 and 5 letters, and its last 3."""
    word = _STRIPPED.sub("", token.lower())
    return ["=" + word, "4" + word[:4], "5" + word[:5], "-" + word[-3:]] if word else ["="]


def cues(toxic: list[list[str]], clean: list[list[str]]) -> dict[str, float]:
    """Features found in far more toxic documents than chance allows, with the strength of the evidence.

    Copies of one document would make any of its words look like a cue. So what
    stands out is counted again by the different neighbours it is found between.
    """
    def documents(docs: list[list[str]]) -> Counter:
        return Counter(f for words in docs for f in {f for w in set(words) for f in features(w)[:3]})

    def settings(docs: list[list[str]], wanted: dict[str, float]) -> Counter:
        seen = set()
        for words in docs:
            hits = {w: [f for f in features(w)[:3] if f in wanted] for w in set(words)}
            seen.update((f, words[i - 1] if i else "", *words[i + 1:i + 2])
                        for i, w in enumerate(words) for f in hits[w])
        return Counter(f for f, *_ in seen)

    share = len(toxic) / max(len(toxic) + len(clean), 1)
    inside = documents(toxic)
    strong = _unlikely(inside, documents(clean), share, log(len(inside) + 1) + 2)
    return _unlikely(settings(toxic, strong), settings(clean, strong), share, log(len(inside) + 1) + 2)


def _unlikely(inside: Counter, outside: Counter, share: float, least: float) -> dict[str, float]:
    """Log-likelihood of counts against an even spread, where it is at least ``least``."""
    strength = {}
    for feature, count in inside.items():
        other = outside[feature]
        if count > 1 and count / (count + other) > share:
            gain = count * log(count / (count + other) / share)
            gain += other * log(other / (count + other) / (1 - share)) if other else 0.0
            if gain > least:
                strength[feature] = gain
    return strength


def token_labels(words: list[str], strength: dict[str, float]) -> np.ndarray:
    """1 for the tokens that hold a cue."""
    return np.array([any(f in strength for f in features(w)[:3]) for w in words], dtype=np.float64)


def marginals(odds: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of the toxic state, for chains in columns.

    ``odds`` holds each token's own odds; ``step[i, j]`` is the factor for state j
    after state i. The marginal odds of a token are the product of the two.
    """
    forward, backward = np.empty_like(odds), np.ones_like(odds)
    forward[0] = odds[0]
    for t in range(1, len(odds)):
        last = forward[t - 1]
        forward[t] = odds[t] * (step[0, 1] + step[1, 1] * last) / (step[0, 0] + step[1, 0] * last)
    for t in range(len(odds) - 1, 0, -1):
        later = odds[t] * backward[t]
        backward[t - 1] = (step[1, 0] + step[1, 1] * later) / (step[0, 0] + step[0, 1] * later)
    return forward, backward


def fit(chains: list[list[str]], labels: list[np.ndarray], steps: int = 120) -> dict:
    """Train the field by gradient ascent on the likelihood of labelled chains of equal length."""
    index: dict[str, int] = {}
    ids = np.array([[[index.setdefault(f, len(index)) for f in (features(w) * 4)[:4]] for w in chain]
                    for chain in chains]).transpose(1, 0, 2)
    gold = np.array(labels).T
    weights = np.zeros(len(index) + 5)  # then the bias and the four steps between states
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    pairs = np.array([[((gold[:-1] == i) & (gold[1:] == j)).sum() for j in (0, 1)] for i in (0, 1)])
    for turn in range(1, steps + 1):
        own = np.exp(np.clip(weights[ids].sum(axis=2) + weights[-5], -30, 30))
        step = np.exp(weights[-4:].reshape(2, 2))
        forward, backward = marginals(own, step)
        both = forward * backward
        wrong = gold - both / (1 + both)
        later = own[1:] * backward[1:]
        joint = np.stack([np.full_like(later, step[0, 0]), step[0, 1] * later,
                          step[1, 0] * forward[:-1], step[1, 1] * forward[:-1] * later])
        expected = (joint / joint.sum(axis=0)).sum(axis=(1, 2))
        slope = np.bincount(ids.ravel(), np.repeat(wrong.ravel(), 4), len(weights))
        slope[-5] = wrong.sum()
        slope[-4:] = pairs.ravel() - expected
        slope -= 0.1 * weights
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights += 0.15 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    kept = {f: float(weights[i]) for f, i in index.items() if abs(weights[i]) > 1e-3}
    return {"weights": kept, "bias": float(weights[-5]), "step": np.exp(weights[-4:]).reshape(2, 2).tolist()}


def train(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, seed: int = 7) -> dict:
    """A field learnt from documents (doc_id, text) and their labels (doc_id, toxic).

    At most ``sample_documents`` of either label are read, chosen by a hash of their
    id, with texts up to 20,000 characters. Null labels and texts are left out. With
    no toxic document in the sample, the field finds nothing.
    """
    marked = labels.select("doc_id", "toxic")
    # The first of each label by hash: every task hands on its own first ones only.
    clean_ids, toxic_ids = (marked.where(F.col("toxic") == label).orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
                            .limit(sample_documents) for label in (0, 1))
    chosen = clean_ids.union(toxic_ids)
    # At most twice the sample's size in ids, so it can go to every executor.
    rows = (docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect())
    toxic = [r["text"].split() for r in rows if r["toxic"] == 1]
    clean = [r["text"].split() for r in rows if r["toxic"] == 0]
    strength = cues(toxic, clean)
    rng = np.random.default_rng(seed)
    width, chains, gold = 16, [], []
    for words, is_toxic in [(w, True) for w in toxic] + [(w, False) for w in clean]:
        if not words:
            continue
        hits = token_labels(words, strength)  # in clean documents too: what looks like a cue but is none
        label = hits if is_toxic else np.zeros(len(words))
        marked = np.flatnonzero(hits)[:8]
        for at in [*marked, *rng.integers(0, len(words), 2)]:
            begin = max(0, min(int(at) - width // 2, len(words) - width))
            part, own = words[begin:begin + width], label[begin:begin + width]
            chains.append(part + [""] * (width - len(part)))
            gold.append(np.pad(own, (0, width - len(own))))
    if not strength or not chains:
        return {"weights": {}, "bias": -20.0, "step": [[1.0, 1.0], [1.0, 1.0]]}
    return fit(chains, gold)


class Tagger:
    def __init__(self, field: dict, known: dict[str, float]):
        self.weights, self.bias, self.step = field["weights"], field["bias"], np.array(field["step"])
        self.known = known

    def own(self, words: list[str]) -> np.ndarray:
        """Each token's own odds of being toxic."""
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        found = list(map(known.get, words))
        if None in found:
            for w in set(words).difference(known):
                known[w] = self.bias + sum(self.weights.get(f, 0.0) for f in (features(w) * 4)[:4])
            found = list(map(known.__getitem__, words))
        return np.exp(np.clip(np.array(found, dtype=np.float64), -30, 30))

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """The probability of every token of every text."""
        split = [t.split() for t in texts]
        sizes = np.array([len(w) for w in split], dtype=np.int64)
        odds = np.concatenate([np.ones(MARGIN), *[self.own(w) for w in split], np.ones(CHAIN + MARGIN)])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        begins = np.concatenate([np.arange(a, b, CHAIN) for a, b in zip(starts[:-1], starts[1:])] or [[]]).astype(np.int64)
        owner = np.repeat(np.arange(len(texts)), -(-sizes // CHAIN))
        out = np.zeros(starts[-1])
        places = begins + np.arange(-MARGIN, CHAIN + MARGIN)[:, None]
        inside = (places >= starts[owner]) & (places < starts[owner + 1])
        # Outside its text a chain holds tokens that are surely clean.
        own = np.where(inside, odds[places + MARGIN], np.exp(-30.0))
        forward, backward = marginals(own, self.step)
        both = (forward * backward)[MARGIN:-MARGIN]
        kept = inside[MARGIN:-MARGIN]
        out[places[MARGIN:-MARGIN][kept]] = (both / (1 + both))[kept]
        return np.split(out, starts[1:-1])


def document_score(probabilities: np.ndarray) -> float:
    """The chance that at least one token is toxic, over tokens that are more than noise."""
    if not len(probabilities):
        return 0.0
    strong = probabilities[probabilities > 0.1]
    return float(1 - np.prod(1 - strong)) if len(strong) else float(probabilities.max())


def spans(text: str, probabilities: np.ndarray, least: float = 0.5) -> list[dict]:
    """Character offsets of the runs of toxic tokens."""
    if not (probabilities >= least).any():
        return []
    found: list[dict] = []
    last = -2
    for i, token in enumerate(re.finditer(r"\S+", text)):
        if probabilities[i] >= least:
            if i == last + 1:
                found[-1]["end"] = token.end()
            else:
                found.append({"begin": token.start(), "end": token.end()})
            last = i
    return found


def score(docs: DataFrame, field: dict, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` (begin and end in characters) of the whole text.

    A null or empty text scores 0 and has no spans. Repeated rows stay; other
    columns pass through unless named like the new ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"field": field, "known": {}})
    span = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))

    def prepare():
        tagger = Tagger(shared.value["field"], shared.value["known"])

        def compute(texts: list[str]) -> list[pa.Array]:
            tagged = tagger.tag(texts)
            return [pa.array([document_score(p) for p in tagged], pa.float64()),
                    pa.array([spans(t, p) for t, p in zip(texts, tagged)], span)]

        return compute

    return add_from_text(docs, text, "toxicity double, toxic_spans array<struct<begin:int,end:int>>", prepare)


ship_with_tasks(__name__)
