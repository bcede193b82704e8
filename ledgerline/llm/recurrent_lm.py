"""Log-likelihood of whole documents under a gated recurrent language model.

The vocabulary is every word of the training documents. The most frequent ones
have outputs of their own, factored into classes: the network predicts the class
of the next word and then the word within it. All other words fall into classes
by how they begin; the network predicts the class, and within it a word is as
likely as its count in the whole corpus says, with room for unseen words.

The network is trained in numpy by truncated backpropagation through time on all
documents: Spark tasks each learn from a share of them, and their weights are
averaged between turns. Its state is carried from window to window, so a document
of any length is read from its first word to its end mark.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .tables import keep
from .text_blocks import add_from_text, blocks

#: The end mark; no word holds a line break.
END = b"\n"
HIDDEN = 32
#: Classes of frequent words, words in each, and classes of other words by their first two bytes.
CLASSES, CLASS_WORDS, BEGINNINGS = 32, 32, 48
#: Words whose counts every executor holds; the counts of the others are joined.
LEXICON_WORDS = 200_000
#: How often training reads all texts, turns in each such epoch, and the fewest words worth a learner of their own.
EPOCHS, TURNS, LEARNER_WORDS = 2, 4, 500_000
#: Steps of a window, in training and in scoring; texts read side by side.
WINDOW, STREAMS, BLOCK_BYTES = 24, 256, 16_000_000
_WORDS_AT_ONCE, _TRAINED_AT_ONCE = 500_000, 2_000_000


def words_of(text: str) -> list[bytes]:
    """The words of a text with A-Z in lower case, cut at ASCII white space, and then the end mark."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    words.append(END)
    return words


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in all texts: word (binary) and n. Words are counted where they are read."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for _, texts in blocks(batch, 0, BLOCK_BYTES // 4):
                for t in texts:
                    counts.update(words_of(t))
                if len(counts) > _WORDS_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    partial = docs.select(text).mapInArrow(tally, "word binary, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


class Network:
    """A gated recurrent unit with a class-factored softmax.

    Inputs are numbers of frequent words (0 is the end mark) and, behind them, of the
    classes of other words. ``home`` leads from an input to its output class and its
    slot there; other words have slot -1.
    """

    def __init__(self, frequent: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.words = CLASSES * CLASS_WORDS
        inputs, outputs = self.words + BEGINNINGS, CLASSES + BEGINNINGS

        def random(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.1).astype(np.float32)

        self.weights = {
            "input": random(inputs, 3 * HIDDEN), "gates": random(HIDDEN, 2 * HIDDEN), "new": random(HIDDEN, HIDDEN),
            "class": random(HIDDEN, outputs), "class_bias": np.zeros(outputs, np.float32),
            "word": random(CLASSES, HIDDEN, CLASS_WORDS), "word_bias": np.zeros((CLASSES, CLASS_WORDS), np.float32)}
        number = np.arange(inputs)
        self.home = np.where(number < self.words, number % CLASSES, number - self.words + CLASSES)
        self.slot = np.where(number < self.words, number // CLASSES, -1)
        # Slots without a word can never be predicted.
        self.weights["word_bias"][self.home[frequent:self.words], self.slot[frequent:self.words]] = -30.0
        self.mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.updates = 0.0

    def expect(self, seen: np.ndarray) -> None:
        """Start from how often each input occurs."""
        w, words = self.weights, np.arange(self.words)
        w["class_bias"][:] = np.log(np.bincount(self.home, seen + 0.5))
        w["word_bias"][self.home[words], self.slot[words]] += np.log(seen[words] + 0.5)

    def state(self) -> np.ndarray:
        """All that training changes, in one row of numbers."""
        return np.concatenate([[np.float32(self.updates)], *[
            v.ravel() for part in (self.weights, self.mean, self.spread) for v in part.values()]])

    def resume(self, state: np.ndarray) -> None:
        """Go on from what ``state`` returned."""
        self.updates, at = float(state[0]), 1
        for part in (self.weights, self.mean, self.spread):
            for k, v in part.items():
                part[k] = state[at:at + v.size].reshape(v.shape).astype(np.float32)
                at += v.size

    def step(self, given: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Read one input per row; the end mark starts from an empty state."""
        w = self.weights
        state = state * (given != 0)[:, None]
        own = w["input"][given]
        gates = 1 / (1 + np.exp(-(own[:, :2 * HIDDEN] + state @ w["gates"])))
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(own[:, 2 * HIDDEN:] + (reset * state) @ w["new"])
        return state + update * (new - state), state, update, reset, new

    def log_likelihood(self, states: np.ndarray, following: np.ndarray, slopes: dict | None = None):
        """Natural log-probability of each next input; with ``slopes``, also the slope for the states."""
        w = self.weights
        home, slot, rows = self.home[following], self.slot[following], np.arange(len(following))
        scores = states @ w["class"] + w["class_bias"]
        scores -= scores.max(axis=1, keepdims=True)
        chances = np.exp(scores)
        total = chances.sum(axis=1)
        result = scores[rows, home] - np.log(total)
        if slopes is not None:
            wrong = -chances / total[:, None]
            wrong[rows, home] += 1
            slopes["class"], slopes["class_bias"] = states.T @ wrong, wrong.sum(axis=0)
            back = wrong @ w["class"].T
        order = np.argsort(home, kind="stable")
        bounds = np.searchsorted(home[order], np.arange(CLASSES + 1))
        for c in range(CLASSES):
            mine = order[bounds[c]:bounds[c + 1]]
            if not len(mine):
                continue
            scores = states[mine] @ w["word"][c] + w["word_bias"][c]
            scores -= scores.max(axis=1, keepdims=True)
            chances = np.exp(scores)
            total = chances.sum(axis=1)
            at = np.arange(len(mine)), slot[mine]
            result[mine] += scores[at] - np.log(total)
            if slopes is not None:
                wrong = -chances / total[:, None]
                wrong[at] += 1
                slopes["word"][c], slopes["word_bias"][c] = states[mine].T @ wrong, wrong.sum(axis=0)
                back[mine] += wrong @ w["word"][c].T
        return result if slopes is None else (result, back)

    def train(self, texts: list[np.ndarray], rng: np.random.Generator) -> None:
        """Truncated backpropagation: streams of documents, a window at a time, with the state carried on."""
        w, mean, spread = self.weights, self.mean, self.spread
        line = np.concatenate([texts[i] for i in rng.permutation(len(texts))]).astype(np.int64)
        # Small shares get fewer streams, so that there are enough windows to learn from.
        streams = min(STREAMS, max(8, len(line) // (200 * WINDOW)), len(line))
        length = -(-len(line) // streams)
        # The last stream is filled up from the start of the line, so that no word is left out.
        line = np.concatenate([[0], np.resize(line, streams * length)])
        given = line[:-1].reshape(streams, length).T
        following = line[1:].reshape(streams, length).T
        state = np.zeros((streams, HIDDEN), np.float32)
        for begin in range(0, length, WINDOW):
            steps = []
            for x in given[begin:begin + WINDOW]:
                steps.append(self.step(x, state))
                state = steps[-1][0]
            slopes = {k: np.zeros_like(v) for k, v in w.items()}
            _, back = self.log_likelihood(np.concatenate([s[0] for s in steps]),
                                          following[begin:begin + WINDOW].ravel(), slopes)
            back = back.reshape(len(steps), streams, HIDDEN)
            carried = np.zeros_like(state)
            own = np.zeros((len(steps), streams, 3 * HIDDEN), np.float32)
            for t in range(len(steps) - 1, -1, -1):
                _, before, update, reset, new = steps[t]
                slope = back[t] + carried
                d_new = slope * update * (1 - new**2)
                d_kept = d_new @ w["new"].T
                d_gates = np.concatenate([slope * (new - before) * update * (1 - update),
                                          d_kept * before * reset * (1 - reset)], axis=1)
                slopes["new"] += (reset * before).T @ d_new
                slopes["gates"] += before.T @ d_gates
                own[t] = np.concatenate([d_gates, d_new], axis=1)
                carried = slope * (1 - update) + d_kept * reset + d_gates @ w["gates"].T
                carried *= (given[begin + t] != 0)[:, None]
            read = given[begin:begin + WINDOW].ravel()
            order = np.argsort(read, kind="stable")
            inputs, first = np.unique(read[order], return_index=True)
            slopes["input"][inputs] = np.add.reduceat(own.reshape(-1, 3 * HIDDEN)[order], first, axis=0)
            self.updates += 1
            for k, slope in slopes.items():
                slope /= streams
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                spread[k] = 0.99 * spread[k] + 0.01 * slope**2
                w[k] += (0.01 * (mean[k] / (1 - 0.9**self.updates)) / (np.sqrt(spread[k] / (1 - 0.99**self.updates)) + 1e-6)
                         ).astype(np.float32)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each text, a row of inputs that ends with the end mark."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        line = np.concatenate([texts[i] for i in order]) if len(texts) else np.zeros(0, np.int64)
        sums = np.zeros(len(texts))
        state = np.zeros((len(texts), HIDDEN), np.float32)
        for begin in range(0, int(sizes.max(initial=0)), WINDOW):
            states, following, owners = [], [], []
            for t in range(begin, min(begin + WINDOW, int(sizes[0]))):
                reading = int(np.searchsorted(-sizes, -t, side="left"))  # texts longer than t
                at = starts[:reading] + t
                given = line[at - 1] if t else np.zeros(reading, np.int64)
                state = self.step(given, state[:reading])[0]
                states.append(state)
                following.append(line[at])
                owners.append(np.arange(reading))
            found = self.log_likelihood(np.concatenate(states), np.concatenate(following))
            sums += np.bincount(np.concatenate(owners), found, len(texts))
        result = np.empty(len(texts))
        result[order] = sums
        return result


class Reader:
    """Turns words into inputs of the network and adds up what their counts say."""

    def __init__(self, model: dict):
        self.index = model["index"]
        self.number, self.logs = model["number"], model["logs"]
        self.beginnings, self.room = model["beginnings"], model["room"]

    def read(self, text: str) -> tuple[np.ndarray, float, float, list[bytes]]:
        """Inputs, sum of log counts, log-probability of other words in their classes, and words to look up."""
        words = words_of(text)
        at = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        rare = np.flatnonzero(at < 0)
        missing = [words[i] for i in rare]
        inputs, logs = self.number[at], self.logs[at]
        other = BEGINNINGS - 1
        inputs[rare] = [CLASSES * CLASS_WORDS + self.beginnings.get(w[:2], other) for w in missing]
        logs[rare] = 0.0
        within = inputs >= CLASSES * CLASS_WORDS
        inside = logs[within].sum() - self.room[inputs[within] - CLASSES * CLASS_WORDS].sum()
        return inputs, float(logs.sum()), float(inside), missing


def _average(states: Iterable[tuple[int, np.ndarray]]) -> tuple[int, np.ndarray]:
    """All words that learners have read, and the mean of their states by words."""
    words, total = 0, np.zeros(1)
    for n, state in states:
        words, total = words + n, total + n * state.astype(np.float64)
    return words, (total / max(words, 1)).astype(np.float32)


def train(network: Network, texts: DataFrame, words: int, seed: int = 5) -> None:
    """Teach the network all ``texts`` (doc_id, inputs), which hold so many words.

    In every turn, learners in Spark tasks start from the same weights and read a
    share of the texts each; then their weights are averaged. A corpus too small to
    share has one learner, which reads all of it in one turn.
    """
    turns = TURNS if words >= 2 * TURNS * LEARNER_WORDS else 1
    learners = max(1, words // (turns * LEARNER_WORDS))
    fields = "learner int, words bigint, state binary"
    names = ["learner", "words", "state"]

    def row(learner: int, n: int, state: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([learner], pa.int32()), pa.array([n], pa.int64()), pa.array([state.tobytes()], pa.binary())], names)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in batch.to_pylist())
        n, state = _average((r["words"], np.frombuffer(r["state"], np.float32)) for r in rows)
        if n:
            yield row(0, n, state)

    for turn in range(EPOCHS * turns):
        shared = texts.sparkSession.sparkContext.broadcast(network.state())

        def teach(batches: Iterator[pa.RecordBatch], turn: int = turn, shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            learner = TaskContext.get().partitionId()
            pupil, rng = Network(0), np.random.default_rng([seed, turn, learner])
            pupil.resume(shared.value)
            held, size, total = [], 0, 0
            for batch in batches:
                for text in batch.column(0):
                    held.append(np.frombuffer(text.as_buffer(), "<u2"))
                    size, total = size + len(held[-1]), total + len(held[-1])
                    # Half of the texts wait, so that the last ones are not few.
                    if size >= 2 * _TRAINED_AT_ONCE:
                        half = max(1, len(held) // 2)
                        pupil.train(held[:half], rng)
                        held = held[half:]
                        size = sum(map(len, held))
            if held:
                pupil.train(held, rng)
            if total:
                yield row(learner, total, pupil.state())

        share = texts.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(turns)) == turn % turns).select("inputs")
        taught = share.coalesce(learners).mapInArrow(teach, fields)
        # Averaged in two steps, so that the driver gets few of many states.
        gathered = taught.repartition(math.isqrt(learners)).sortWithinPartitions("learner").mapInArrow(gather, fields)
        n, state = _average((r["words"], np.frombuffer(r["state"], np.float32)) for r in gathered.collect())
        if n:
            network.resume(state)
        shared.unpersist()


def learn(docs: DataFrame, text: str = "text", seed: int = 5) -> tuple[dict, DataFrame]:
    """A model from all documents (doc_id, text), and the counts of the words it does not hold itself.

    Words are counted over every text, and the network learns from every text.
    """
    counts = keep(count_words(docs, text), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).head()
    # The lexicon takes whole classes of frequency from the top, as long as they fit.
    level = F.floor(F.log2("n") * 4)
    least, held = 1 << 30, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), key=lambda r: -r["level"]):
        if held + row["count"] > LEXICON_WORDS:
            break
        least, held = row["level"], held + row["count"]
    lexicon = sorted(((r["n"], bytes(r["word"])) for r in counts.where(level >= least).collect()),
                     key=lambda r: (r[1] != END, -r[0], r[1]))
    rest = counts.where(level < least)

    frequent = min(CLASSES * CLASS_WORDS, len(lexicon))
    own = [w for _, w in lexicon[:frequent]]
    others = counts.where(~F.col("word").isin([bytearray(w) for w in own])) if own else counts
    begun = (others.groupBy(F.substring("word", 1, 2).alias("begin")).agg(F.sum("n").alias("n"), F.count("*").alias("v")))
    top = begun.orderBy(F.desc("n"), "begin").limit(BEGINNINGS - 1).collect()
    all_n, all_v = begun.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("v"), F.lit(0))).head()
    sizes = [(r["n"], r["v"]) for r in top] + [(0, 0)] * (BEGINNINGS - 1 - len(top))
    sizes.append((all_n - sum(n for n, _ in sizes), all_v - sum(v for _, v in sizes)))
    beginnings = {bytes(r["begin"]): i for i, r in enumerate(top)}
    number = [i if i < frequent else CLASSES * CLASS_WORDS + beginnings.get(w[:2], BEGINNINGS - 1)
              for i, (_, w) in enumerate(lexicon)]
    model = {
        "tokens": tokens, "distinct": distinct, "index": {w: i for i, (_, w) in enumerate(lexicon)},
        # One more entry at the end, where words outside the lexicon look.
        "number": np.array([*number, 0], np.int64), "logs": np.log10(np.array([*(n for n, _ in lexicon), 0.5]) + 0.5),
        "beginnings": beginnings, "room": np.log10([n + 0.5 * (v + 1) for n, v in sizes])}

    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        reader = Reader(shared.value)
        return lambda texts: [pa.array([reader.read(t)[0].astype("<u2").tobytes() for t in texts], pa.binary())]

    network = Network(frequent, seed)
    network.expect(np.array([*(n for n, _ in lexicon[:frequent]), *[0] * (network.words - frequent), *(n for n, _ in sizes)]))
    texts = add_from_text(docs.select("doc_id", F.col(text).alias("text")), "text", "inputs binary", prepare, BLOCK_BYTES)
    train(network, keep(texts.drop("text"), "lm-inputs"), tokens, seed)
    model["network"] = network.weights
    model["frequent"] = frequent
    return model, rest


def score(docs: DataFrame, model: dict, rest: DataFrame) -> DataFrame:
    """Each document's ``doc_id``, token counts, and log10-probabilities.

    ``n_tokens`` counts the words and the end mark, ``n_known`` those found in
    training; ``base_score`` is the log10-probability by word counts alone and
    ``score`` that of the model. A null text is read as empty and has only its end
    mark. Repeated rows stay; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        reader, network = Reader(shared.value), Network(shared.value["frequent"])
        network.weights = shared.value["network"]

        def compute(texts: list[str]) -> list[pa.Array]:
            inputs, logs, inside, missing = zip(*map(reader.read, texts))
            chances = network.score(list(inputs)) / np.log(10) + np.array(inside)
            return [pa.array([len(x) for x in inputs], pa.int64()), pa.array(logs, pa.float64()),
                    pa.array(chances, pa.float64()), pa.array(missing, pa.list_(pa.binary()))]

        return compute

    read = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    read = add_from_text(read, "text", "n_tokens bigint, logs double, chances double, missing array<binary>",
                         prepare, BLOCK_BYTES)
    read = keep(read.drop("text"), "lm-read")
    sought = read.select("row", F.explode("missing").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    found = (sought.join(rest, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5) * F.col("times")).alias("more"),
        F.sum(F.when(F.col("n").isNull(), F.col("times")).otherwise(0)).alias("unknown")))
    more = F.coalesce("more", F.lit(0.0))
    all_words = F.log10(F.lit(model["tokens"] + 0.5 * (model["distinct"] + 1)))
    return read.drop("missing").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(model["tokens"]).cast("bigint").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * all_words).alias("base_score"),
        (F.col("chances") + more).alias("score"))


ship_with_tasks(__name__)
