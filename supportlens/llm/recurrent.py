"""A gated recurrent language model in numpy and the scoring of whole corpora with it.

The network predicts each word from all words before it in the document. Its
state is carried from window to window, so a document is scored as a whole
however long it is. The softmax is factored: first the class of the word, then
the word in its class. Words outside the network's vocabulary share one symbol,
and which of them it is follows from the counts of the whole corpus.
"""

from __future__ import annotations

import copy
import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.llm import words as W
from supportlens.workspace import materialize

CLASSES, PER_CLASS = 32, 32
VOCABULARY = CLASSES * PER_CLASS
END, OTHER = 0, 1  # ids of the end of a document and of all words outside the vocabulary
STATE = 16
STEPS = 32  # words between truncations of backpropagation
LANES = 256  # documents read side by side
TASK_WORDS = 2_000_000  # words and ends of documents that a task learns from in each pass, about
EPOCHS = 2  # passes over all training texts; weights are averaged after each
HELD_WORDS = 1_000_000  # words a task scores or learns from in one go
COMMON_WORDS = 500_000  # words sent to every task with their counts; others are joined


def _squash(x: np.ndarray) -> np.ndarray:
    """The logistic function. Changes x."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _powers(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray | float]:
    """exp(x - top), its sum over each column, and top: what keeps large scores within 32 bits. Changes x."""
    top = 0.0
    if x.size and not (x.max() < 60 and x.min() > -60):
        top = x.max(axis=0)
        x -= top
    np.exp(x, out=x)
    return x, np.ones(len(x), np.float32) @ x, top


def _shares(x: np.ndarray) -> np.ndarray:
    """Softmax of each column. Changes x."""
    x, total, _ = _powers(x)
    x /= total
    return x


def _log_sums(x: np.ndarray) -> np.ndarray:
    """Logarithm of the sum of exp(x) over each column. Changes x."""
    _, total, top = _powers(x)
    return top + np.log(total)


def _runs(values: np.ndarray, most: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that sorts small whole numbers, and (value, from, to) of each that occurs."""
    order = np.argsort(values.astype(np.int16), kind="stable")
    edges = np.searchsorted(values[order], np.arange(most + 1)).tolist()
    return order, [(k, edges[k], edges[k + 1]) for k in range(most) if edges[k] < edges[k + 1]]


@dataclass
class Lanes:
    """Documents laid end to end in lanes; every array is (step, lane)."""

    before: np.ndarray  # the symbol that comes before; END at a document's start
    symbol: np.ndarray  # the symbol to predict; -1 beyond a lane's end
    document: np.ndarray
    lengths: np.ndarray  # of the lanes, longest first


def lay_out(symbols: np.ndarray, first: np.ndarray, lanes: int) -> Lanes:
    """Longest documents first, each to the lane with the least in it."""
    size = np.diff(first)
    heap = [(0, k) for k in range(max(1, min(lanes, len(size))))]
    place = np.zeros((len(size), 2), np.int64)
    for d in np.argsort(-size, kind="stable").tolist():
        used, lane = heapq.heappop(heap)
        place[d] = used, lane
        heapq.heappush(heap, (used + int(size[d]), lane))
    loads = np.zeros(len(heap), np.int64)
    for used, lane in heap:
        loads[lane] = used
    order = np.argsort(-loads, kind="stable")
    lane = np.argsort(order)[place[:, 1]]
    document = np.repeat(np.arange(len(size)), size)
    step = np.arange(len(symbols)) - np.repeat(first[:-1] - place[:, 0], size)
    shape = int(loads.max()), len(heap)
    out = Lanes(np.zeros(shape, np.int16), np.full(shape, -1, np.int16), np.zeros(shape, np.int32), loads[order])
    previous = np.concatenate([[END], symbols[:-1]])
    previous[first[:-1]] = END
    where = step, lane[document]
    out.before[where], out.symbol[where], out.document[where] = previous, symbols, document
    return out


def stretches(symbols: np.ndarray, first: np.ndarray) -> Lanes:
    """The documents one after the other, cut into lanes of equal length; only the last ones may end early."""
    many = int(np.clip(len(symbols) // (8 * STEPS), 1, LANES))
    size = -(-len(symbols) // many)
    previous = np.concatenate([[END], symbols[:-1]])
    previous[first[:-1]] = END
    before, symbol = np.full(size * many, END, np.int16), np.full(size * many, -1, np.int16)
    before[: len(symbols)], symbol[: len(symbols)] = previous, symbols
    shape = many, size
    return Lanes(before.reshape(shape).T, symbol.reshape(shape).T, np.zeros((size, many), np.int32), np.full(many, size))


class Network:
    """Weights: `x` input to gates, `u` state to gates, `c` state to classes, `w` state to words of a class."""

    def __init__(self, counts: np.ndarray, seed: int = 5):
        draw = np.random.default_rng(seed)
        small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        share = (counts + 1) / (counts + 1).sum()
        by_class = share.reshape(CLASSES, PER_CLASS)
        self.weights = {
            "x": small(VOCABULARY, 3 * STATE), "u": small(STATE, 3 * STATE),
            "c": small(STATE, CLASSES) * 0, "cb": np.log(by_class.sum(axis=1)).astype(np.float32),
            "w": small(CLASSES, STATE, PER_CLASS) * 0,
            "wb": np.log(by_class / by_class.sum(axis=1, keepdims=True)).astype(np.float32),
        }

    def parts(self, name: str) -> np.ndarray:
        """The weights `x` or `u` as one block for each gate, which numpy works through without gaps."""
        weight = self.weights[name]
        return np.ascontiguousarray(weight.reshape(len(weight), 3, STATE).transpose(1, 0, 2))

    def step(self, gates: np.ndarray, state: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state of each lane, from what the symbols before it and its state (through `turn`) send to the gates."""
        pull = np.matmul(state, turn)
        keep, reset = _squash(gates[:2] + pull[:2])
        fresh = np.tanh(gates[2] + reset * pull[2])
        return fresh + keep * (state - fresh), keep, reset, fresh, pull[2]

    def log_probabilities(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each symbol after its state."""
        order, classes = _runs(symbols // PER_CLASS, CLASSES)
        sorted_states, member = states[order].T, symbols[order] % PER_CLASS
        scores = self.weights["c"].T @ sorted_states + self.weights["cb"][:, None]
        found = np.empty(len(symbols), np.float32)
        for k, start, end in classes:
            found[start:end] = scores[k, start:end]
            inner = self.weights["w"][k].T @ sorted_states[:, start:end] + self.weights["wb"][k][:, None]
            found[start:end] += inner[member[start:end], np.arange(end - start)] - _log_sums(inner)
        out = np.empty_like(found)
        out[order] = found - _log_sums(scores)
        return out

    def score(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log-probability of each whole document; every document must end with END."""
        total = np.zeros(len(first) - 1)
        if not len(symbols):
            return total
        lanes = lay_out(symbols, first, LANES)
        state = np.zeros((lanes.symbol.shape[1], STATE), np.float32)
        inputs, turn = self.parts("x"), self.parts("u")
        for start in range(0, len(lanes.symbol), STEPS):
            end = min(start + STEPS, len(lanes.symbol))
            active = int(np.searchsorted(-lanes.lengths, -start))
            state = state[:active]
            states = np.empty((end - start, active, STATE), np.float32)
            before = lanes.before[start:end, :active]
            gates, going_on = np.take(inputs, before, axis=1), (before != END)[:, :, None]
            for t in range(end - start):
                states[t] = state = self.step(gates[:, t], state * going_on[t], turn)[0]
            symbol = lanes.symbol[start:end, :active]
            real = symbol >= 0
            found = self.log_probabilities(states[real], symbol[real].astype(np.int64))
            total += np.bincount(lanes.document[start:end, :active][real], found, len(total))
        return total

    def slopes(self, before: np.ndarray, symbol: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean loss over one window, and the state after it."""
        weights, held = self.weights, []
        gates, turn, going_on = np.take(self.parts("x"), before, axis=1), self.parts("u"), (before != END)[:, :, None]
        for t in range(len(before)):
            state = state * going_on[t]
            out = self.step(gates[:, t], state, turn)
            held.append((state, *out))
            state = out[0]
        old, new, keep, reset, fresh, pull = (np.stack(x) for x in zip(*held, strict=True))
        slope = {k: np.zeros_like(v) for k, v in weights.items()}
        # The softmax: symbols sorted by class, one column each.
        real = np.flatnonzero(symbol.ravel() >= 0)
        target = symbol.ravel()[real]
        order, classes = _runs(target // PER_CLASS, CLASSES)
        real, member = real[order], target[order] % PER_CLASS
        states = np.ascontiguousarray(new.reshape(-1, STATE)[real].T)
        error = _shares(weights["c"].T @ states + weights["cb"][:, None])
        for k, start, end in classes:
            error[k, start:end] -= 1
        slope["c"], slope["cb"] = states @ error.T, error.sum(axis=1)
        back = weights["c"] @ error
        for k, start, end in classes:
            inner = _shares(weights["w"][k].T @ states[:, start:end] + weights["wb"][k][:, None])
            inner[member[start:end], np.arange(end - start)] -= 1
            slope["w"][k], slope["wb"][k] = states[:, start:end] @ inner.T, inner.sum(axis=1)
            back[:, start:end] += weights["w"][k] @ inner
        outer = np.zeros((symbol.size, STATE), np.float32)
        outer[real] = back.T
        outer = outer.reshape(*symbol.shape, STATE)
        # The gates: all that does not depend on later steps is computed for the whole window.
        to_fresh = (1 - keep) * (1 - fresh * fresh)
        each = np.empty((*symbol.shape, 3, STATE), np.float32)
        each[:, :, 0], each[:, :, 1], each[:, :, 2] = (old - fresh) * keep * (1 - keep), to_fresh * pull * reset * (1 - reset), to_fresh * reset
        downs, through, turn_back = np.empty_like(outer), np.zeros_like(state), np.ascontiguousarray(weights["u"].T)
        for t in range(len(before) - 1, -1, -1):
            down = np.add(outer[t], through, out=downs[t])
            through = (down * keep[t] + (each[t] * down[:, None]).reshape(-1, 3 * STATE) @ turn_back) * going_on[t]
        each *= downs[:, :, None]
        gates = each.reshape(-1, 3 * STATE)
        slope["u"] = old.reshape(-1, STATE).T @ gates
        each[:, :, 2] = downs * to_fresh
        order, symbols = _runs(before.ravel(), VOCABULARY)
        starts = [start for _, start, _ in symbols]
        slope["x"][[k for k, _, _ in symbols]] = np.add.reduceat(gates[order], starts)
        return {k: v / max(1, len(target)) for k, v in slope.items()}, state

    def fit(self, blocks: Iterable[tuple[np.ndarray, np.ndarray]], rate: float = 0.01) -> int:
        """One pass of truncated backpropagation through time with Adam; returns how many symbols it learned from.

        Blocks are symbols and where each document begins. Each block is cut into
        stretches of equal length that are read side by side, so long documents
        are learned from to their end.
        """
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        turn = used = 0
        for symbols, first in blocks:
            lanes = stretches(symbols, first)
            state = np.zeros((lanes.symbol.shape[1], STATE), np.float32)
            for start in range(0, len(lanes.symbol), STEPS):
                window = slice(start, start + STEPS)
                slope, state = self.slopes(lanes.before[window], lanes.symbol[window], state)
                used += int((lanes.symbol[window] >= 0).sum())
                turn += 1
                for k, g in slope.items():
                    g = np.clip(g, -1, 1)
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(square[k] / (1 - 0.999**turn)) + 1e-8)
        return used


@dataclass
class Model:
    network: Network
    vocabulary: np.ndarray  # sorted hashes of the network's words
    symbols: np.ndarray  # their ids
    common: np.ndarray  # sorted hashes of common words
    counts: np.ndarray  # how often each occurs in the training texts
    tokens: int  # words and ends of documents in the training texts
    distinct: int
    documents: int
    other_tokens: int  # of words outside the vocabulary
    other_distinct: int
    learned: int = 0  # words and ends of documents that the network has learned from in each pass

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.full(len(hashes), OTHER)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, self.symbols[at], OTHER)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word, as a hash, occurs in all texts."""

    def count(batches):
        for block in W.blocks(batches):
            words, n = np.unique(W.split(block.column("text")).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _with_ends(found: list[W.Words], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all documents, each followed by END, and where each begins."""
    size = np.concatenate([np.diff(h.first) for h in found]) + 1
    first = np.concatenate([[0], np.cumsum(size)])
    symbols = np.full(first[-1], END, np.int64)
    inside = np.ones(first[-1], bool)
    inside[first[1:] - 1] = False
    symbols[inside] = model.ids(np.concatenate([h.hashes for h in found]))
    return symbols, first


def _as_symbols(docs: DataFrame, model: Model) -> DataFrame:
    """All texts as `symbols` of 16 bits, each text followed by END; a row holds a block of texts."""
    none = np.zeros(0, np.uint64)
    sent = docs.sparkSession.sparkContext.broadcast(replace(model, common=none, counts=none))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in W.blocks(batches):
            symbols, _ = _with_ends([W.split(block.column("text"))], sent.value)
            yield pa.RecordBatch.from_arrays([pa.array([symbols.astype("<i2").tobytes()], pa.binary())], ["symbols"])

    return docs.select("text").mapInArrow(convert, "symbols binary")


def _learn(texts: DataFrame, model: Model) -> None:
    """One pass over all texts, given as symbols: each task trains on its own, then the weights are averaged by words read."""
    sent = texts.sparkSession.sparkContext.broadcast(model.network)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = copy.deepcopy(sent.value)

        def whole(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            symbols = np.concatenate(found).astype(np.int64)
            return symbols, np.append(0, np.flatnonzero(symbols == END) + 1)

        def blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            found, held = [], 0
            for batch in batches:
                for value in batch.column("symbols"):
                    found.append(np.frombuffer(value.as_buffer(), "<i2"))
                    held += np.count_nonzero(found[-1] != END)
                    if held > HELD_WORDS:
                        yield whole(found)
                        found, held = [], 0
            if found:
                yield whole(found)

        used = network.fit(blocks())
        if used:
            yield weighed(used, used * np.concatenate([v.ravel() for v in network.weights.values()]).astype(np.float64))

    def weighed(used: int, weights: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([used]), pa.array([weights.tobytes()], pa.binary())], ["used", "weights"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, total = 0, 0.0
        for batch in batches:
            for n, weights in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                used, total = used + n, total + np.frombuffer(weights)
        if used:
            yield weighed(used, total)

    schema = "used long, weights binary"
    tasks = max(1, round(model.tokens / TASK_WORDS))
    learned = materialize(texts.repartition(tasks).mapInArrow(learn, schema), "weights")
    # Added up in the executors first: the driver sees the square root of the tasks' weights, one after the other.
    few = math.isqrt(learned.count()) + 1
    total, model.learned = 0.0, 0
    for used, weights in learned.repartition(few).mapInArrow(add, schema).toLocalIterator():
        total = total + np.frombuffer(weights)
        model.learned += used
    at = 0
    for k, v in model.network.weights.items() if model.learned else ():
        model.network.weights[k] = (total[at : at + v.size] / model.learned).astype(np.float32).reshape(v.shape)
        at += v.size


def train(docs: DataFrame, counts: DataFrame) -> Model:
    """Build the model for texts `docs` and their `word_counts` (a stored table).

    Counts and the network's weights come from every text.
    """
    distinct, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    documents = docs.count()
    level = F.floor(F.log2("n") * 8)
    least, held = None, 0
    for at, n in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += n
        if held > COMMON_WORDS:
            break
        least = at
    chosen = counts.where(level >= least) if least is not None else counts.limit(0)
    table = chosen.toArrow()
    common, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(common)
    common, n = common[order], n[order]
    top = np.lexsort((common, -n))[: VOCABULARY - 2]
    by_symbol = np.zeros(VOCABULARY)
    by_symbol[2 : 2 + len(top)] = n[top]
    by_symbol[[END, OTHER]] = documents, tokens - n[top].sum()
    order = np.argsort(common[top])
    model = Model(
        Network(by_symbol), common[top][order], np.arange(2, 2 + len(top))[order], common, n,
        tokens + documents, distinct + 1, documents, int(tokens - n[top].sum()), distinct - len(top),
    )
    texts = materialize(_as_symbols(docs, model), "symbols")
    for _ in range(EPOCHS):
        _learn(texts, model)
    return model


def score(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """Log-probabilities (base 10) of every whole text.

    Returns one row per row: `doc_id`, `n_tokens` (words and one end),
    `n_known` (those seen in training), `base_score` (from add-one word counts)
    and `score` (from the network). A null, empty or blank text is an end
    alone. Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = sent.value, TaskContext.get().partitionId() << 40

        def finish(ids: list[pa.Array], found: list[W.Words]) -> pa.RecordBatch:
            nonlocal row
            symbols, first = _with_ends(found, model)
            hashes = np.concatenate([h.hashes for h in found])
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first) - 1)
            at = np.minimum(np.searchsorted(model.common, hashes), max(0, len(model.common) - 1))
            listed = model.common[at] == hashes if len(model.common) else np.zeros(len(hashes), bool)
            n = np.where(listed, model.counts[at] if len(model.common) else 0, 0)
            weight = np.log10(n + 1.0)
            outside = symbols[np.delete(np.arange(len(symbols)), first[1:] - 1)] == OTHER
            many = len(first) - 1
            rest = ~listed
            size = np.bincount(owner[rest], minlength=many)
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32)), pa.array(hashes[rest].view(np.int64)))
            columns = [
                pa.array(row + np.arange(many)), pa.concat_arrays(ids), pa.array(np.diff(first)),
                pa.array(np.bincount(owner, listed, many).astype(np.int64)),
                pa.array(np.bincount(owner, weight, many), pa.float64()), pa.array(np.bincount(owner[outside], weight[outside], many), pa.float64()),
                pa.array(np.bincount(owner[outside], minlength=many)), pa.array(model.network.score(symbols, first) / np.log(10)), rare,
            ]
            row += many
            return pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "known", "weight", "other_weight", "others", "network", "rare"])

        ids, found, held = [], [], 0
        for block in W.blocks(batches):
            ids.append(block.column("doc_id"))
            found.append(W.split(block.column("text")))
            held += len(found[-1].hashes)
            if held > HELD_WORDS:
                yield finish(ids, found)
                ids, found, held = [], [], 0
        if ids:
            yield finish(ids, found)

    schema = "row long, doc_id long, n_tokens long, known long, weight double, other_weight double, others long, network double, rare array<long>"
    rows = materialize(docs.select("doc_id", "text").mapInArrow(rate, schema))
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_weight"))
    both = rows.drop("rare").join(rare, "row", "left").na.fill(0, ["more", "more_weight"])
    ends = 1 if model.documents else 0
    end_weight = float(np.log10(model.documents + 1))
    scale = float(np.log10(model.tokens + model.distinct + 1))
    other_scale = float(np.log10(model.other_tokens + model.other_distinct + 1))
    return both.select(
        "doc_id", "n_tokens", (F.col("known") + F.col("more") + ends).alias("n_known"),
        (F.col("weight") + F.col("more_weight") + end_weight - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("network") + F.col("other_weight") + F.col("more_weight") - F.col("others") * other_scale).alias("score"),
    )
