"""Toxicity classifier: a bidirectional gated recurrent network with attention.

A text is read in overlapping windows of words. A word enters the network as
its own vector, if it is frequent in training, and the sum of vectors of its
character four-grams, so that inflected and unseen forms of an insult are
known too. Two gated recurrent layers read a window in both directions,
attention pools their states, and a text is as toxic as its worst window.

Training is in numpy on a bounded sample. Vectors start from how much more
often a word or four-gram occurs in toxic documents than in others. Labels are
of whole documents, so each round trains on the upper part of a toxic
document's windows only, as the vectors and then the network itself rank them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.arrays import chunks, mix, span_hashes, words
from threadlens.llm.common import small_batches, table
from threadlens.llm.samples import held_out, sample_ids, texts_of

SAMPLE = 1500  # most training documents of each label
FOLDS, HELD_OUT_FOLD = 3, 1
TOXIC_SCORE = 0.7
LENGTH, STRIDE = 32, 24  # words in a window, and between the starts of two
WORD_SIZE, HIDDEN = 12, 8
GRAMS, GRAM = 1 << 15, 4
MIN_DOCS, MAX_WORDS = 3, 20_000
ROUNDS, BATCH, RATE = 6, 256, 0.01


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Windows:
    """The distinct words of a text column and its windows of word numbers (-1: past the end)."""

    def __init__(self, column: pa.Array):
        data, starts, ends, firsts = words(column)
        self.hashes, at, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        # Character four-grams of each distinct word between two marks.
        starts, ends = starts[at], ends[at]
        sizes = ends - starts + 2
        self.gram_word = np.repeat(np.arange(len(at)), np.maximum(sizes - GRAM + 1, 1))
        place = np.arange(len(self.gram_word)) - np.repeat(np.cumsum(np.maximum(sizes - GRAM + 1, 1))
                                                           - np.maximum(sizes - GRAM + 1, 1), np.maximum(sizes - GRAM + 1, 1))
        code = np.zeros(len(place), np.uint64)
        for k in range(GRAM):
            spot = starts[self.gram_word] - 1 + place + k
            inside = (spot >= starts[self.gram_word]) & (spot < ends[self.gram_word])
            char = np.where(inside, data[np.clip(spot, 0, max(len(data) - 1, 0))] if len(data) else 0, 1)
            code = code * np.uint64(257) + char.astype(np.uint64)
        self.grams = (mix(code) % np.uint64(GRAMS)).astype(np.int64)
        # Windows over each text; the last one may be shorter.
        total = np.diff(firsts)
        number = np.where(total > 0, 1 + np.maximum(0, -(-(total - LENGTH) // STRIDE)), 0)
        self.owner = np.repeat(np.arange(len(total)), number)
        begin = firsts[self.owner] + STRIDE * (np.arange(len(self.owner)) - np.repeat(np.cumsum(number) - number, number))
        spots = begin[:, None] + np.arange(LENGTH)
        self.words = np.where(spots < firsts[self.owner + 1][:, None], word[np.minimum(spots, len(word) - 1)] if len(word) else -1, -1)
        self.texts = len(total)


class Network:
    """Weights in ``w``; ``known`` are the sorted hashes of words with a vector of their own."""

    def __init__(self, known: np.ndarray, seed: int = 0):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.known = known
        self.w = {"word": np.zeros((len(known) + 1, WORD_SIZE), np.float32),
                  "gram": draw.normal(0, 0.05, (GRAMS, WORD_SIZE)).astype(np.float32),
                  "attend": np.zeros(2 * HIDDEN, np.float32), "out": normal(2 * HIDDEN), "bias": np.full(1, -1, np.float32)}
        for side in "fb":
            self.w |= {f"in_{side}": normal(WORD_SIZE, 3 * HIDDEN), f"shift_{side}": np.zeros(3 * HIDDEN, np.float32),
                       f"gates_{side}": normal(HIDDEN, 2 * HIDDEN), f"state_{side}": normal(HIDDEN, HIDDEN)}
        self.scale, self.cut = 1.0, 0.0

    def vectors(self, win: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Input vector of each distinct word, and its place among the known words (0: unknown)."""
        at = np.searchsorted(self.known, win.hashes)
        found = self.known[np.minimum(at, len(self.known) - 1)] == win.hashes if len(self.known) else at < 0
        own = np.where(found, at + 1, 0)
        sums = np.zeros((len(own), WORD_SIZE), np.float32)
        if len(own):
            firsts = np.searchsorted(win.gram_word, np.arange(len(own)))
            sums = np.add.reduceat(self.w["gram"][win.grams], firsts, axis=0)
        return self.w["word"][own] + sums, own

    def _read(self, x: np.ndarray, rows: np.ndarray, side: str, trace: list | None) -> np.ndarray:
        """States of one direction, time first. Past the end of a text the state stays."""
        inputs = x @ self.w[f"in_{side}"] + self.w[f"shift_{side}"]
        state = np.zeros((len(rows), HIDDEN), np.float32)
        states = np.zeros((LENGTH, len(rows), HIDDEN), np.float32)
        for t in range(LENGTH) if side == "f" else reversed(range(LENGTH)):
            given = inputs[rows[:, t]]
            live = (rows[:, t] >= 0)[:, None]
            gates = _sigmoid(given[:, :2 * HIDDEN] + state @ self.w[f"gates_{side}"])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            inner = state @ self.w[f"state_{side}"]
            new = np.tanh(given[:, 2 * HIDDEN:] + reset * inner)
            if trace is not None:
                trace.append((t, state, live, update, reset, inner, new))
            state = np.where(live, state + update * (new - state), state)
            states[t] = state
        return states

    def forward(self, x: np.ndarray, rows: np.ndarray, traces: dict | None = None):
        """Logit of each window, with the states and attention behind it."""
        states = np.concatenate([self._read(x, rows, s, None if traces is None else traces.setdefault(s, []))
                                 for s in "fb"], axis=2)
        score = states @ self.w["attend"] + np.where(rows.T >= 0, 0, -1e9).astype(np.float32)
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (share[:, :, None] * states).sum(axis=0)
        return pooled @ self.w["out"] + self.w["bias"], states, share, pooled

    def gradients(self, win: Windows, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss over windows ``rows``, back through time."""
        x, own = self.vectors(win)
        traces: dict = {}
        logit, states, share, pooled = self.forward(x, rows, traces)
        slope = (_sigmoid(logit) - labels) / len(rows)
        grad = {"out": pooled.T @ slope, "bias": slope.sum(keepdims=True)}
        d_pooled = slope[:, None] * self.w["out"]
        d_share = (states * d_pooled).sum(axis=2)
        d_score = share * (d_share - (share * d_share).sum(axis=0))
        grad["attend"] = np.einsum("tb,tbh->h", d_score, states)
        d_states = share[:, :, None] * d_pooled + d_score[:, :, None] * self.w["attend"]
        d_x = np.zeros_like(x)
        for k, side in enumerate("fb"):
            d_inputs = np.zeros((len(x), 3 * HIDDEN), np.float32)
            gates_w, state_w = self.w[f"gates_{side}"], self.w[f"state_{side}"]
            d_gates_w, d_state_w = np.zeros_like(gates_w), np.zeros_like(state_w)
            carry = np.zeros((len(rows), HIDDEN), np.float32)
            for t, state, live, update, reset, inner, new in reversed(traces[side]):
                whole = carry + d_states[t, :, k * HIDDEN:(k + 1) * HIDDEN]
                d = np.where(live, whole, 0)
                d_new = d * update * (1 - new ** 2)
                d_gates = np.concatenate([d * (new - state) * update * (1 - update),
                                          d_new * inner * reset * (1 - reset)], axis=1)
                d_inner = d_new * reset
                carry = np.where(live, d * (1 - update), whole) + d_gates @ gates_w.T + d_inner @ state_w.T
                d_gates_w += state.T @ d_gates
                d_state_w += state.T @ d_inner
                here = live[:, 0]
                np.add.at(d_inputs, rows[here, t], np.concatenate([d_gates, d_new], axis=1)[here])
            grad |= {f"gates_{side}": d_gates_w, f"state_{side}": d_state_w,
                     f"in_{side}": x.T @ d_inputs, f"shift_{side}": d_inputs.sum(axis=0)}
            d_x += d_inputs @ self.w[f"in_{side}"].T
        grad["word"] = np.zeros_like(self.w["word"])
        np.add.at(grad["word"], own, d_x)
        grad["word"][0] = 0
        grad["gram"] = np.zeros_like(self.w["gram"])
        np.add.at(grad["gram"], win.grams, d_x[win.gram_word])
        return grad

    def logits(self, win: Windows) -> np.ndarray:
        """Logit of every window."""
        x, _ = self.vectors(win)
        blocks = [self.forward(x, win.words[i:i + 8192])[0] for i in range(0, len(win.words), 8192)]
        return np.concatenate(blocks) if blocks else np.zeros(0, np.float32)

    def worst(self, win: Windows) -> np.ndarray:
        """Logit of each text's worst window; a text without words has the lowest there is."""
        out = np.full(win.texts, -30, np.float32)
        np.maximum.at(out, win.owner, self.logits(win))
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability from 0 to 1 that each text is toxic."""
        parts = [self.worst(Windows(b.column(0))) for b in chunks(pa.RecordBatch.from_arrays([column], names=["text"]))]
        logit = np.concatenate(parts) if parts else np.zeros(0)
        return 1 / (1 + np.exp(-self.scale * (logit.astype(np.float64) - self.cut)) * (1 - TOXIC_SCORE) / TOXIC_SCORE)


def log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How much more often something occurs in toxic texts, drawn to 0 where counts are small."""
    return np.log((toxic + 2) / (clean * n_toxic / n_clean + 2)).astype(np.float32)


def _subset(win: Windows, rows: np.ndarray) -> tuple[Windows, np.ndarray]:
    """A view of ``win`` with only the words that windows ``rows`` use."""
    used = np.unique(rows[rows >= 0])
    number = np.full(len(win.hashes) + 1, -1)
    number[used] = np.arange(len(used))
    view = object.__new__(Windows)
    view.hashes = win.hashes[used]
    keep = number[win.gram_word] >= 0
    view.gram_word, view.grams = number[win.gram_word[keep]], win.grams[keep]
    return view, number[rows]


def fit(column: pa.Array, toxic: np.ndarray, seed: int = 0) -> Network:
    """Train on texts with labels 0 and 1, then set scale and cut from their scores."""
    win = Windows(column)
    draw = np.random.default_rng(seed)
    n = np.bincount(toxic.astype(int), minlength=2)

    def uses(things: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Toxic and clean texts in which each thing occurs; ``things`` are (text, thing) codes."""
        text, thing = np.divmod(np.unique(things), size)
        return tuple(np.bincount(thing[toxic[text] == value], minlength=size) for value in (1, 0))

    text_word = np.unique((win.owner[:, None] * len(win.hashes) + win.words)[win.words >= 0])
    bad, good = uses(text_word, len(win.hashes))
    frequent = np.argsort(-(bad + good), kind="stable")[:MAX_WORDS]
    frequent = frequent[(bad + good)[frequent] >= MIN_DOCS]
    frequent = frequent[np.argsort(win.hashes[frequent])]
    model = Network(win.hashes[frequent], seed)
    model.w["word"][1:, 0] = log_odds(bad[frequent], good[frequent], *n[::-1])
    first_gram = np.searchsorted(win.gram_word, np.arange(len(win.hashes) + 1))
    texts, held = np.divmod(text_word, len(win.hashes))
    lengths = np.diff(first_gram)[held]
    spots = np.repeat(first_gram[held] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    model.w["gram"][:, 0] = log_odds(*uses(np.repeat(texts, lengths) * GRAMS + win.grams[spots], GRAMS), *n[::-1]) / 2
    first = {k: np.zeros_like(v) for k, v in model.w.items()}
    second = {k: np.zeros_like(v) for k, v in model.w.items()}
    label = toxic[win.owner].astype(np.float32)
    step = 0
    for turn in range(ROUNDS):
        if turn:
            logit = model.logits(win)
        else:
            signs = np.append(model.vectors(win)[0][:, 0], -np.inf)
            logit = signs[win.words].max(axis=1)
        # The upper third of each toxic text's windows, its worst one at least.
        order = np.lexsort((-logit, win.owner))
        firsts = np.searchsorted(win.owner, np.arange(win.texts + 1))
        rank = np.empty(len(label), np.int64)
        rank[order] = np.arange(len(label)) - firsts[win.owner]
        yes = np.flatnonzero((label == 1) & (rank < np.maximum(1, np.diff(firsts)[win.owner] // 3)))
        no = np.flatnonzero(label == 0)  # half of those drawn look worst
        no = np.concatenate([no, no[np.argsort(-logit[no])[:max(1, len(no) // 8)]].repeat(7)])
        for _ in range(min(120, max(20, len(label) // BATCH))):
            step += 1
            rows = np.concatenate([draw.choice(yes, BATCH // 2), draw.choice(no, BATCH // 2)])
            view, numbered = _subset(win, win.words[rows])
            for k, g in model.gradients(view, numbered, label[rows]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                rate = RATE / 4 if k in ("word", "gram") else RATE
                model.w[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)
    worst = model.worst(win)
    low, high = np.quantile(worst[toxic == 0], 0.98), np.quantile(worst[toxic == 1], 0.05)
    model.cut = high - max(0, high - low) / 6  # unseen clean texts score higher than these
    return model


def learn(docs: DataFrame, labels: DataFrame) -> Network | None:
    """Fit on at most ``SAMPLE`` documents of each label outside the held-out fold.

    Without documents of both labels there is no model.
    """
    small_batches(docs.sparkSession)
    train = labels.where(~held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD))
    ids = [sample_ids(train.where(F.col("toxic") == value).select("doc_id", "toxic"), SAMPLE) for value in (0, 1)]
    rows = texts_of(docs, ids[0].unionByName(ids[1])).select("doc_id", "text", "toxic").orderBy("doc_id").toArrow()
    toxic = rows["toxic"].to_numpy()
    if len(np.unique(toxic)) < 2:
        return None
    return fit(rows["text"].combine_chunks(), toxic)


def toxicity_score(model: Network | None, text: Column) -> Column:
    """Probability that a text is toxic; 0 for texts without words and without a model."""
    if model is None:
        return F.lit(0.0)
    held = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(held.value.score(column), pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its toxicity score and whether it was kept from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = learn(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"),
                         toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
