"""Toxic passages, scored by a bidirectional gated recurrent network.

A text is read in overlapping windows of words.  A word enters the network
as its own vector beside the mean vector of its letter groups, so unseen
forms of a word are understood by their letters.  Two gated recurrent
layers read the window in either direction, attention pools their states,
and the text's score is that of its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.labelled import Adam, held_out, labelled_sample, sigmoid
from gridloom.llm.texts import blocks, filled, read_texts
from gridloom.llm.tokens import CAPS, hashed_words

#: Words in a window, and words from one window to the next.
WINDOW, STEP = 24, 12
#: Vectors for words and for letter groups (shared by hash), their length, and the length of a state.
WORD_ROWS, GRAM_ROWS, INPUT, STATE = 1 << 16, 1 << 15, 8, 8
#: Labelled documents to learn from, at most.
LEARN_FROM = 8000
#: Windows that go through the network together.
BATCH = 4096


class Reading:
    """Letter words of some texts, as rows of the two tables, and the windows over them."""

    def __init__(self, texts: pa.Array):
        words = hashed_words(texts, with_grams=True)
        letters = words.shapes <= CAPS
        number = np.cumsum(letters) - 1
        self.words = (words.hashes[letters] % np.uint64(WORD_ROWS)).astype(np.int32)
        self.grams = words.grams % GRAM_ROWS
        # Every letter word has a group, and groups come in word order.
        self.gram_words = number[words.gram_words]
        self.first_gram = np.searchsorted(self.gram_words, np.arange(len(self.words) + 1))
        size = np.bincount(words.texts[letters], minlength=len(texts))
        begin = np.cumsum(size) - size
        windows = np.where(size > 0, np.maximum(-(-(size - WINDOW) // STEP), 0) + 1, 0)
        self.texts = np.repeat(np.arange(len(texts)), windows)
        order = np.arange(len(self.texts)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.starts = begin[self.texts] + order * STEP
        self.lengths = np.minimum(size[self.texts] - order * STEP, WINDOW)

    def only(self, rows: np.ndarray) -> Reading:
        """A reading of the given windows alone, each with words of its own."""
        at, filled_places = self.window_words(rows)
        at = at[filled_places]
        counts = np.diff(self.first_gram)[at]
        part = object.__new__(Reading)
        part.words, part.texts, part.lengths = self.words[at], self.texts[rows], self.lengths[rows]
        part.starts = np.cumsum(part.lengths) - part.lengths
        part.first_gram = np.concatenate(([0], np.cumsum(counts)))
        part.gram_words = np.repeat(np.arange(len(at)), counts)
        part.grams = self.grams[np.arange(len(part.gram_words)) + np.repeat(self.first_gram[at] - part.first_gram[:-1], counts)]
        return part

    @staticmethod
    def together(parts: list[Reading]) -> Reading:
        """Several readings as one; their text numbers must already differ."""
        whole, words, grams = object.__new__(Reading), 0, 0
        for part in parts:
            part.starts, part.gram_words, part.first_gram = part.starts + words, part.gram_words + words, part.first_gram + grams
            words, grams = words + len(part.words), grams + len(part.grams)
        for name in ("words", "texts", "lengths", "starts", "gram_words", "grams"):
            setattr(whole, name, np.concatenate([getattr(part, name) for part in parts]))
        whole.first_gram = np.concatenate([part.first_gram[:-1] for part in parts] + [[grams]])
        return whole

    def word_texts(self) -> np.ndarray:
        """Text number of every word."""
        owner = np.zeros(len(self.words), np.int64)
        at, filled_places = self.window_words(np.arange(len(self.starts)))
        owner[at[filled_places]] = np.broadcast_to(self.texts[:, None], at.shape)[filled_places]
        return owner

    def window_words(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers [window, place], and which places are filled."""
        places = np.arange(WINDOW)
        return self.starts[rows, None] + np.minimum(places, self.lengths[rows, None] - 1), places < self.lengths[rows, None]


def _means(table: np.ndarray, reading: Reading) -> np.ndarray:
    """Mean letter-group vector of every word."""
    sums = np.add.reduceat(table[reading.grams], reading.first_gram[:-1], axis=0)
    return sums / np.diff(reading.first_gram)[:, None].astype(np.float32)


class RecurrentNetwork:
    """Weights of the network, its pass over windows, and the slopes for learning."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)

        def random(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        self.words = np.zeros((WORD_ROWS, INPUT), np.float32)  # a word never learnt says nothing; its letters do
        self.grams = rng.normal(0, 0.3, (GRAM_ROWS, INPUT)).astype(np.float32)
        self.w = {"attend": random(2 * STATE, STATE), "ask": random(STATE), "out": random(2 * STATE), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.w |= {f"x{side}": random(2 * INPUT, 3 * STATE), f"h{side}": random(STATE, 3 * STATE), f"c{side}": np.zeros(3 * STATE, np.float32)}
        self.scale, self.shift = 1.0, 0.0

    def _read(self, x: np.ndarray, filled_places: np.ndarray, side: str, notes: list | None) -> np.ndarray:
        """States [place, window, state] of one direction."""
        inputs = x @ self.w["x" + side] + self.w["c" + side]
        state = np.zeros((x.shape[1], STATE), np.float32)
        states = np.empty((WINDOW, *state.shape), np.float32)
        for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
            past = state @ self.w["h" + side]
            gates = 0.5 + 0.5 * np.tanh(0.5 * (inputs[t, :, : 2 * STATE] + past[:, : 2 * STATE]))
            keep, use = gates[:, :STATE], gates[:, STATE:]
            fresh = np.tanh(inputs[t, :, 2 * STATE :] + use * past[:, 2 * STATE :])
            if notes is not None:
                notes.append((t, state, past[:, 2 * STATE :], keep, use, fresh))
            state = np.where(filled_places[t][:, None], fresh + keep * (state - fresh), state)
            states[t] = state
        return states

    def logits(self, x: np.ndarray, filled_places: np.ndarray, notes: dict | None = None) -> np.ndarray:
        """One logit for each window of ``x`` [place, window, input]."""
        sides = {side: [] if notes is not None else None for side in "fb"}
        states = np.concatenate([self._read(x, filled_places, side, sides[side]) for side in "fb"], axis=2)
        asked = np.tanh(states @ self.w["attend"])
        weight = np.where(filled_places, np.exp(np.clip(asked @ self.w["ask"], -20, 20)), 0)
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        if notes is not None:
            notes |= {"sides": sides, "states": states, "asked": asked, "weight": weight, "pooled": pooled}
        return pooled @ self.w["out"] + self.w["bias"]

    def slopes(self, x: np.ndarray, filled_places: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Slopes of the mean log loss for the weights and for the inputs."""
        n: dict = {}
        off = ((sigmoid(self.logits(x, filled_places, n)) - labels) / len(labels)).astype(np.float32)
        g = {"out": n["pooled"].T @ off, "bias": off.sum(keepdims=True)}
        d_pooled = off[:, None] * self.w["out"]
        d_weight = n["states"] @ self.w["out"] * off
        d_ask = n["weight"] * (d_weight - (n["weight"] * d_weight).sum(axis=0))
        g["ask"] = np.einsum("tb,tbs->s", d_ask, n["asked"])
        d_asked = d_ask[:, :, None] * self.w["ask"] * (1 - n["asked"] ** 2)
        g["attend"] = np.einsum("tbi,tbs->is", n["states"], d_asked)
        d_states = n["weight"][:, :, None] * d_pooled + d_asked @ self.w["attend"].T
        d_x = np.zeros_like(x)
        for i, side in enumerate("fb"):
            carried = np.zeros((x.shape[1], STATE), np.float32)
            g |= {f"{k}{side}": np.zeros_like(self.w[f"{k}{side}"]) for k in "xhc"}
            for t, before, past, keep, use, fresh in reversed(n["sides"][side]):
                here = carried + d_states[t][:, i * STATE : (i + 1) * STATE]
                live = here * filled_places[t][:, None]
                d_fresh = live * (1 - keep) * (1 - fresh**2)
                d_in = np.concatenate([live * (before - fresh) * keep * (1 - keep), d_fresh * past * use * (1 - use), d_fresh], axis=1)
                d_past = d_in.copy()
                d_past[:, 2 * STATE :] *= use
                g["x" + side] += x[t].T @ d_in
                g["h" + side] += before.T @ d_past
                g["c" + side] += d_in.sum(axis=0)
                d_x[t] += d_in @ self.w["x" + side].T
                carried = (here - live) + live * keep + d_past @ self.w["h" + side].T
        return g, d_x

    def window_logits(self, reading: Reading, rows: np.ndarray | None = None) -> np.ndarray:
        """Logits of the windows of a reading."""
        rows = np.arange(len(reading.starts)) if rows is None else rows
        if not len(rows):
            return np.empty(0, np.float32)
        letters, out = _means(self.grams, reading), []
        for a in range(0, len(rows), BATCH):
            at, filled_places = reading.window_words(rows[a : a + BATCH])
            at = at.T
            out.append(self.logits(np.concatenate([self.words[reading.words[at]], letters[at]], axis=2), filled_places.T))
        return np.concatenate(out)

    def worst(self, texts: pa.Array) -> np.ndarray:
        """Highest logit of any window of each text; a low one for a text without words."""
        reading = Reading(texts)
        worst = np.full(len(texts), -12.0)
        np.maximum.at(worst, reading.texts, self.window_logits(reading))
        return worst

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """Probability for each text that it is toxic: that of its worst window."""
        return sigmoid(self.scale * self.worst(texts) + self.shift)


class Telling:
    """How much likelier words and letter groups are in toxic texts."""

    def __init__(self):
        self.seen = {name: np.zeros((2, rows)) for name, rows in (("words", WORD_ROWS), ("grams", GRAM_ROWS))}
        self.texts = np.zeros(2)

    def count(self, reading: Reading, toxic: np.ndarray) -> None:
        """Add the texts of a reading, each counted once for all that it holds."""
        owner = reading.word_texts()
        self.texts += np.bincount(toxic.astype(int), minlength=2)
        for name, ids, texts in (("words", reading.words, owner), ("grams", reading.grams, owner[reading.gram_words])):
            pairs = np.unique(ids.astype(np.int64) * len(toxic) + texts)
            np.add.at(self.seen[name], (toxic[pairs % len(toxic)].astype(int), pairs // len(toxic)), 1)

    def windows(self, reading: Reading) -> np.ndarray:
        """For each window, the log odds of its most telling word or letter group."""
        odds = {name: np.log((yes + 0.1) / (self.texts[1] + 1)) - np.log((no + 1) / (self.texts[0] + 1)) for name, (no, yes) in self.seen.items()}
        best = np.maximum(odds["words"][reading.words], np.maximum.reduceat(odds["grams"][reading.grams], reading.first_gram[:-1]))
        at, filled_places = reading.window_words(np.arange(len(reading.starts)))
        return np.where(filled_places, best[at], -np.inf).max(axis=1)


def _in_parts(texts: list[str], letters: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``letters`` each."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= letters or i == len(texts) - 1:
            yield begin, i + 1
            begin, held = i + 1, 0


def _best_windows(scores: np.ndarray, texts: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` highest windows of each text."""
    order = np.lexsort((-scores, texts))
    begins = np.flatnonzero(np.concatenate(([True], np.diff(texts[order]) > 0)))
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return order[rank < most]


def fit_network(texts: list[str], labels: np.ndarray, rounds: int = 3, seed: int = 11) -> RecurrentNetwork:
    """Learn from whole texts with one label each.

    Which window makes a text toxic is not known.  The first round takes
    the window with the most telling word; later rounds take the one that
    the network finds worst among the few most telling, of clean texts too.
    """
    rng, network = np.random.default_rng(seed), RecurrentNetwork(seed)
    toxic = labels.astype(bool)
    learn = rng.random(len(texts)) >= 0.15
    telling, parts, scores = Telling(), [], []
    for a, b in _in_parts(texts):
        telling.count(Reading(pa.array([t if use else "" for t, use in zip(texts[a:b], learn[a:b], strict=True)], pa.string())), toxic[a:b])
    for a, b in _in_parts(texts):  # a few windows of each text are enough to learn from
        whole = Reading(pa.array(texts[a:b], pa.string()))
        if len(whole.starts):
            found = telling.windows(whole)
            rows = np.union1d(_best_windows(found, whole.texts, 4), _best_windows(rng.random(len(found)), whole.texts, 2))
            parts.append(whole.only(rows))
            parts[-1].texts = parts[-1].texts + a
            scores.append(found[rows])
    if not parts:
        return network
    reading, scores = Reading.together(parts), np.concatenate(scores)
    step = Adam(network.w, 0.01)
    squares = {"words": np.zeros(WORD_ROWS, np.float32), "grams": np.zeros(GRAM_ROWS, np.float32)}
    for _ in range(rounds):
        worst = _best_windows(scores, reading.texts, 1)
        rows = worst[learn[reading.texts[worst]]]
        hot = rows[toxic[reading.texts[rows]]]
        clean = np.flatnonzero(learn[reading.texts] & ~toxic[reading.texts])
        rows = np.concatenate([np.repeat(hot, max(1, len(rows) // max(1, 3 * len(hot)))), np.setdiff1d(rows, hot), rng.choice(clean, min(len(clean), len(rows) // 2), replace=False)])
        for _ in range(2):
            rng.shuffle(rows)
            for batch in np.array_split(rows, max(1, len(rows) // 128)):
                at, filled_places = reading.window_words(batch)
                at = at.T
                counts = np.diff(reading.first_gram)[at]
                owner = np.repeat(np.arange(at.size), counts.ravel())
                grams = np.concatenate([reading.grams[a:b] for a, b in zip(reading.first_gram[at.ravel()], reading.first_gram[at.ravel() + 1], strict=True)])
                begins = np.cumsum(counts.ravel()) - counts.ravel()
                letters = np.add.reduceat(network.grams[grams], begins, axis=0).reshape(*at.shape, INPUT) / counts[:, :, None]
                x = np.concatenate([network.words[reading.words[at]], letters.astype(np.float32)], axis=2)
                slopes, d_x = network.slopes(x, filled_places.T, toxic[reading.texts[batch]].astype(np.float32))
                step(slopes)
                d_letters = (d_x[:, :, INPUT:] / counts[:, :, None]).reshape(-1, INPUT)[owner]
                for name, ids, slope in (("words", reading.words[at].ravel(), d_x[:, :, :INPUT].reshape(-1, INPUT)), ("grams", grams, d_letters)):
                    table = getattr(network, name)
                    used, place = np.unique(ids, return_inverse=True)
                    total = np.stack([np.bincount(place, weights=slope[:, d], minlength=len(used)) for d in range(INPUT)], axis=1)
                    squares[name][used] += (total**2).mean(axis=1)
                    table[used] -= (0.1 * total / (np.sqrt(squares[name][used]) + 1e-6)[:, None]).astype(np.float32)
        scores = network.window_logits(reading)
    back = np.flatnonzero(~learn)
    held = [texts[i] for i in back]
    worst = [network.worst(pa.array(held[a:b], pa.string())) for a, b in _in_parts(held)]
    if worst:
        _calibrate(network, np.concatenate(worst), toxic[back])
    return network


def _calibrate(network: RecurrentNetwork, logits: np.ndarray, toxic: np.ndarray) -> None:
    """Scale and shift of the worst window's logit under which the texts held back are likeliest."""
    if 0 < toxic.sum() < len(toxic):
        options = [(a, b) for a in np.geomspace(0.2, 3, 19) for b in np.linspace(-6, 6, 49)]
        network.scale, network.shift = min(options, key=lambda o: np.mean(np.logaddexp(0, o[0] * logits + o[1]) - toxic * (o[0] * logits + o[1])))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = LEARN_FROM) -> RecurrentNetwork | None:
    """A network learnt from about ``most`` labels (doc_id, toxic) at most; none without labels of both kinds."""
    sample = labelled_sample(docs, labels, "toxic", most).toPandas().sort_values(["doc_id"], kind="stable")
    if sample["label"].nunique() < 2:
        return None
    return fit_network(sample["text"].fillna("").to_list(), sample["label"].to_numpy())


def score_toxicity(docs: DataFrame, network: RecurrentNetwork | None) -> DataFrame:
    """doc_id and score for each row of ``docs``; null texts score like empty ones, and all texts 0 without a network."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=2 << 20):
            texts = filled(block.column("text"))
            scores = network.text_scores(texts) if network else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(scores.astype(np.float64))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with a flag for those whose labels were not learnt from."""
    docs = read_texts(spark, root)
    scored = score_toxicity(docs, fit_toxicity(docs, read_texts(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
