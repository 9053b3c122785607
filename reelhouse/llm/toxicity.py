"""Toxicity by a bidirectional gated recurrent network with attention, written in numpy.

A text is read in overlapping windows of terms.  Each term enters by an embedding
of the whole word, if it is in the vocabulary, and by the sum of the embeddings of
its four-character pieces, which also tells unseen forms.  Two gated recurrent
layers run over the window, one in each direction; attention pools their states
into one score.  The score of a text is that of its highest window.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.terms import terms

WINDOW, STEP = 32, 24
WORD_SIZE, STATE, ATTENTION = 8, 8, 8
WORDS, PIECES = 20_000, 1 << 16
#: The network learns from up to this many texts of each class, none above ``LEARN_BYTES``.
LEARN_TEXTS, LEARN_BYTES = 1000, 32_768
#: Words and pieces in fewer of these texts say nothing.
LEAST_TEXTS = 5
#: Each round takes at least ``STEPS`` steps, so that a few texts suffice.
ROUNDS, STEPS, BATCH, RATE = 6, 60, 64, 0.01


class Lexicon(NamedTuple):
    """The distinct terms of some texts and their four-character pieces."""

    hashes: np.ndarray
    pieces: np.ndarray
    starts: np.ndarray  #: where each term's pieces begin


def lexicon(data: bytes, hashes: np.ndarray, starts: np.ndarray) -> Lexicon:
    """Pieces of the terms at ``starts``; the space on either side of a term belongs to its pieces."""
    text = np.frombuffer(b" " + data + b"    ", np.uint8)
    inside = text != 32
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    length = ends[np.searchsorted(ends, starts + 2)] - starts - 1
    count = np.maximum(length - 1, 1)
    first = np.cumsum(count) - count
    at = np.repeat(starts - first, count) + np.arange(count.sum())
    piece = sum(text[at + i].astype(np.uint32) << np.uint32(8 * i) for i in range(4))
    return Lexicon(hashes, (piece * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64), first)


def windows(bounds: np.ndarray, term: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows of ``term`` as columns, filled up with ``blank``, and each one's text; a text without terms has none."""
    n = np.diff(bounds)
    count = np.where(n > 0, np.maximum(-(-(n - (WINDOW - STEP)) // STEP), 1), 0)
    text = np.repeat(np.arange(len(n)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = bounds[text] + number * STEP + np.arange(WINDOW)[:, None]
    return np.where(at < bounds[text + 1], np.append(term, blank)[np.minimum(at, len(term))], blank), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _tanh(x: np.ndarray) -> np.ndarray:
    return 2 / (1 + np.exp(-2 * x)) - 1


@dataclass
class Network:
    """Weights of the network; ``known`` holds the sorted hashes of the vocabulary."""

    known: np.ndarray
    weights: dict[str, np.ndarray]

    def inputs(self, of: Lexicon) -> np.ndarray:
        """The input of every term and, in the last row, of a blank."""
        at = self.places(of)
        out = np.zeros((len(of.hashes) + 1, 2 * WORD_SIZE), np.float32)
        out[:-1, :WORD_SIZE] = self.weights["words"][at]
        if len(at):
            out[:-1, WORD_SIZE:] = np.add.reduceat(self.weights["pieces"][of.pieces], of.starts)
        return out

    def places(self, of: Lexicon) -> np.ndarray:
        """Each term's row among the word embeddings; row 0 is for all unknown ones."""
        at = np.searchsorted(self.known, of.hashes)
        at[at == len(self.known)] = 0
        return np.where(self.known[at] == of.hashes, at + 1, 0)

    def run(self, inputs: np.ndarray, columns: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The score of every window before the sigmoid; ``keep`` takes what learning needs."""
        w, blank = self.weights, len(inputs) - 1
        drive = (inputs @ w["drive"]).reshape(len(inputs), 2, 3 * STATE).transpose(1, 0, 2) + w["offset"]
        state = np.zeros((2, columns.shape[1], STATE), np.float32)
        states = np.empty((WINDOW, *state.shape), np.float32)
        for t in range(WINDOW):
            a = np.stack([drive[0][columns[t]], drive[1][columns[-1 - t]]])
            g = state @ w["recur"]
            gates = _sigmoid(a[..., :2 * STATE] + g[..., :2 * STATE])
            update, reset = gates[..., :STATE], gates[..., STATE:]
            fresh = _tanh(a[..., 2 * STATE:] + reset * g[..., 2 * STATE:])
            if keep is not None:
                keep.append((state, update, reset, fresh, g[..., 2 * STATE:]))
            state = states[t] = fresh + update * (state - fresh)
        both = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
        look = _tanh(both @ w["look"])
        weight = np.where(columns == blank, np.float32(-30), look @ w["heed"])
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, both)
        if keep is not None:
            keep.append((both, look, weight, pooled))
        return pooled @ w["judge"] + w["base"]

    def gradients(self, inputs: np.ndarray, columns: np.ndarray, error: np.ndarray, keep: list) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights and of ``inputs``, from that of the scores and what :meth:`run` kept."""
        w, n = self.weights, columns.shape[1]
        both, look, weight, pooled = keep[-1]
        out = {"judge": pooled.T @ error, "base": error.sum(keepdims=True)}
        back = error[:, None] * w["judge"]
        heed = np.einsum("tnh,nh->tn", both, back)
        heed = weight * (heed - (weight * heed).sum(0))
        out["heed"] = np.einsum("tnk,tn->k", look, heed)
        inner = heed[..., None] * w["heed"] * (1 - look ** 2)
        out["look"] = np.einsum("tnh,tnk->hk", both, inner)
        both = weight[..., None] * back + inner @ w["look"].T
        later, recur = np.zeros((2, n, STATE), np.float32), np.zeros_like(w["recur"])
        drive = np.zeros((2, len(inputs), 3 * STATE), np.float32)
        for t in reversed(range(WINDOW)):
            state, update, reset, fresh, g = keep[t]
            later = later + np.stack([both[t, :, :STATE], both[-1 - t, :, STATE:]])
            new = later * (1 - update) * (1 - fresh ** 2)
            gates = [later * (state - fresh) * update * (1 - update), new * g * reset * (1 - reset)]
            a, g = np.concatenate([*gates, new], axis=2), np.concatenate([*gates, new * reset], axis=2)
            recur += state.transpose(0, 2, 1) @ g
            later = later * update + g @ w["recur"].transpose(0, 2, 1)
            np.add.at(drive[0], columns[t], a[0])
            np.add.at(drive[1], columns[-1 - t], a[1])
        out |= {"recur": recur, "offset": drive.sum(1, keepdims=True)}
        drive = drive.transpose(1, 0, 2).reshape(len(inputs), -1)
        out["drive"] = inputs.T @ drive
        return out, drive @ w["drive"].T

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The toxicity of each whole text from 0 to 1; 0 for one without terms."""
        out = np.zeros(len(texts))
        for part in terms(texts):
            _, first, term = np.unique(part.hashes, return_index=True, return_inverse=True)
            inputs = self.inputs(lexicon(part.data, part.hashes[first], part.starts[first]))
            columns, text = windows(part.bounds, term, len(first))
            for at in range(0, len(text), 4096):
                found = _sigmoid(self.run(inputs, columns[:, at:at + 4096]).astype(float))
                np.maximum.at(out, part.first + text[at:at + 4096], found)
        return out


def _telling(rows: np.ndarray, text: np.ndarray, toxic: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How much more often toxic texts hold each row than others, as a logarithm shrunk for rare rows, and which rows are too rare."""
    held = np.unique(rows * len(toxic) + text)
    row, toxic_text = held // len(toxic), toxic[held % len(toxic)]
    yes, no = np.bincount(row[toxic_text], minlength=size), np.bincount(row[~toxic_text], minlength=size)
    odds = np.log((yes + 0.5) / (toxic.sum() + 1)) - np.log((no + 0.5) / ((~toxic).sum() + 1))
    return odds * (yes + no) / (yes + no + 5), yes + no < LEAST_TEXTS


def train(texts: list[str], toxic: np.ndarray, seed: int = 1) -> Network:
    """A network learned from whole texts with labels.

    In each round a text is judged by its highest window so far, toxic or not.  The
    first column of the embeddings starts from how telling a term or piece is, and
    so does the choice of windows.
    """
    draw = np.random.default_rng(seed)
    parts = list(terms(texts))
    hashes = np.concatenate([p.hashes for p in parts])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.bounds) for p in parts]))])
    shift = np.cumsum([0] + [len(p.data) for p in parts])
    starts = np.concatenate([p.starts + s for p, s in zip(parts, shift)])
    distinct, first, term, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    own = lexicon(b"".join(p.data for p in parts), distinct, starts[first])
    common = np.sort(distinct[np.argsort(-counts, kind="stable")[:WORDS]])

    def normal(*shape: int) -> np.ndarray:
        return (draw.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else shape[0])).astype(np.float32)

    net = Network(common, {
        "words": normal(len(common) + 1, WORD_SIZE) * 0.1, "pieces": normal(PIECES, WORD_SIZE) * 0.1, "drive": normal(2 * WORD_SIZE, 6 * STATE),
        "offset": np.zeros((2, 1, 3 * STATE), np.float32), "recur": normal(2, STATE, 3 * STATE), "look": normal(2 * STATE, ATTENTION),
        "heed": normal(ATTENTION), "judge": normal(2 * STATE), "base": np.zeros(1, np.float32)})
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    place, size = net.places(own), np.diff(np.append(own.starts, len(own.pieces)))
    rare = {}
    net.weights["words"][:, 0], rare["words"] = _telling(place[term], text, toxic, len(common) + 1)
    rare["words"][0] = True
    seen = np.unique(term * len(texts) + text)
    held, of = seen // len(texts), seen % len(texts)
    rows = np.repeat(own.starts[held] - np.cumsum(size[held]) + size[held], size[held]) + np.arange(size[held].sum())
    net.weights["pieces"][:, 0], rare["pieces"] = _telling(own.pieces[rows], np.repeat(of, size[held]), toxic, PIECES)
    for k, rows in rare.items():
        net.weights[k][rows] = 0

    columns, window_text = windows(bounds, term, len(distinct))
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.weights.items()}
    step = 0
    for turn in range(ROUNDS):
        inputs = net.inputs(own)
        scores = (np.concatenate([net.run(inputs, columns[:, a:a + 4096]) for a in range(0, len(window_text), 4096)]) if turn
                  else (inputs[:, 0] + inputs[:, WORD_SIZE])[columns].max(0))
        by_text = np.lexsort((-scores, window_text))
        highest = by_text[np.unique(window_text[by_text], return_index=True)[1]]
        batches = -(-len(highest) // BATCH)
        again = [draw.permutation(highest) for _ in range(-(-STEPS // batches))]
        for chosen in [part for order in again for part in np.array_split(order, batches)]:
            used, local = np.unique(columns[:, chosen], return_inverse=True)
            used, local = used[used < len(distinct)], local.reshape(WINDOW, -1)
            count = size[used]
            begin = np.cumsum(count) - count
            rows = np.repeat(own.starts[used] - begin, count) + np.arange(count.sum())
            batch, keep = Lexicon(distinct[used], own.pieces[rows], begin), []
            inputs = net.inputs(batch)
            error = _sigmoid(net.run(inputs, local, keep)) - toxic[window_text[chosen]]
            change, of_inputs = net.gradients(inputs, local, (error / len(chosen)).astype(np.float32), keep)
            change |= {"words": np.zeros_like(net.weights["words"]), "pieces": np.zeros_like(net.weights["pieces"])}
            np.add.at(change["words"], place[used], of_inputs[:-1, :WORD_SIZE])
            np.add.at(change["pieces"], batch.pieces, np.repeat(of_inputs[:-1, WORD_SIZE:], count, axis=0))
            for k, rows in rare.items():
                change[k][rows] = 0
            step += 1
            for k, (mean, square) in moments.items():
                mean += 0.1 * (change[k] - mean)
                square += 0.001 * (change[k] ** 2 - square)
                net.weights[k] -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-6)
    return net


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` for every row of ``docs``.

    Learns from rows for which ``learn_from`` holds and ``labels`` has one ``toxic`` of 0
    or 1; ids with contradicting labels are left out.  At most ``LEARN_TEXTS`` texts of each class, drawn
    by a hash of their id, and none over ``LEARN_BYTES`` are learned from; every whole text is scored.
    Scores depend on ``text`` alone.  Texts that are null or hold no letter or digit score 0.  Without texts of
    both classes, all others score the share of toxic ones, or 0.
    """
    known = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most")).where("toxic = _most").select("doc_id", "toxic"))
    usable = docs.where(learn_from & F.col("text").isNotNull() & (F.octet_length("text") <= LEARN_BYTES))
    labelled = usable.select("doc_id").join(known, "doc_id")
    drawn = [labelled.where(F.col("toxic") == value).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN_TEXTS) for value in (0, 1)]
    rows = usable.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").orderBy("doc_id", "text").limit(
        2 * LEARN_TEXTS).collect()
    rows = [r for r in rows if any(len(p.hashes) for p in terms([r["text"]]))]
    toxic = np.array([r["toxic"] == 1 for r in rows], bool)
    net = train([r["text"] for r in rows], toxic) if 0 < toxic.sum() < len(toxic) else None
    share = float(toxic.mean()) if len(toxic) else 0.0

    @F.pandas_udf("double")
    def scored(text: pd.Series) -> pd.Series:
        texts = text.tolist()
        if net is None:
            return pd.Series([share if any(len(p.hashes) for p in terms([t])) else 0.0 for t in texts], dtype=float)
        with np.errstate(over="ignore"):
            return pd.Series(net.score(texts), dtype=float)

    return docs.select("doc_id", F.coalesce(~learn_from, F.lit(True)).alias("held_out"), scored("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
