"""Language identification with unigram pieces, summed over all segmentations of each word.

The pieces come from a fixed public vocabulary; only their probabilities in each
language are learned, by expectation maximisation.  A word's probability is the sum over
every way to cut it into pieces, which a forward pass over its bytes gives.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import stored
from reelhouse.llm.words import SECTION, word_hashes

VOCABULARY = "piece_bpe_32k.model"
#: Longer pieces are left out, so that a piece is one 64-bit number.
PIECE_BYTES = 8
WORD_BYTES = 48
UNDETERMINED = "und"
LEAST = 1e-5
#: Anything in ASCII but a letter separates words.
TO_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
HAS_LETTER = regex.compile(r"\p{L}")
#: A text goes if it is this much likelier, as a logarithm, to be letter noise than language.
EVIDENCE = 20.0
LONG_WORD = re.compile(rb"([^ ]{%d})(?=[^ ])" % WORD_BYTES)


@dataclass
class Pieces:
    """Vocabulary pieces as numbers, found by a hash table in which a second one takes what collides."""

    numbers: np.ndarray

    def __post_init__(self) -> None:
        self.tables = []
        left = np.arange(len(self.numbers))
        while len(left):
            table = np.full(1 << 18, -1, np.int32)
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.tables))
            slot = (self.numbers[left] * factor) >> np.uint64(46)
            table[slot] = left
            self.tables.append((factor, table))
            left = left[table[slot] != left]

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """The index of each piece, or the number of pieces where there is none."""
        out = np.full(len(numbers), len(self.numbers), np.int32)
        for factor, table in self.tables:
            at = table[(numbers * factor) >> np.uint64(46)]
            same = np.flatnonzero((at >= 0) & (self.numbers[at] == numbers))
            out[same] = at[same]
        return out


def load_pieces(folder: str | None = None) -> Pieces:
    """The short pieces of the vocabulary and all single bytes; a space marks the start of a word."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size()) if not model.is_byte(i)}
    texts |= {bytes([b]) for b in range(1, 256)}
    return Pieces(np.array(sorted(int.from_bytes(t, "big") for t in texts if 0 < len(t) <= PIECE_BYTES), np.uint64))


@dataclass
class Words:
    """Distinct words, longest first, one after another in one line of bytes."""

    starts: np.ndarray
    lengths: np.ndarray
    pieces: np.ndarray

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """For every byte, the summed probability of all segmentations of its word up to there."""
        total = np.zeros((self.pieces.shape[1] + 1, chances.shape[1]))
        total[self.starts] = 1
        for done in range(1, int(self.lengths.max(initial=0)) + 1):
            end = self.starts[:np.searchsorted(-self.lengths, -done, "right")] + done
            for size in range(1, min(done, PIECE_BYTES) + 1):
                total[end] += total[end - size] * chances[self.pieces[size - 1, end - 1]]
        return total

    def backward(self, chances: np.ndarray) -> np.ndarray:
        """For every byte, the summed probability of all segmentations of the rest of its word."""
        total = np.zeros((self.pieces.shape[1] + 1, chances.shape[1]))
        total[self.starts + self.lengths] = 1
        for left in range(1, int(self.lengths.max(initial=0)) + 1):
            active = slice(np.searchsorted(-self.lengths, -left, "right"))
            at = (self.starts + self.lengths)[active] - left
            for size in range(1, min(left, PIECE_BYTES) + 1):
                total[at] += total[at + size] * chances[self.pieces[size - 1, at + size - 1]]
        return total


def distinct_words(texts: list[str | None], pieces: Pieces) -> Iterator[tuple[int, np.ndarray, np.ndarray, Words]]:
    """About one section of text at a time: its first text, where each text's words begin and end, their numbers, and the words."""
    first, size, held = 0, 0, []
    for i, text in enumerate([*texts, None]):
        data = (text or "").lower().encode("utf-8", "ignore").translate(TO_LETTERS)
        if held and (size + len(data) > SECTION or i == len(texts)):
            yield first, *_distinct(held, pieces)
            first, size, held = i, 0, []
        held.append(data)
        size += len(data) + 1


def _distinct(held: list[bytes], pieces: Pieces) -> tuple[np.ndarray, np.ndarray, Words]:
    line = b"\n".join(held)
    if max(map(len, line.split()), default=0) > WORD_BYTES:
        held = [LONG_WORD.sub(rb"\1 ", x) for x in held]
        line = b"\n".join(held)
    hashes, starts = word_hashes(line)
    bounds = np.concatenate([[0], np.searchsorted(starts, np.cumsum([len(x) + 1 for x in held]))])
    _, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    words = sorted(((w, i) for i, w in enumerate(_cut(line, starts[first]))), key=lambda x: -len(x[0]))
    place = np.empty(len(words), np.int64)
    place[[i for _, i in words]] = np.arange(len(words))
    raw = np.frombuffer(b" " + b"  ".join(w for w, _ in words) if words else b"", np.uint8).astype(np.uint64)
    lengths = np.array([len(w) + 1 for w, _ in words], np.int64)
    begin = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]]) if len(words) else lengths
    found, value = np.empty((PIECE_BYTES, len(raw)), np.int32), raw.copy()
    for size in range(PIECE_BYTES):
        if size:
            value[size:] |= raw[:-size] << np.uint64(8 * size)
        found[size] = pieces.find(value)
    return bounds, place[number], Words(begin, lengths, found)


def _cut(line: bytes, starts: np.ndarray) -> list[bytes]:
    """The word that begins at each of ``starts``."""
    return [line[a:a + WORD_BYTES].split(None, 1)[0] for a in starts.tolist()]


def _expected(pieces: Pieces, chances: np.ndarray, languages: list[str]):
    def expected(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, likely, read = np.zeros((len(languages), len(pieces.numbers) + 1)), 0.0, 0.0
        for frame in frames:
            for language, own in frame.groupby("lang"):
                k = languages.index(language)
                chance = chances[:, [k]]
                times = own["n"].to_numpy(np.float64)
                for first, bounds, number, words in distinct_words(own["word"].tolist(), pieces):
                    before, after = words.forward(chance)[:, 0], words.backward(chance)[:, 0]
                    count = np.bincount(number, np.repeat(times[first:first + len(bounds) - 1], np.diff(bounds)), len(words.starts))
                    whole = np.maximum(before[words.starts + words.lengths], 1e-300)
                    likely, read = likely + count @ np.log(whole), read + count @ words.lengths
                    often = count / whole
                    weight = np.repeat(np.append(often, 0), np.append(words.lengths + 1, 0))[:words.pieces.shape[1]]
                    for size in range(1, PIECE_BYTES + 1):
                        end = np.arange(size, words.pieces.shape[1] + 1)
                        found = words.pieces[size - 1, end - 1]
                        share = before[end - size] * chance[found, 0] * after[end] * weight[end - 1]
                        total[k] += np.bincount(found, share, len(total[k]))
        k, piece = np.nonzero(total[:, :-1])
        yield pd.DataFrame({"k": [*k, -1, -1], "piece": [*piece, 0, 1], "n": [*total[k, piece], likely, read]})
    return expected


@dataclass
class LanguageModel:
    """Piece probabilities by language; ``chances`` has a last row of zeros for what is no piece.

    ``typical`` is the log probability per byte of all learned texts, each in its own language.
    """

    languages: list[str]
    prior: np.ndarray
    pieces: Pieces
    chances: np.ndarray
    typical: float

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Each text's language, how sure that is, its log probability in that language and how many bytes of words that covers."""
        scores, size = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for first, bounds, number, words in distinct_words(texts, self.pieces):
            if len(number):
                log = np.log(np.maximum(words.forward(self.chances)[words.starts + words.lengths], 1e-300))
                sums = np.concatenate([np.zeros((1, log.shape[1])), np.cumsum(log[number], 0)])
                scores[first:first + len(bounds) - 1] = sums[bounds[1:]] - sums[bounds[:-1]]
                read = np.concatenate([[0], np.cumsum(words.lengths[number])])
                size[first:first + len(bounds) - 1] = read[bounds[1:]] - read[bounds[:-1]]
        likely = scores.max(1)
        scores += self.prior
        best = scores.argmax(1)
        sure = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)
        has = np.array([bool(t and HAS_LETTER.search(t)) for t in texts], bool)
        return pd.DataFrame({"lang_pred": np.where(has, np.array(self.languages, object)[best], UNDETERMINED),
                             "score": np.where(has, sure, 0.0), "likely": likely, "size": size})

    def noise_limit(self) -> float:
        """The log probability per byte halfway between the learned texts and words of random letters."""
        letters = np.random.default_rng(1).integers(97, 123, (2000, 6), np.uint8)
        noise = self.predict([b" ".join(x.tobytes() for x in letters).decode()]).iloc[0]
        return (noise["likely"] / noise["size"] + self.typical) / 2


def counted_words(docs: DataFrame) -> DataFrame:
    """How often (``n``) each ``word`` stands in all texts of each ``lang``; anything in ASCII but a letter separates words."""
    words = F.explode(F.split(F.lower("text"), r"[\x00-\x60\x7B-\x7F]+")).alias("word")
    return docs.select("lang", words).where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n"))


def learn_languages(docs: DataFrame, rounds: int = 2, vocabulary: str | None = None) -> LanguageModel | None:
    """A model of every language in ``lang``, from all words of all its texts.

    The words are counted first, so that each round takes a distinct word once, however often it occurs.
    The driver gets one number for each piece and language.  None without labelled texts.
    """
    labelled = docs.where("lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages, pieces = sorted(counts), load_pieces(vocabulary)
    words = stored(counted_words(labelled))
    chances = np.full((len(pieces.numbers) + 1, len(languages)), 1 / len(pieces.numbers))
    chances[-1] = 0
    for again in range(rounds + 1):
        found = words.mapInPandas(_expected(pieces, chances, languages), "k int, piece int, n double")
        if again == rounds:
            found = found.where("k < 0")
        sums = found.groupBy("k", "piece").agg(F.sum("n").alias("n")).toPandas()
        total, sums = sums[sums["k"] < 0].set_index("piece")["n"], sums[sums["k"] >= 0]
        if again == rounds:
            break
        counted = np.full((len(pieces.numbers), len(languages)), 0.01)
        counted[sums["piece"], sums["k"]] += sums["n"]
        chances[:-1] = counted / counted.sum(0)
        single = pieces.numbers < 256
        chances[:-1][single] = np.maximum(chances[:-1][single], LEAST)
    typical = total.get(0, 0.0) / total.get(1, 0.0) if total.get(1, 0.0) else float("-inf")
    return LanguageModel(languages, np.log(np.array([counts[k] for k in languages]) / sum(counts.values())), pieces, chances, typical)


def _predicted(model: LanguageModel) -> Column:
    """What the model says about ``text``."""
    @F.pandas_udf("lang_pred string, score double, likely double, size double")
    def predict(text: pd.Series) -> pd.DataFrame:
        return model.predict(text.tolist())
    return predict("text")


def identify_languages(docs: DataFrame, learn_from: Column, vocabulary: str | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the language of each whole text and its probability from 0 to 1.

    Learns from rows of ``docs`` where ``learn_from`` holds and ``lang`` is set;
    predicts from ``text`` alone.  A text that is null or has no letter, or any text if there
    is nothing to learn from, is ``und`` with score 0.  Columns that already have these
    two names are replaced; all others, and repeated rows, stay as they are.
    """
    model = learn_languages(docs.where(learn_from), vocabulary=vocabulary)
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*names, _predicted(model).alias("_found")).select(*names, "_found.lang_pred", "_found.score")


def keep_identified(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` without the texts that are in no language, be they null, without a letter or letter noise.

    Learns from all rows with a ``lang``.  A text is noise if its words are far less likely
    in every learned language than halfway between all labelled texts and random letters; short texts
    give too little evidence for that and stay.  Without any row to learn from, all texts with a letter stay.
    Repeated rows are judged alike, and an empty table stays empty.
    """
    model = learn_languages(docs, vocabulary=vocabulary)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    limit = model.noise_limit()
    language = (F.col("_found.lang_pred") != UNDETERMINED) & (F.col("_found.likely") > limit * F.col("_found.size") - EVIDENCE)
    return docs.select("*", _predicted(model).alias("_found")).where(language).select(*docs.columns)
