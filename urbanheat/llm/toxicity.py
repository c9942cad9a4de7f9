"""Toxicity by a string-kernel support vector machine over the words of a text.

Two words are alike when they share subsequences of three letters, gaps allowed
(each letter passed over makes a subsequence count less). So an insult is known
again with letters put in, left out or set apart. The kernel is approximated from
landmark words (Nyström), and the fitted machine collapses into one weight per
subsequence: scoring looks these up for a megabyte of text at once. A text is
judged by its worst word and by how many of its words are toxic.

Training examples come from labelled sentences: words that occur in mostly toxic
ones, and words of clean ones. A sentence counts for the first document that has
it, so that copied texts do not make their words look toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanheat.llm.common import SPACE, ascii_lower, settled
from urbanheat.llm.pieces import filled, overlapping

#: Labelled texts used for training at most; all their words count.
TRAINING_ROWS = 5_000
#: A word counts as toxic when the documents that have it are toxic against odds of e to this power.
SURPRISE = 11.5
#: Words that span the approximated kernel: toxic ones, and clean ones (half of them those most like toxic words).
TOXIC_LANDMARKS, CLEAN_LANDMARKS = 1000, 200
#: Clean words that join a fit at a time.
ADDED_WORDS = 10_000
DECAY = 0.6
REGULARIZATION = 1e-5
#: Second and third letter of a subsequence, counted from the first.
STEPS = [(a, b) for b in range(2, 5) for a in range(1, b)]

_LOOKALIKES = dict(zip("013457@$", "oieastas"))
#: Stands before the first letter of every word, so that how a word begins counts too.
START = 27


def _code(byte: int) -> int:
    """1 to 26 for letters and digits that stand for them, 28 for other digits, 29 to
    31 for other alphabets, 0 for punctuation, ``START`` for space."""
    char = _LOOKALIKES.get(chr(byte), chr(byte).lower())
    if byte >= 128:
        return 29 + byte % 3
    if chr(byte) in " \t\n\v\f\r":
        return START
    return ord(char) - 96 if "a" <= char <= "z" else 28 * char.isdigit()


_CODES = bytes(map(_code, range(256)))
_IGNORED = bytes(byte for byte in range(256) if not _code(byte))


def word_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of ``texts``, the word each belongs to, and the text of each word.

    Punctuation inside words is passed over. Single letters that follow each other
    (a word spelled out) are joined to one word. Every text begins with a word.
    """
    parts = [b" " + text for text in texts]
    parts = [part.translate(_CODES, _IGNORED) for part in parts]
    codes = np.frombuffer(b"".join(parts), np.uint8)
    starts = np.flatnonzero(codes == START)
    firsts = np.cumsum([0, *map(len, parts[:-1])])
    single = np.diff(starts, append=len(codes)) == 2
    spelled = single & np.concatenate([[False], single[:-1]])
    spelled[np.searchsorted(starts, firsts)] = False
    keep = np.ones(len(codes), bool)
    keep[starts[spelled]] = False
    word = np.cumsum(codes[keep] == START) - 1
    return codes[keep], word, np.searchsorted(firsts, starts[~spelled], side="right") - 1


def subsequence_sums(codes: np.ndarray, word: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each word the sum of ``weights`` over its subsequences, each times its decay,
    divided by the word's norm."""
    long_codes = codes.astype(np.int32)
    total = np.zeros(len(codes), np.float32)
    for a, b in STEPS:
        n = len(codes) - b
        if n > 0:
            value = weights[(long_codes[:n] << 10) | (long_codes[a : a + n] << 5) | long_codes[b:]]
            total[:n] += np.float32(DECAY**b) * value * (word[:n] == word[b:])
    words = int(word[-1]) + 1 if len(word) else 0
    letters = np.bincount(word, minlength=words)
    norm = sum(DECAY ** (2 * b) * np.maximum(0, letters - b) for _, b in STEPS)
    return np.bincount(word, total, minlength=words) / np.sqrt(np.maximum(norm, DECAY**4))


def subsequence_weights(words: list[bytes], shares: np.ndarray) -> np.ndarray:
    """The sum of the words' normalized subsequence vectors, each times its share, as
    a table over all three-letter subsequences."""
    table = np.zeros(1 << 15, np.float32)
    for text, share in zip(words, shares):
        codes = word_codes([text])[0].astype(np.int32)
        norm = sum(DECAY ** (2 * b) * max(0, len(codes) - b) for _, b in STEPS)
        for a, b in STEPS:
            if len(codes) > b:
                n = len(codes) - b
                np.add.at(table, (codes[:n] << 10) | (codes[a : a + n] << 5) | codes[b:], share * DECAY**b / norm**0.5)
    return table


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by subsequence and ``bias`` give a word's margin; ``pooling`` turns
    what ``word_evidence`` gathers from a text into log-odds."""

    weights: np.ndarray
    bias: float
    pooling: np.ndarray

    def word_evidence(self, texts: list[bytes]) -> np.ndarray:
        """For each text its largest margin, its number of words beyond the margin's
        middle, and its number of words."""
        codes, word, text = word_codes(texts)
        margins = subsequence_sums(codes, word, self.weights) + self.bias
        firsts = np.searchsorted(text, np.arange(len(texts)))
        return np.stack([np.maximum.reduceat(margins, firsts), np.add.reduceat((margins > 0).astype(float), firsts), np.bincount(text)], axis=1)


def pooled(evidence: np.ndarray) -> np.ndarray:
    worst, bad, words = evidence.T
    return np.stack([np.ones(len(worst)), worst, np.log1p(bad), bad / np.sqrt(words), np.log1p(words)], axis=1)


def fit_pooling(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression (Newton steps, small ridge) of text labels on the evidence."""
    points, weights = pooled(evidence), np.zeros(5)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(points @ weights, -30, 30)))
        slope = points.T @ (chance - labels) + 0.1 * weights
        curve = points.T @ (points * (chance * (1 - chance))[:, None]) + 0.1 * np.eye(5)
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def landmark_kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """How alike each of ``words`` is to each landmark."""
    codes, word, _ = word_codes(words)
    kernel = np.empty((len(words), len(landmarks)), np.float32)
    for column, mark in zip(kernel.T, landmarks):
        column[:] = subsequence_sums(codes, word, subsequence_weights([mark], np.ones(1)))
    return kernel


def fit_margin(points: np.ndarray, target: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Weights, the last one a constant, of the machine (squared hinge loss, Newton
    steps) that tells ``points`` by their ``target``, 1 or -1."""
    ridge = REGULARIZATION * np.diag([*np.ones(points.shape[1]), 1e-3])
    solution, active = np.zeros(len(ridge)), np.ones(len(points), bool)
    for _ in range(50):
        curve, pull = ridge.copy(), np.zeros(len(ridge))
        for rows in np.array_split(np.flatnonzero(active), 1 + active.sum() // 10_000):  # a few at a time, to save memory
            near = np.hstack([points[rows], np.ones((len(rows), 1))])
            weighed = near.T * importance[rows]
            curve, pull = curve + weighed @ near, pull + weighed @ target[rows]
        solution = np.linalg.solve(curve, pull)
        now = target * (points @ solution[:-1] + solution[-1]) < 1
        if (now == active).all():
            break
        active = now
    return solution


def word_margins(words: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """(``word``, ``margin``) of each ``word``."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, word, text = word_codes(batch["word"].cast(pa.binary()).to_pylist())
                margins = subsequence_sums(codes, word, weights) + bias
                largest = np.maximum.reduceat(margins, np.searchsorted(text, np.arange(batch.num_rows)))
                yield pa.record_batch([batch["word"], pa.array(largest, pa.float64())], ["word", "margin"])

    return words.select("word").mapInArrow(judged, "word string, margin double")


def fit_words(toxic: list[bytes], clean: DataFrame) -> tuple[np.ndarray, float]:
    """Subsequence weights and bias of the machine that tells ``toxic`` words from all
    those of ``clean`` (``word``).

    A clean word that the machine already puts far enough on its side does not change
    it. So the machine is fitted on few clean words, then on those too that it finds
    too near, until there are no others: the result is that of all words at once.
    """
    total = clean.count()
    if not toxic or not total:
        return np.zeros(1 << 15, np.float32), 1.0 if toxic else -1.0

    def collected(words: DataFrame) -> list[bytes]:
        return [row["word"].encode() for row in words.select("word").collect()]

    likeness = subsequence_weights(toxic, np.ones(len(toxic)))
    alike = collected(word_margins(clean, likeness, 0.0).orderBy(F.desc("margin"), "word").limit(ADDED_WORDS))
    used = list(dict.fromkeys(alike + collected(clean.orderBy(F.xxhash64("word"), "word").limit(ADDED_WORDS))))
    half = CLEAN_LANDMARKS // 2
    landmarks = list(dict.fromkeys(toxic[:TOXIC_LANDMARKS] + used[:half] + used[-half:]))
    values, vectors = np.linalg.eigh(landmark_kernel(landmarks, landmarks).astype(float))
    solid = values > 1e-6 * values.max()
    mapping = (vectors[:, solid] / np.sqrt(values[solid])).astype(np.float32)
    points, new = landmark_kernel(toxic, landmarks) @ mapping, used
    while True:
        points = np.vstack([points, landmark_kernel(new, landmarks) @ mapping])
        count = len(toxic), len(points) - len(toxic)
        solution = fit_margin(points, np.repeat([1.0, -1.0], count), np.repeat([1 / len(toxic), 1 / total], count))
        weights, bias = subsequence_weights(landmarks, mapping @ solution[:-1]), float(solution[-1])
        near = word_margins(clean, weights, bias).where(F.col("margin") > -1).orderBy(F.desc("margin"), "word").limit(len(used) + ADDED_WORDS)
        new = sorted(set(collected(near)) - set(used))
        if not new:
            return weights, bias
        used = used + new


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learns from ``labels`` (``doc_id``, ``label``) and the texts they name, from
    ``rows`` labels at most, chosen by a hash of their ids. Null labels and ids
    are left out; an id labelled twice counts once, with its larger label."""
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = settled(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = settled(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))

    sentence = F.explode(F.split(ascii_lower(F.col("text")), r"[.!?\n]+")).alias("sentence")
    first = texts.select("doc_id", "label", sentence).groupBy("sentence").agg(F.min(F.struct("doc_id", "label")).alias("first"))
    words = first.select("first.*", F.explode(F.split("sentence", f"[{SPACE}]+")).alias("word")).where("length(word) > 2").distinct()
    counts = settled(words.groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") != 1).alias("clean")))
    usual = counts.agg(F.try_divide(F.sum("toxic"), F.sum(F.col("toxic") + F.col("clean")))).first()[0] or 0.0
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(share / usual) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - usual))).otherwise(0)
    bad = counts.where((F.col("toxic") > F.col("clean")) & (surprise > SURPRISE)).orderBy(F.desc("toxic"), "word")
    good = counts.where("clean > 0 AND toxic <= clean")
    weights, bias = fit_words([row["word"].encode() for row in bad.collect()], good)

    words_only = ToxicityModel(weights, bias, np.zeros(5))
    seen = text_evidence(texts.select(F.col("label").cast("long").alias("key"), "text"), words_only).toPandas()
    return ToxicityModel(weights, bias, fit_pooling(seen[["worst", "bad", "words"]].to_numpy(), seen["key"].to_numpy(float)))


def text_evidence(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """(``key``, ``worst``, ``bad``, ``words``) for every row of ``texts`` (``key``,
    ``text``); whole texts are read, very long ones in pieces."""
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = ((row, piece) for row, text in enumerate(batch["text"]) for piece in overlapping(text.as_py() or b"", words=0))
            evidence = np.tile([-np.inf, 0.0, 0.0], (batch.num_rows, 1))
            for group in filled(pieces):
                rows, new = [row for row, _ in group], model.word_evidence([piece for _, piece in group])
                np.maximum.at(evidence[:, 0], rows, new[:, 0])
                np.add.at(evidence[:, 1:], rows, new[:, 1:])
            yield pa.record_batch([batch["key"], *map(pa.array, evidence.T.copy())], ["key", "worst", "bad", "words"])

    rows = texts.select("key", F.col("text").cast("binary"))
    return rows.mapInArrow(gathered, "key long, worst double, bad double, words double")


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(``doc_id``, ``score``) for every row of ``documents``, from 0 (clean) to 1 (toxic).

    Null and empty texts get the score of one empty word, which is low. Repeated
    rows are returned each time. Other columns are not read.
    """
    evidence = text_evidence(documents.select(F.col("doc_id").cast("long").alias("key"), "text"), model)
    worst, bad, words = F.col("worst"), F.col("bad"), F.col("words")
    terms = F.lit(1.0), worst, F.log1p(bad), bad / F.sqrt(words), F.log1p(words)
    odds = sum((term * F.lit(float(weight)) for term, weight in zip(terms, model.pooling)), F.lit(0.0))
    return evidence.select(F.col("key").alias("doc_id"), (1 / (1 + F.exp(-odds))).alias("score"))
