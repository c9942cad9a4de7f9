"""Training documents that contain test items, copied or edited.

Passages are aligned with the items (Smith-Waterman on words), which bears replaced,
added and missing words. The score is the alignment's share of what a verbatim copy
would reach. A copy that reaches a given score must keep a certain number of the
item's word pairs, close together and in place. Only passages that do are aligned,
so none that would reach the score is passed over.

Words are compared by 64-bit hashes, computed with numpy for about a megabyte of
text at once. The test items go to every task, in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanheat.llm.common import broadcast_if_small, settled
from urbanheat.llm.pieces import filled, overlapping

#: Items of fewer words are sought whole.
WHOLE = 5
#: Longer items are aligned in parts of this many words, each half overlapping the next.
PART_WORDS = 64
#: A document is contaminated when an alignment reaches this share of a verbatim copy's score.
SIMILARITY = 0.6
MATCH, MISMATCH, GAP = 1.0, 0.5, 0.5
#: Passages aligned at once, and seeds looked up at once.
ALIGNED, LOOKED_UP = 256, 1 << 20
#: No copy of a part spans more words than this; stretches looked up one after the other overlap by it.
REACH = 256
#: Bytes of test items that one pass over the documents looks for.
SLICE_BYTES = 32_000_000

_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_UNDO = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Letters and digits in lower case, bytes of other alphabets as they are, 0 between words.
_CODES = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b * (b > 127) for b in range(256)], np.uint64)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, one after the other, and the text each is from."""
    codes = _CODES[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    inside = np.concatenate([[False], codes > 0])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * _powers(_BASE, len(codes)), dtype=np.uint64)])
    hashes = (sums[ends] - sums[starts]) * _powers(_UNDO, len(codes) + 1)[starts]
    hashes = (hashes ^ (hashes >> np.uint64(29))) * _STEP
    offsets = np.cumsum([len(text) + 1 for text in texts])
    return hashes ^ (hashes >> np.uint64(32)), np.searchsorted(offsets, starts, side="right")


def gram_hashes(words: np.ndarray, gram: int) -> np.ndarray:
    """Hashes of all runs of ``gram`` words."""
    total = np.zeros(max(0, len(words) - gram + 1), np.uint64)
    for i in range(gram):
        total = total * _BASE + words[i : i + len(total)]
    return total


def alignments(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Score of the best local alignment of each row of ``items`` with that row of
    ``passages``; a verbatim copy scores ``MATCH`` for each word."""
    passages = np.ascontiguousarray(passages.T)
    gaps = (GAP * np.arange(len(passages) + 1, dtype=np.float32))[:, None]
    row = np.zeros((len(passages) + 1, len(items)), np.float32)
    best = np.zeros(len(items), np.float32)
    for word in items.T:
        here = np.maximum(row[:-1] + np.where(passages == word, np.float32(MATCH), np.float32(-MISMATCH)), row[1:] - np.float32(GAP))
        row[1:] = np.maximum(here, 0)
        row[0] = 0
        row = np.maximum.accumulate(row + gaps, axis=0) - gaps
        best = np.maximum(best, row.max(axis=0))
    return best


def seeding(words: int, similarity: float) -> tuple[int, int, int]:
    """Length of the seeds for an item of ``words`` words, how many of them any copy
    keeps that reaches ``similarity``, and how many gaps it may have.

    With m words matched and e edits, m - e / 2 is at least ``similarity`` * ``words``.
    The edits part the matched words into e + 1 runs at most, which hold m - e - 1
    pairs or more; that is least when all words match and the edits are added words.
    Where no pair is certain, single words are the seeds."""
    gaps = int((1 - similarity) * words * MATCH / GAP + 1e-9)
    pairs = words - gaps - 1
    return (2, pairs, gaps) if pairs > 0 else (1, max(1, int(np.ceil(similarity * words - 1e-9))), gaps)


class ItemIndex:
    """One slice of test items, cut into parts, with an index of their seeds."""

    def __init__(self, items: list[tuple[int, bytes]], similarity: float = SIMILARITY):
        self.item, self.words = [], []
        for item, text in items:
            words = word_hashes([text])[0]
            for start in range(0, max(1, len(words) - PART_WORDS // 2), PART_WORDS // 2):
                if len(words):
                    self.item.append(item)
                    self.words.append(words[start : start + PART_WORDS])
        self.size = np.array([len(words) for words in self.words], np.int64)
        self.least = np.where(self.size < WHOLE, 1.0, similarity)
        plans = [seeding(int(size), least) for size, least in zip(self.size, self.least)]
        seed, self.needed, gaps = np.array(plans, np.int64).reshape(-1, 3).T
        #: A copy's matches lie on diagonals (position in the text less place in the item) less than this apart.
        self.stride = gaps + 1
        grams = [gram_hashes(words, int(length)) for words, length in zip(self.words, seed)]
        counts = np.array([len(g) for g in grams], np.int64)
        gram = np.concatenate([*grams, np.zeros(0, np.uint64)])
        part = np.repeat(np.arange(len(grams)), counts)
        place = np.arange(len(gram)) - np.repeat(np.cumsum(counts) - counts, counts)
        self._index(*self._rarer(gram, part, place))
        self.lengths = sorted(set(seed.tolist()))

    def _rarer(self, gram: np.ndarray, part: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The seeds without the commonest of each part: half as many as any copy keeps
        are left out, and as many fewer are needed."""
        _, which, often = np.unique(gram, return_inverse=True, return_counts=True)
        order = np.lexsort((-often[which], part))
        rank = np.arange(len(order)) - np.searchsorted(part, part[order])
        spared = self.needed // 2
        self.needed = self.needed - spared
        kept = order[rank >= spared[part[order]]]
        return gram[kept], part[kept], place[kept]

    def _index(self, gram: np.ndarray, part: np.ndarray, place: np.ndarray) -> None:
        order = np.argsort(gram, kind="stable")
        self.gram, self.part, self.place = gram[order], part[order], place[order]
        self.maybe = np.zeros(1 << 22, bool)  # most seeds of a corpus fail here at the cost of one look
        self.maybe[gram & np.uint64(len(self.maybe) - 1)] = True

    def hits(self, words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions in ``words`` where an indexed seed begins, and its first and last
        (exclusive) entry in the index; in the order of the texts."""
        found = []
        for length in self.lengths:
            grams = gram_hashes(words, length)
            at = np.flatnonzero(self.maybe[grams & np.uint64(len(self.maybe) - 1)] & (text[: len(grams)] == text[length - 1 :][: len(grams)]))
            first, last = (np.searchsorted(self.gram, grams[at], side) for side in ("left", "right"))
            found.append(np.stack([at, first, last])[:, last > first])
        every = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
        return tuple(every[:, np.argsort(every[0], kind="stable")])

    def passages(self, at: np.ndarray, first: np.ndarray, last: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, part, first diagonal) of the passages that have as many seeds of a part
        as a copy must. Each is two strides of diagonals wide and overlaps the next by
        one, so every copy lies wholly in one of them."""
        counts = last - first
        entry = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - first, counts)
        at, part, place = np.repeat(at, counts), self.part[entry], self.place[entry]
        band = (at - place) // self.stride[part]
        seeds = np.stack([np.tile(x, 2) for x in (text[at], part, band, place)])
        seeds[2, len(at) :] -= 1
        seeds = seeds[:, np.lexsort(seeds[::-1])]
        fresh = np.ones(seeds.shape[1], bool)
        fresh[1:] = (seeds[:, 1:] != seeds[:, :-1]).any(axis=0)
        seeds = seeds[:3, fresh]
        begins = np.flatnonzero(np.concatenate([[True], (seeds[:, 1:] != seeds[:, :-1]).any(axis=0)])[: seeds.shape[1]])
        text_of, part, band = seeds[:, begins]
        enough = np.diff(np.append(begins, seeds.shape[1])) >= self.needed[part]
        return text_of[enough], part[enough], (band * self.stride[part])[enough]

    def matches(self, words: np.ndarray, text: np.ndarray) -> dict[tuple[int, int], float]:
        """(text, item): best alignment, for those that reach the similarity sought."""
        best: dict[tuple[int, int], float] = {}
        at, first, last = self.hits(words, text)
        done, begin, end = np.cumsum(last - first), 0, 0
        while end < len(at):
            held = done[begin - 1] if begin else 0
            end = int(max(np.searchsorted(done, held + LOOKED_UP), np.searchsorted(at, at[begin] + 2 * REACH)))
            own = slice(begin, end)
            for number, part, score in self._scores(words, text, *self.passages(at[own], first[own], last[own], text)):
                pair = number, self.item[part]
                best[pair] = max(best.get(pair, 0.0), score)
            if end < len(at):
                begin = int(np.searchsorted(at, at[end] - REACH))
        return best

    def _scores(self, words: np.ndarray, text: np.ndarray, number: np.ndarray, part: np.ndarray, start: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(text, part, similarity) of the passages that reach the similarity sought."""
        order = np.argsort(self.size[part], kind="stable")  # items of like size are aligned together
        for low in range(0, len(order), ALIGNED):
            own = order[low : low + ALIGNED]
            size, width = self.size[part[own]], (self.size + 2 * self.stride)[part[own]]
            items = np.zeros((len(own), size.max()), np.uint64)
            for row, p in zip(items, part[own]):
                row[: self.size[p]] = self.words[p]
            where = start[own, None] + np.arange(width.max())
            inside = np.clip(where, 0, len(words) - 1)
            passages = np.where((where == inside) & (text[inside] == number[own, None]), words[inside], np.uint64(1))
            least = self.least[part[own]]
            shared = sum((passages == word[:, None]).any(axis=1).astype(np.int64) for word in items.T)
            able = np.flatnonzero(shared / size >= least)  # no alignment matches more words than are there
            scores = alignments(items[able], passages[able]) / (MATCH * size[able])
            for k, score in zip(able, scores):
                if score >= least[k]:
                    yield int(number[own[k]]), int(part[own[k]]), float(score)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int | None, int, bytes]]]:
    rows = ((doc.as_py(), key.as_py(), text.as_py() or b"") for batch in batches for doc, key, text in zip(*batch.columns))
    return filled((doc, key, piece) for doc, key, text in rows for piece in overlapping(text))


def contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(``doc_id``, ``text_key``, ``item_id``, ``similarity``) for each document and
    test item whose alignment reaches ``similarity``; clean documents have no row.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. ``text_key`` is the 64-bit hash of the text, which tells apart rows
    that share an id. Case and punctuation (ASCII) do not count. Items of fewer
    than five words are sought whole; items and texts without words match nothing.
    Repeated rows give one row. Other columns are not read.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    slices = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE_BYTES
    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))
    found = []
    for number in range(slices):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == number)
        tests = ItemIndex([(r["item_id"], bytes(r["text"])) for r in own.collect()], similarity)

        def aligned(batches: Iterator[pa.RecordBatch], tests=tests) -> Iterator[pa.RecordBatch]:
            for group in _texts(batches):
                best = tests.matches(*word_hashes([text for *_, text in group]))
                hits = [(*group[text][:2], item, score) for (text, item), score in best.items()]
                columns = zip(*hits) if hits else ([], [], [], [])
                types = pa.int64(), pa.int64(), pa.int64(), pa.float64()
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "text_key", "item_id", "similarity"])

        found.append(rows.mapInArrow(aligned, "doc_id long, text_key long, item_id long, similarity double"))
    every = reduce(DataFrame.unionByName, found)
    return every.groupBy("doc_id", "text_key", "item_id").agg(F.max("similarity").alias("similarity"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` without those that contain a test item; all columns are kept."""
    bad = settled(contaminated(documents, benchmark, similarity).select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key")).distinct())
    keyed = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"), F.col("doc_id").cast("long").alias("id"))
    same = F.col("id").eqNullSafe(F.col("bad_id")) & (F.col("text_key") == F.col("bad_key"))
    return keyed.join(broadcast_if_small(bad), same, "left_anti").select("row.*")
