"""Ranked word search by sequential reads of impact-sorted lists (NRA).

Texts are reduced once to counts of the words sought. Each task then sorts, for
every word, its documents by what the word adds to their score, and reads the lists
of a query's words from the top in growing portions. What has been read of a
document is its lowest possible score; the next unread entry of each word it has not
shown up under bounds what may follow. Reading goes on until every document that may
belong to the best has its final score, so places and ties are exact. The tasks' best
documents are ranked together at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanheat.llm.common import settled
from urbanheat.llm.pieces import word_lists

#: Bytes of query texts looked up in one pass over the documents.
SLICE_BYTES = 32 << 20
#: Entries first read of each list; every further portion is four times as long.
FIRST_READ = 64

#: Turns bytes into lower case and all ASCII characters but letters and digits into spaces.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of ``text`` (UTF-8) in lists of bounded size: runs of ASCII letters
    and digits and of characters beyond ASCII; A to Z in lower case."""
    return word_lists((text or b"").translate(_TERM_BYTES))


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, wanted: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores: all that may be among the ``wanted`` best of ``size``
    documents and score ``least`` or more, ties included.

    Each of ``lists`` has the documents of one word and what it adds to their
    scores, greatest first.
    """
    low, seen = np.zeros(size, np.int64), np.zeros((len(lists), size), bool)
    unread, read = np.ones(len(lists), np.int64), np.zeros(len(lists), np.int64)
    able, portion = np.arange(size), FIRST_READ
    needed = range(len(lists))
    while True:
        for k in needed:
            documents, gains = lists[k]
            part = slice(read[k], read[k] + portion)
            low[documents[part]] += gains[part]
            seen[k, documents[part]] = True
            read[k] += portion
            unread[k] = gains[read[k]] if read[k] < len(gains) else 0
        if size > wanted:
            least = max(least, np.partition(low, size - wanted)[size - wanted])
        able = able[low[able] + unread.sum() >= least]
        missing = ~seen[:, able]
        possible = low[able] + unread @ missing
        able, missing = able[possible >= least], missing[:, possible >= least]
        needed = np.flatnonzero(missing.any(axis=1) & (unread > 0))
        if not len(needed):
            return able, low[able]
        portion *= 4


def _counted(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(``doc_id``, ``length``, ``terms``, ``counts``): each document's number of terms,
    and how often it has those of ``vocabulary``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for text in batch["text"]:
                length, counts = 0, Counter()
                for words in terms(text.as_py()):
                    length += len(words)
                    counts.update(map(vocabulary.get, words))
                counts.pop(None, None)
                lengths.append(length)
                found.append(counts)
            columns = pa.array(lengths, pa.int64()), *(pa.array(map(list, part), pa.list_(pa.int32())) for part in (found, [c.values() for c in found]))
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "length", "terms", "counts"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(counted, "doc_id long, length long, terms array<int>, counts array<int>")


def _best_of_tasks(documents: DataFrame, items: list[tuple[int, int, bytes]], wanted: int) -> DataFrame:
    """(``item_id``, ``item_key``, ``doc_id``, ``score``): each task's best documents for each of ``items``."""
    queries = [Counter(word for words in terms(text) for word in words) for *_, text in items]
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*queries)))}
    queries = [{vocabulary[word]: times for word, times in query.items()} for query in queries]
    counted = settled(_counted(documents, vocabulary))
    total = counted.where("length > 0").agg(F.count("*").alias("documents"), F.sum("length").alias("terms")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in items]
        for batch in batches:
            size, last = batch.num_rows, np.iinfo(np.int64).max
            ids = batch["doc_id"].fill_null(last).to_numpy()
            norm = np.array([75 + 25 * length * total.documents // (total.terms or 1) for length in batch["length"].to_pylist()], np.int64)
            term, count = (batch[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
            place = np.repeat(np.arange(size), batch["terms"].value_lengths().to_numpy())
            gain = weight[term] * (1_000_000_000 * count // (1000 * count + 12 * norm[place]))
            order = np.lexsort((-gain, term))
            place, gain = place[order], gain[order]
            edges = np.searchsorted(term[order], np.arange(len(vocabulary) + 1))
            for query, held in zip(queries, best):
                lists = [(place[edges[t] : edges[t + 1]], gain[edges[t] : edges[t + 1]] * times) for t, times in query.items() if edges[t] < edges[t + 1]]
                if lists:
                    least = -held[-1][0] if len(held) == wanted else 1
                    found, scores = best_documents(lists, size, wanted, least)
                    held[:] = sorted([*held, *zip((-scores).tolist(), ids[found].tolist())])[:wanted]
        rows = [(item, key, None if doc == np.iinfo(np.int64).max else doc, -score) for (item, key, _), held in zip(items, best) for score, doc in held]
        if rows:
            yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*rows)], ["item_id", "item_key", "doc_id", "score"])

    return counted.mapInArrow(searched, "item_id long, item_key long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, wanted: int = 20) -> DataFrame:
    """(``item_id``, ``rank``, ``doc_id``, ``score``): the ``wanted`` documents that score
    highest for the text of each of ``items``, equal scores by ascending ``doc_id``.

    A term of the item adds to a document's score by its rarity and by how often the
    document has it for its length; terms that the item repeats add as often. Only
    scores above 0 count. Texts without terms and null texts match nothing. Repeated
    documents each take a place, one without an id after its equals. Items that agree
    in id and text are searched once; those that agree in the id alone are ranked
    apart. Other columns are not read.
    """
    queries = items.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.xxhash64("text").alias("item_key"), F.col("text").cast("binary")).distinct()
    slices = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE_BYTES
    found = []
    for number in range(slices):
        own = queries.where(F.pmod("item_key", F.lit(slices)) == number).collect()
        found.append(_best_of_tasks(documents, [(row.item_id, row.item_key, bytes(row.text)) for row in own], wanted))
    order = Window.partitionBy("item_id", "item_key").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= wanted).select("item_id", "rank", "doc_id", "score")
