"""Documents as token ids, packed into matrices for training.

Texts are tokenized, each closed by an end mark, and cut into parts of at most
one matrix row (nothing is dropped). Best-fit-decreasing packing puts the parts,
longest first, into the fullest row that still has room; a segment tree over the
free capacities finds that row. Each task packs its own documents, group by
group, so no token is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-pair vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Tokens that a task packs at once.
GROUP_TOKENS = 4_000_000
PIECE_CHARS = 1 << 16
#: A space between two words, where the split pattern always cuts.
_BETWEEN_WORDS = re.compile(r"(?<=[^\W_]) (?=[^\W_])")

MATRIX = "n_rows int, ids binary, positions binary, segment_ends array<int>, doc_ids array<bigint>, parts array<int>"


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` by row: longest first, each into the row with the least
    free capacity that holds it, else into a new one. No length exceeds ``capacity``."""
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)  # rows by free capacity, summed upwards
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    rows: list[list[int]] = []

    def count(room: int, change: int) -> None:
        node = leaves + room
        while node:
            tree[node] += change
            node >>= 1

    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        node = leaves + lengths[item]
        while node and not tree[node]:
            while node & 1:
                node >>= 1
            node += node > 0
        if node:
            while node < leaves:
                node = 2 * node + (not tree[2 * node])
            room = node - leaves
            row = free[room].pop()
            count(room, -1)
            rows[row].append(item)
        else:
            room, row = capacity, len(rows)
            rows.append([item])
        if room > lengths[item]:
            free[room - lengths[item]].append(row)
            count(room - lengths[item], 1)
    return rows


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters, cut where tokens never span."""
    start = 0
    while start < len(text):
        gap = _BETWEEN_WORDS.search(text, start + size)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def matrices(segments: list[tuple[int | None, int, np.ndarray]], length: int, height: int, pad: int) -> Iterator[tuple]:
    """Packs (doc_id, part, ids) segments into ``MATRIX`` rows of up to ``height`` x ``length`` ids."""
    packed = best_fit([len(ids) for _, _, ids in segments], length)
    for first in range(0, len(packed), height):
        rows = packed[first : first + height]
        ids = np.full((len(rows), length), pad, segments[0][2].dtype)
        positions = np.zeros_like(ids)
        ends, docs, parts = [0], [], []
        for r, row in enumerate(rows):
            at = 0
            for doc, part, own in (segments[i] for i in row):
                ids[r, at : at + len(own)] = own
                positions[r, at : at + len(own)] = np.arange(len(own))
                at += len(own)
                ends.append(r * length + at)
                docs.append(doc)
                parts.append(part)
            if at < length:  # the padding is a segment of its own, of no document
                positions[r, at:] = np.arange(length - at)
                ends.append((r + 1) * length)
                docs.append(None)
                parts.append(None)
        yield len(rows), ids.tobytes(), positions.tobytes(), ends, docs, parts


def pack_documents(
    documents: DataFrame, vocabulary: str | None = None, length: int = 2048, height: int = 64, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) as packed matrices of token ids.

    Each row holds a matrix of ``n_rows`` x ``length`` ids (``ids``, row-major,
    unsigned 16-bit, or 32-bit for vocabularies beyond 65,536), the ``positions``
    of the ids in their segments in the same form, the cumulative lengths of the
    segments over the flattened matrix (``segment_ends``, from 0), and for each
    segment its ``doc_ids`` entry and the number of its part (``parts``, from 0).
    Padding is a segment without document, filled with the end mark.

    ``vocabulary`` is a file of byte-pair ranks; by default the multilingual one
    in the folder that ``TOKENIZER_DIR`` names. The end mark is the id after the
    last rank. Null and empty texts consist of the end mark. Repeated rows are
    packed each time; a null ``doc_id`` stays null (such segments have a part
    number, padding has none). Other columns are not read.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    end = max(ranks.values()) + 1
    kind = np.uint16 if end < 1 << 16 else np.uint32

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        schema = pa.schema([("n_rows", pa.int32()), ("ids", pa.binary()), ("positions", pa.binary()), ("segment_ends", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())), ("parts", pa.list_(pa.int32()))])

        def flushed(segments: list) -> Iterator[pa.RecordBatch]:
            for row in matrices(segments, length, height, end):
                yield pa.record_batch([pa.array([value], field.type) for value, field in zip(row, schema)], schema=schema)

        segments, waiting = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                found = [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(text.as_py() or "")]
                ids = np.concatenate([*found, [end]]).astype(kind)
                segments += [(doc.as_py(), part, ids[at : at + length]) for part, at in enumerate(range(0, len(ids), length))]
                waiting += len(ids)
                if waiting >= group_tokens:
                    yield from flushed(segments)
                    segments, waiting = [], 0
        if segments:
            yield from flushed(segments)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, MATRIX)
