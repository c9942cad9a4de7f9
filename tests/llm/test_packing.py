import os

import numpy as np
import pytest
import tiktoken

from tests.llm.helpers import text
from urbanheat.llm.packing import SPLIT_PATTERN, best_fit, pack_documents, pieces


def test_best_fit_takes_the_fullest_row_that_has_room():
    rng = np.random.default_rng(4)
    for capacity in (1, 7, 64, 100):
        lengths = rng.integers(1, capacity + 1, 300).tolist()
        rows, free = [], []
        for item in sorted(range(300), key=lambda i: -lengths[i]):
            room = min((f for f in free if f >= lengths[item]), default=None)
            if room is None:
                rows.append([item])
                free.append(capacity - lengths[item])
            else:
                free[free.index(room)] -= lengths[item]
        packed = best_fit(lengths, capacity)
        assert sorted(i for row in packed for i in row) == list(range(300))
        assert all(sum(lengths[i] for i in row) <= capacity for row in packed)
        assert sorted(sum(lengths[i] for i in row) for row in packed) == sorted(capacity - f for f in free)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_documents_come_back_whole(spark):
    texts = {1: "Hello world", 2: "", 3: None, 4: text(3000, 1), 5: "é ñ 漢字 <|endoftext|>\n\n  x", 6: "a" * 5000, 7: text(90, 2)}
    rows = [(i, t, "x") for i, t in texts.items()] + [(7, texts[7], "x"), (None, "no id", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    segments = {}
    for m in pack_documents(documents, length=128, height=4, group_tokens=3000).collect():
        ids, positions = np.frombuffer(m["ids"], np.uint16), np.frombuffer(m["positions"], np.uint16)
        assert len(ids) == len(positions) == m["n_rows"] * 128 == m["segment_ends"][-1]
        for doc, part, start, end in zip(m["doc_ids"], m["parts"], m["segment_ends"], m["segment_ends"][1:]):
            assert start // 128 == (end - 1) // 128
            assert positions[start:end].tolist() == list(range(end - start))
            if part is not None:
                segments.setdefault((doc, part), []).append(ids[start:end])
    import base64

    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken", "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    plain = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for doc, value in {**texts, None: "no id"}.items():
        parts = [segments[key][0] for key in sorted(k for k in segments if k[0] == doc)]
        assert np.concatenate(parts).tolist() == [*plain.encode_ordinary(value or ""), max(ranks.values()) + 1]
    assert len(segments[7, 0]) == 2
    assert pack_documents(documents.limit(0)).count() == 0


def test_pieces_join_to_the_text():
    value = text(5000, 3) + "  \n x  y_z " + text(100, 4)
    assert "".join(pieces(value, 1000)) == value and len(list(pieces(value, 1000))) > 10
