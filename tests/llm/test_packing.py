import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from optiledger.llm.packing import TOKENIZER_FILE, pack_documents, pack_runs, small_batches


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=200))
def test_every_piece_gets_its_own_place(lengths):
    lengths = sorted(lengths)
    notes = pack_runs(np.bincount(lengths, minlength=51), 50)
    used = {}
    for first, pieces, sequence, offset in notes.tolist():
        for i in range(pieces):
            used.setdefault(sequence + i, []).append((offset, lengths[first + i]))
    assert sum(map(len, used.values())) == len(lengths)
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 50
    best = -(-sum(lengths) // 50)
    assert best <= len(used) <= max(best + 1, 11 * best // 9 + 1)


def test_texts_are_encoded_a_few_at_a_time():
    texts = ["a" * 100] * 500 + ["b" * 5000] + [""] * 20
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    parts = list(small_batches([batch, batch.slice(0, 0)], 4000))
    assert max(p.nbytes for p in parts) < 10_000
    assert [t for p in parts for t in p.column(1).to_pylist()] == texts


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_pieces_hold_the_tokenizer_s_ids(documents, tokenizer_path):
    texts = ["It's 12 o'clock, <|endoftext|> ÀÉ ﬁ x y a\x1cb c İI ΑΣ", None, "", " \n", "é long " * 3000,
             "x" * 50_000, "Wait... no., yes.\n5. Ends. <|ENDOFTEXT|>, <|endoftext|>. e\u0301t\u00e9. \u2026. I\u0307 ok,",
             "don't. it's, 's. 'S 3,14 a.b. c,,"] + ["again"] * 300
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(3, "repeated id", "s"), (None, "null id", "s")]
    got = pack_documents(documents(rows, ", length int"), tokenizer_path).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    want = []
    for i, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        want += [(str(i), n, s, min(4096, len(ids) - s), zlib.crc32(ids[s:s + 4096].tobytes()))
                 for n, s in enumerate(range(0, len(ids), 4096))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    assert pack_documents(documents([]), tokenizer_path).count() == 0
