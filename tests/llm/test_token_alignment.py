import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from optiledger.llm.perfect_hash import perfect_hash
from optiledger.llm.token_alignment import FILE_A, FILE_B, align_tokenizers, piece_bytes


def byte_level_symbols():
    """The byte of each character in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@pytest.fixture(scope="module")
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, FILE_B))


def by_hand(text, a, b):
    """Groups of one whole text, found byte by byte."""
    if not text:
        return []
    symbols = byte_level_symbols()
    left = [(i, bytes(symbols[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, piece_bytes(b, i)) for i in b.encode(text)]
    data = (" " + text).encode()
    if any(b"".join(x for _, x in side) != data for side in (left, right)):
        return []
    groups, i, j, end_i, end_j = [([], [])], 0, 0, 0, 0
    while i < len(left) or j < len(right):
        if end_i <= end_j and i < len(left):
            end_i += len(left[i][1])
            groups[-1][0].append(left[i][0])
            i += 1
        else:
            end_j += len(right[j][1])
            groups[-1][1].append(right[j][0])
            j += 1
        if end_i == end_j and groups[-1][1]:
            groups.append(([], []))
    return groups[:-1]


ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "x\n y\t z", "a \n\n b", "\n", "it's <|endoftext|> <s> </s>", "▁ here",
       "é ö ﬁ 汉字 \U0001F600", "one  two　 three", "a\r\nb\r\n", "x" * 30_000, "word " * 20_000, "1234567890 !!! ...", "\x00 \x1c \x1d"]


def test_equals_whole_texts_cut_byte_by_byte(spark, documents, tokenizers):
    rows = [(i, t, "s") for i, t in enumerate(ODD * 2)] + [(None, "a b", "s"), (3, "the same id", "s")]
    got = align_tokenizers(documents(rows, ", n int, key int").repartition(3),
                           *[os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (FILE_A, FILE_B)]).collect()
    groups = [by_hand(t, *tokenizers) for _, t, _ in rows]
    counts = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    want = []
    for (i, _, _), g in zip(rows, groups):
        links = [(a[-1], b[-1]) for a, b in g]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        want.append((i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g),
                     sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
                     hashlib.sha256(text.encode()).hexdigest() if g else ""))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table(documents):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (FILE_A, FILE_B)]
    assert align_tokenizers(documents([]), *files).count() == 0


@pytest.mark.parametrize("n", [0, 1, 50_000])
def test_perfect_hash_numbers_each_key_once(spark, n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 40, n))
    found = perfect_hash(spark.createDataFrame([(int(k),) for k in keys] * 2, "key long"))
    assert sorted(found.slots(keys)) == list(range(len(keys))) and found.count == len(keys)
    assert (found.slots(keys + (1 << 41)) < len(keys)).all()
