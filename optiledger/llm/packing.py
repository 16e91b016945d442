"""Best-fit packing of tokenised documents into sequences of bounded length.

Documents are tokenised once; only those longer than a sequence are cut. The
pieces are range-sorted by length, which gives each a position and makes
pieces of one length a run. Packing then goes in synchronous rounds: one sweep
over the sorted runs of pieces and of gaps gives every gap the longest piece
that fits it and no tighter gap, pieces and gaps of equal rank are matched one
to one, and the gaps shrink. When nothing fits any more, new sequences open
with the longest pieces left.

Since lengths are whole numbers up to the capacity, a sweep sees at most that
many runs however large the corpus is. Each round notes which positions go to
which sequences, and the pieces look up their place in these notes.

A null text is empty; an empty document is one end token.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optiledger.llm.text import text_buffers
from optiledger.operators.ordering import global_position
from optiledger.session import ship_package
from optiledger.sources.storage import cut_lineage

CAPACITY = 4096
END_TOKEN = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Ends a word in the rank table; words never hold it.
WORD_END = b"\n"
# Text that is encoded at a time, to bound the memory of a task.
ENCODED_BYTES = 2 << 20


class WordEncoder:
    """Token ids of words, for a BPE that marks the last token of a word.

    Words of letters only are encoded together by their merge
    ranks, which takes an eighth of the time; the tokenizer itself does the rest.
    """

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        suffix = model["end_of_word_suffix"]
        special = {t["content"] for t in json.loads(definition)["added_tokens"]}
        # Byte-level vocabularies write each byte as one character.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {}
        for token, i in model["vocab"].items():
            if token not in special:
                whole = token.removesuffix(suffix) or token
                ranks[bytes(map(byte.__getitem__, whole)) + (WORD_END if whole != token else b"")] = i
        self.words = tiktoken.Encoding("words", pat_str=r"[^\n]*\n", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(max(ranks.values()) + 1, bool)
        self.ends_word[[i for token, i in ranks.items() if len(token) > 1 and token.endswith(WORD_END)]] = True

    def encode(self, words: pa.Array) -> pa.Array:
        """The ids of each word as little-endian 32-bit numbers."""
        listed = words.to_numpy(zero_copy_only=False).tolist()
        # The tokenizer lower-cases each letter by itself, so a sigma never takes its final form.
        lower = [w.lower() for w in listed]
        plain = np.array([w.isalpha() and is_normalized("NFC", w) and "Σ" not in v for v, w in zip(listed, lower)], bool)
        ids = self.words.encode_to_numpy("".join(f"{w}\n" for w, p in zip(lower, plain) if p), disallowed_special=())
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        encoded = self.tokenizer.encode_batch_fast([w for w, p in zip(listed, plain) if not p], add_special_tokens=False)
        rest = [np.asarray(e.ids, "<u4") for e in encoded]
        ends = np.r_[0, ends, len(ids) + np.cumsum([len(x) for x in rest], dtype=np.int64)].astype(np.int64) * 4
        data = np.concatenate([ids.astype("<u4"), *rest])
        order = np.argsort(np.argsort(~plain, kind="stable"))
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(data)]).take(pa.array(order))


def encode_texts(encoder: WordEncoder, texts: pa.Array) -> Iterator[bytes]:
    """Token ids of each text as little-endian 32-bit numbers.

    The tokenizer ignores case and never joins words across blanks, nor a
    letter to the signs after it, so each distinct word of a batch is encoded once.
    """
    # Special tokens stay as they are, and none may arise from other text.
    loose = pc.replace_substring_regex(pc.ascii_lower(texts), r"(\pL)([^\s\pL\pM\pN]+)(\s|$)", r"\1 \2\3")
    texts = pc.if_else(pc.match_substring(texts, "<|"), texts, loose)
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    raw, ends = text_buffers(encoder.encode(coded.dictionary).take(coded.indices))
    ends = ends[words.offsets.to_numpy()]
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield raw[a:b].tobytes()


def small_batches(batches: Iterator[pa.RecordBatch], limit: int = ENCODED_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``limit`` bytes; what each took is given back before the next.

    Encoding takes many times the memory of the text, and workers that earlier
    tasks used may still hold theirs.
    """
    for batch in batches:
        rows = max(1, batch.num_rows * limit // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            pa.default_memory_pool().release_unused()
            yield batch.slice(start, rows)


_encoders: dict[int, WordEncoder] = {}


def token_pieces(df: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """Tokenise and cut documents: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``."""
    spark = df.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = np.array([end_token], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _encoders:
            _encoders[key] = WordEncoder(definition.value)
        for batch in small_batches(batches):
            rows = []
            for row, ids in enumerate(encode_texts(_encoders[key], batch.column(1))):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + capacity)]
                    rows.append((row, piece, start, len(part) // 4, zlib.crc32(part)))
            numbers = np.array(rows, dtype=np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(numbers[:, 0])), pa.array(numbers[:, 1].astype(np.int32)),
                 *[pa.array(numbers[:, i]) for i in (2, 3, 4)]],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = df.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_runs(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Pack ``counts[n]`` pieces of each length n, in order of length.

    Returns rows (first position, pieces, first sequence, offset), by
    position: consecutive pieces go to consecutive sequences.
    """
    left = [int(x) for x in counts]
    position = [int(x) for x in np.cumsum(counts) - counts]
    notes: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    sequences = 0

    def place(length: int, pieces: int, sequence: int, offset: int) -> None:
        notes.append((position[length], pieces, sequence, offset))
        position[length] += pieces
        left[length] -= pieces

    while any(left):
        waiting: list[int] = []
        shrunk: dict[int, list[tuple[int, int]]] = defaultdict(list)
        matched = False
        for value in range(1, capacity + 1):
            if left[value]:
                waiting.append(value)
            for sequence, open_ in gaps.get(value, ()):
                while open_ and waiting:
                    length = waiting[-1]
                    pieces = min(open_, left[length])
                    place(length, pieces, sequence, capacity - value)
                    if value > length:
                        shrunk[value - length].append((sequence, pieces))
                    if not left[length]:
                        waiting.pop()
                    sequence, open_, matched = sequence + pieces, open_ - pieces, True
                if open_:
                    shrunk[value].append((sequence, open_))
        gaps = shrunk
        if not matched:
            tokens = sum(n * length for length, n in enumerate(left))
            opening = max(-(-tokens // capacity), sum(left[capacity // 2 + 1:]))
            for length in range(capacity, 0, -1):
                pieces = min(left[length], opening)
                if pieces:
                    place(length, pieces, sequences, 0)
                    gaps.setdefault(capacity - length, []).append((sequences, pieces))
                    sequences, opening = sequences + pieces, opening - pieces
    return np.array(sorted(notes), dtype=np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``."""
    spark = pieces.sparkSession
    ship_package(spark)
    order = [F.asc("length"), F.asc_nulls_last("doc_id"), F.asc("piece")]
    placed = global_position(pieces, order, name="_at", start=0)
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in placed.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    notes = spark.sparkContext.broadcast(pack_runs(counts, capacity))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, _, sequence, offset = notes.value.T
        for batch in batches:
            at = batch.column(batch.num_columns - 1).to_numpy()
            note = np.searchsorted(first, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[note] + at - first[note]), pa.array(offset[note])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = placed.drop("_at").schema.add("sequence_id", "long").add("offset", "long")
    return placed.select(*pieces.columns, "_at").mapInArrow(look_up, schema)


def pack_documents(df: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = cut_lineage(token_pieces(df, tokenizer_path, id_column, text_column, capacity, end_token))
    return pack_pieces(pieces, capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences over the documents of a folder.

    The tokenizer comes from the folder that TOKENIZER_DIR names.
    """
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
