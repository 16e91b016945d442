"""Alignment of two tokenizers over a corpus, with corpus-wide counts of aligned tokens.

Tokenizer A is a byte-level BPE and B a SentencePiece BPE. Both cut the same
bytes, a blank and the text. Offsets where tokens of both end cut them into
groups; the last tokens of a group are linked. Each document gets its token,
group and link counts, a digest of its groups, and what its links are worth in
the whole corpus.

The first pass aligns all documents and adds up the links of each task. The
distinct pairs of ids get numbers by minimal perfect hashing, and vectors of
counts under these numbers are summed in a tree. The second pass aligns the
documents again and looks their links up; a stored key confirms each hit.

Of two linked tokens, one is a suffix of the other. The vocabularies therefore
bound the number of distinct pairs, and with it what is broadcast, whatever
the size of the corpus.

Neither tokenizer joins a letter to a blank after it, so texts are cut there,
and each distinct segment of a batch is aligned once. A text that is null,
empty, or not kept byte for byte by both tokenizers has no tokens. Rows with a
null or repeated id are treated like all others; other columns are not read.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optiledger.llm.perfect_hash import PerfectHash, perfect_hash
from optiledger.llm.text import COUNTER_BLOCK, hashed_counts, text_buffers
from optiledger.session import ship_package
from optiledger.sources.storage import cut_lineage

FILE_A, FILE_B = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
# The split pattern that belongs to the rank file of tokenizer A.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters that are encoded in one call.
CALL_CHARS = 100_000

# Texts where a blank follows white space, or that are empty, are cut more carefully.
_LOOSE = r"^ |^$|[\s\x0b\x1c-\x1f\x{85}\p{Z}] | $"
_OPEN_END = r"^$|[\s\x0b\x1c-\x1f\x{85}\p{Z}]$"
_SEGMENT_ENDS = re.compile(r"(?<=\S)(?= )")


def piece_bytes(model, i: int) -> bytes:
    """What a SentencePiece id stands for in the text."""
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


def segments(texts: pa.Array) -> pa.ListArray:
    """Each text cut before the blanks that follow a letter or sign, without these blanks."""
    texts = pc.fill_null(texts, "")
    loose = pc.match_substring_regex(texts, _LOOSE)
    cut = pc.split_pattern(texts.filter(pc.invert(loose)), " ")
    careful = [[s[1:] for s in _SEGMENT_ENDS.split(" " + t)] if t else [] for t in texts.filter(loose).to_pylist()]
    order = np.argsort(loose.to_numpy(zero_copy_only=False), kind="stable")
    return pa.concat_arrays([cut, pa.array(careful, cut.type)]).take(pa.array(np.argsort(order)))


@dataclass
class Aligned:
    """The distinct segments of a batch, and which of them make up each text."""

    # Tokens of A, tokens of B and groups of each segment.
    sizes: np.ndarray
    # Pairs of linked ids, segment by segment.
    links: np.ndarray
    groups: pa.Array
    segment: np.ndarray
    bounds: np.ndarray


class Aligner:
    """Aligns the tokens of two tokenizers by the bytes they cover."""

    def __init__(self, ranks_a: bytes, model_b: bytes):
        import sentencepiece
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_a.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        self.bytes_a = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        self.bytes_b = pa.array([piece_bytes(self.b, i) for i in range(self.b.vocab_size())], pa.binary())
        self.size_a, self.size_b = (pc.binary_length(x).to_numpy().astype(np.int64) for x in (self.bytes_a, self.bytes_b))
        # How ids are written inside and at the end of a group, for A and then for B.
        self.written = pa.array([f"{i}{mark}" for known, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;"))
                                 for mark in marks for i in range(len(known))])

    def batch(self, texts: pa.Array) -> Aligned:
        """Align a column of texts; those that are not kept byte for byte get no segments."""
        cut = segments(texts)
        bounds = cut.offsets.to_numpy().astype(np.int64)
        coded = cut.flatten().dictionary_encode()
        words, segment = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        # Segments that end in white space are encoded alone.
        alone = pc.match_substring_regex(words, _OPEN_END).to_numpy(zero_copy_only=False)
        joined = np.flatnonzero(~alone)
        chars = np.cumsum(pc.utf8_length(words).to_numpy()[joined].astype(np.int64) + 1) // CALL_CHARS
        calls = [*np.flatnonzero(alone)[:, None], *np.split(joined, np.flatnonzero(np.diff(chars)) + 1)]
        found = [part for c in calls if len(c) for part in self.align(words.take(pa.array(c)))]
        sizes = np.concatenate([np.zeros((3, 0), np.int64), *[f[0] for f in found]], axis=1)
        links = np.concatenate([np.zeros(0, np.int64), *[f[1] for f in found]])
        groups = pa.concat_arrays([pa.array([], pa.large_string()), *[f[2] for f in found]])
        place = np.zeros(len(words), np.int64)
        place[np.concatenate(calls)] = np.arange(len(words))
        segment = place[segment]

        lost = np.r_[0, np.cumsum(sizes[0, segment] < 0)]
        lengths = np.diff(bounds)
        kept = lost[bounds[1:]] == lost[bounds[:-1]]
        return Aligned(sizes, links, groups, segment[np.repeat(kept, lengths)], np.r_[0, np.cumsum(lengths * kept)])

    def align(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """Sizes, links and written groups of segments that are encoded as one text."""
        text = " ".join(words.to_numpy(zero_copy_only=False))
        data = b" " + text.encode()
        a = self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
        b = np.array(self.b.encode(text, num_threads=1) or [self.b.piece_to_id("▁")])
        if any(text_buffers(known.take(pa.array(ids)))[0].tobytes() != data
               for known, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            if len(words) == 1:
                yield np.array([[-1], [0], [0]]), np.zeros(0, np.int64), pa.array([""], pa.large_string())
            else:
                yield from self.align(words[:len(words) // 2])
                yield from self.align(words[len(words) // 2:])
            return
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        word = np.searchsorted(np.cumsum(pc.binary_length(words).to_numpy().astype(np.int64) + 1), cuts)
        sizes = np.stack([np.bincount(word[g], minlength=len(words)) for g in (group_a, group_b, np.arange(len(cuts)))])

        code_a, code_b = a.copy(), b + 2 * len(self.size_a)
        code_a[last_a] += len(self.size_a)
        code_b[last_b] += len(self.size_b)
        codes = np.zeros(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.r_[0, last_b + 1][group_a]] = code_a
        codes[np.arange(len(b)) + last_a[group_b] + 1] = code_b
        written, ends = text_buffers(self.written.take(pa.array(codes)))
        ends = np.r_[0, ends[np.cumsum(sizes[0] + sizes[1])]]
        groups = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(ends), pa.py_buffer(written))
        yield sizes, a[last_a] * len(self.size_b) + b[last_b], groups


_aligners: dict[tuple[int, int], Aligner] = {}


def _aligner(ranks_a: bytes, model_b: bytes) -> Aligner:
    """The worker's aligner for these files, kept between its tasks."""
    key = hash(ranks_a), hash(model_b)
    if key not in _aligners:
        _aligners[key] = Aligner(ranks_a, model_b)
    return _aligners[key]


def _tally(files):
    """The links of each batch: pair of ids and how often it occurs."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            found = aligner.batch(batch.column(1))
            uses = np.repeat(np.bincount(found.segment, minlength=found.sizes.shape[1]), found.sizes[2])
            pairs, at = np.unique(found.links, return_inverse=True)
            counts = np.zeros(len(pairs), np.int64)
            np.add.at(counts, at, uses)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[counts > 0]), pa.array(counts[counts > 0])], names=["key", "n"])
    return tally


@dataclass
class LinkCounts:
    """How often each pair of ids is linked in the corpus."""

    hash: PerfectHash
    keys: np.ndarray
    counts: np.ndarray
    highest: np.ndarray

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The counts of pairs; 0 for those that the corpus does not link."""
        slot = self.hash.slots(pairs)
        return np.where((slot >= 0) & (self.keys[slot] == pairs), self.counts[slot], 0)


def link_counts(tallies: DataFrame, size_b: int) -> LinkCounts:
    """Sum tallies (``key``, ``n``) under the numbers of a minimal perfect hash."""
    found = perfect_hash(tallies)
    slots = max(1, -(-found.count // COUNTER_BLOCK)) * COUNTER_BLOCK
    shared = tallies.sparkSession.sparkContext.broadcast(found)

    def add(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(slots, np.int64)
        for batch in batches:
            np.add.at(total, shared.value.slots(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        return total

    counts = hashed_counts(tallies.select("key", "n"), slots, add)
    # Each key occurs once here, so the sum under its number is the key itself.
    keys = hashed_counts(tallies.select("key", F.col("key").alias("n")).distinct(), slots, add)
    highest = np.zeros(size_b, np.int64)
    np.maximum.at(highest, keys % size_b, counts)
    return LinkCounts(found, keys, counts, highest)


def _look_up(files, known):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, links = _aligner(*files.value), known.value
        for batch in batches:
            found = aligner.batch(batch.column(1))
            counts = links.of(found.links)
            best = counts == links.highest[found.links % len(links.highest)]
            ends = np.r_[0, np.cumsum(found.sizes[2])]
            worth = [np.diff(np.r_[0, np.cumsum(x)][ends]) for x in (best, counts)]
            n_a, n_b, n_groups, n_best, count_sum = (
                pa.array(np.diff(np.r_[0, np.cumsum(x[found.segment])][found.bounds])) for x in (*found.sizes, *worth))
            written, ends = text_buffers(found.groups.take(pa.array(found.segment)))
            ends = ends[found.bounds].tolist()
            digests = [hashlib.sha256(written[i:j - 1]).hexdigest() if i < j else "" for i, j in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), n_a, n_b, n_groups, n_groups, n_best, count_sum, pa.array(digests, pa.string())],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
    return look_up


def align_tokenizers(df: DataFrame, file_a: str, file_b: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """How two tokenizers align on each text, and how common its links are.

    ``file_a`` holds the ranks of the byte-level BPE, ``file_b`` the SentencePiece model.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose count is the highest of their B id), ``count_sum`` and
    ``groups_sha256``.
    """
    spark = df.sparkSession
    ship_package(spark)
    with open(file_a, "rb") as a, open(file_b, "rb") as b:
        contents = a.read(), b.read()
    files = spark.sparkContext.broadcast(contents)
    texts = df.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    tallies = cut_lineage(texts.mapInArrow(_tally(files), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    known = spark.sparkContext.broadcast(link_counts(tallies, len(_aligner(*contents).size_b)))
    return texts.mapInArrow(
        _look_up(files, known), "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
        "count_sum long, groups_sha256 string")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment over the documents of a folder.

    The tokenizers come from the folder that TOKENIZER_DIR names.
    """
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{folder}/documents.parquet"),
                            os.path.join(tokenizers, FILE_A), os.path.join(tokenizers, FILE_B))
