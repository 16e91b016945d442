"""Masked language model scores: how well both neighbours of each word predict it.

A small network sees the two words on either side of a masked word and predicts
it in two steps: first one of 32 groups, then one of the group's 32 codes. The
512 most frequent words have codes of their own. The others share 512 codes by
their hash, and each is as likely within its code as it is frequent in the corpus.
So the neighbours change the probability of every word, however rare. Before
training, the network gives each word its plain frequency; training adds what
the neighbours tell. A document's score is the sum of these log-probabilities
over its words.

Every word of the corpus is counted exactly. The counts stay a distributed table
that is joined to the documents' distinct words; only the most frequent words and
the totals of the codes reach the driver. The network is trained on every document once:
in each round, all tasks train copies on their share of the round's documents
in numpy, and the copies are averaged by the number of words they saw. A
document's round follows a hash of its text, so reruns train on the same data.

A text without words, or a null text, has 0 tokens, a log-likelihood of 0 and a
null mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optiledger.llm.text import COUNTER_BLOCK, hashed_counts, word_hashes
from optiledger.session import ship_package
from optiledger.sources.storage import cut_lineage

GROUPS, MEMBERS = 32, 32
CODES, OWN_CODES = GROUPS * MEMBERS, 512
HIDDEN, REACH = 16, 2
# Sixteenths of the corpus that each training round sees.
ROUNDS = (1, 3, 12)
BATCH = 4096
# Keeps the first steps of training small.
START_SQUARES = 1.0


def word_codes(words: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The code of each word; ``own`` holds the words with their own code, sorted."""
    shared = OWN_CODES + (words >> np.uint64(13)).astype(np.int64) % (CODES - OWN_CODES)
    if len(own) == 0:
        return shared
    at = np.minimum(np.searchsorted(own, words), len(own) - 1)
    return np.where(own[at] == words, at, shared)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n``, its exact number in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words for _, words, _ in word_hashes(batch.column(0))]
            if found:
                words, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities of each column, in place. Columns, as numpy adds up long rows much faster."""
    scores -= scores.max(0)
    np.exp(scores, out=scores)
    scores /= scores.sum(0)
    return scores


class WindowNetwork:
    """Predicts a word's code from those of its neighbours, all parameters in one array."""

    SHAPES = [(CODES + 1, HIDDEN), (2 * REACH, HIDDEN), (HIDDEN, GROUPS), (GROUPS,), (GROUPS, HIDDEN, MEMBERS),
              (GROUPS, MEMBERS)]

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters.astype(np.float32)
        cuts = np.cumsum([int(np.prod(s)) for s in self.SHAPES])[:-1]
        self.words, self.places, self.groups, self.group_bias, self.members, self.member_bias = (
            p.reshape(s) for p, s in zip(np.split(self.parameters, cuts), self.SHAPES))

    @classmethod
    def untrained(cls, totals: np.ndarray) -> WindowNetwork:
        """Gives each code the probability it has by its number of occurrences, whatever the neighbours."""
        r = np.random.default_rng(0)
        network = cls(np.zeros(sum(int(np.prod(s)) for s in cls.SHAPES)))
        network.words[:] = r.normal(0, 0.3, network.words.shape)
        network.places[:] = r.normal(0, 1, network.places.shape)
        totals = np.maximum(totals, 0.5).reshape(GROUPS, MEMBERS)
        network.group_bias[:] = np.log(totals.sum(1) / totals.sum())
        network.member_bias[:] = np.log(totals / totals.sum(1, keepdims=True))
        return network

    def _steps(self, context: np.ndarray, codes: np.ndarray):
        """Neighbours, hidden values and both steps' probabilities, for words sorted by code."""
        near = self.words.take(context, 0)
        hidden = np.tanh(np.einsum("npk,pk->nk", near, self.places))
        first = _softmax(self.groups.T @ hidden.T + self.group_bias[:, None])
        bounds = np.searchsorted(codes, np.arange(GROUPS + 1) * MEMBERS)
        runs = [(g, slice(a, b)) for g, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
        second = np.empty((MEMBERS, len(codes)), np.float32)
        for g, run in runs:
            second[:, run] = self.members[g].T @ hidden[run].T + self.member_bias[g][:, None]
        return near, hidden, first, _softmax(second), runs

    def log_probability(self, context: np.ndarray, codes: np.ndarray) -> np.ndarray:
        out = np.empty(len(codes), np.float32)
        for a in range(0, len(codes), BATCH):
            order = np.argsort(codes[a:a + BATCH]) + a
            wanted, rows = codes[order], np.arange(len(order))
            _, _, first, second, _ = self._steps(context[order], wanted)
            chance = first[wanted // MEMBERS, rows] * second[wanted % MEMBERS, rows]
            out[order] = np.log(np.maximum(chance, np.finfo(np.float32).tiny))
        return out

    def train(self, context: np.ndarray, codes: np.ndarray, squares: np.ndarray, rate: float = 0.2) -> None:
        """One pass of gradient steps, scaled by past squared gradients (Adagrad)."""
        gradient = WindowNetwork(np.zeros_like(self.parameters))
        for a in range(0, len(codes), BATCH):
            order = np.argsort(codes[a:a + BATCH]) + a
            seen, wanted, rows = context[order], codes[order], np.arange(len(order))
            near, hidden, first, second, runs = self._steps(seen, wanted)
            for chances, right in ((first, wanted // MEMBERS), (second, wanted % MEMBERS)):
                np.negative(chances, out=chances)
                chances[right, rows] += 1
            gradient.parameters[:] = 0
            gradient.groups[:], gradient.group_bias[:] = (first @ hidden).T, first.sum(1)
            inner = (self.groups @ first).T
            for g, run in runs:
                error = second[:, run]
                gradient.members[g], gradient.member_bias[g] = (error @ hidden[run]).T, error.sum(1)
                inner[run] += (self.members[g] @ error).T
            inner *= 1 - hidden ** 2
            gradient.places[:] = np.einsum("npk,nk->pk", near, inner)
            seen = np.ascontiguousarray(seen.T).ravel()
            for k in range(HIDDEN):
                gradient.words[:, k] = np.bincount(seen, np.outer(self.places[:, k], inner[:, k]).ravel(), CODES + 1)
            squares += gradient.parameters ** 2
            self.parameters += rate * gradient.parameters / np.sqrt(squares)


def windows(texts: pa.Array, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of a column: each word's row, hash, code and neighbours' codes."""
    for first, words, bounds in word_hashes(texts):
        if len(words) == 0:
            continue
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        at = np.arange(len(words)) + REACH * (row + 1)
        padded = np.full(len(words) + REACH * (len(bounds) + 1), CODES)
        padded[at] = word_codes(words, own)
        near = [i for i in range(-REACH, REACH + 1) if i]
        yield row + first, words, padded[at], np.stack([padded[at + i] for i in near], 1)


def train_network(texts: DataFrame, own_words, totals: np.ndarray) -> WindowNetwork:
    """Train on each text once; ``own_words`` is a broadcast array, ``totals`` counts each code's words."""
    network = WindowNetwork.untrained(totals)
    size = len(network.parameters)
    width = -(-(size + 1) // COUNTER_BLOCK) * COUNTER_BLOCK
    part = F.pmod(F.xxhash64("text"), F.lit(sum(ROUNDS)))
    start = 0
    for share in ROUNDS:
        now = texts.sparkSession.sparkContext.broadcast(network.parameters)

        def learn(batches: Iterator[pa.RecordBatch], now=now) -> np.ndarray:
            own, squares, seen = WindowNetwork(now.value.copy()), np.full(size, START_SQUARES, np.float32), 0
            for batch in batches:
                for _, _, wanted, context in windows(batch.column(0), own_words.value):
                    own.train(context, wanted, squares)
                    seen += len(wanted)
            return np.r_[own.parameters.astype(np.float64) * seen, seen, np.zeros(width - size - 1)]

        total = hashed_counts(texts.where((part >= start) & (part < start + share)), width, learn, np.float64)
        if total[size]:
            network = WindowNetwork(total[:size] / total[size])
        start += share
    return network


def score_texts(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``log_likelihood`` and ``mean_log_likelihood`` of every text."""
    spark = df.sparkSession
    ship_package(spark)
    rows = df.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = rows.select("text")
    counts = cut_lineage(count_words(texts))
    top = counts.orderBy(F.desc("n"), "word").limit(OWN_CODES).collect()
    words, n = np.array([(r.word, r.n) for r in top], np.int64).reshape(-1, 2).T
    words = words.astype(np.uint64)
    order = np.argsort(words)
    own_words = spark.sparkContext.broadcast(words[order])
    sharing = counts.where(~F.col("word").isin([r.word for r in top]))
    totals = np.zeros(CODES)
    totals[:len(n)] = n[order]
    code = OWN_CODES + F.pmod(F.shiftrightunsigned("word", 13), F.lit(CODES - OWN_CODES))
    for r in sharing.groupBy(code.alias("code")).agg(F.sum("n").alias("n")).collect():
        totals[r.code] = r.n
    parameters = spark.sparkContext.broadcast(train_network(texts, own_words, totals).parameters)
    log_totals = np.log(np.maximum(totals, 1))
    log_totals[:OWN_CODES] = 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's distinct words of shared codes, and one row for all its other words."""
        network, own = WindowNetwork(parameters.value), own_words.value
        for batch in batches:
            keys = batch.column(0).to_numpy()
            frequent, total = np.zeros(len(keys), np.int64), np.zeros(len(keys))
            for row, words, wanted, context in windows(batch.column(2), own):
                found = network.log_probability(context, wanted) - log_totals[wanted]
                total += np.bincount(row, found, len(keys))
                rare = wanted >= OWN_CODES
                frequent += np.bincount(row[~rare], minlength=len(keys))
                row, words = row[rare], words[rare]
                order = np.argsort(words)
                order = order[np.argsort(row[order], kind="stable")]
                row, words = row[order], words[order]
                first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (words[1:] != words[:-1])][:len(row)])
                yield _word_rows(keys[row[first]], pa.nulls(len(first), pa.int64()), words[first],
                                 np.diff(first, append=len(row)), np.zeros(len(first)))
            # Words with their own code are not in the joined counts, so any of them can be the key.
            spread = own[keys % len(own)] if len(own) else np.zeros(len(keys), np.uint64)
            yield _word_rows(keys, batch.column(1), spread, frequent, total)

    found = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        score, "row long, doc_id long, word long, times long, score double")
    # A word that occurs once adds log(1), as does one without a partner.
    repeated = sharing.where("n > 1").select("word", F.log("n").alias("log_n"))
    total = F.sum(F.col("score") + F.col("times") * F.coalesce("log_n", F.lit(0.0)))
    return found.join(repeated, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("times").alias("n_tokens"), total.alias("log_likelihood"),
    ).select("doc_id", "n_tokens", "log_likelihood",
             F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")).alias("mean_log_likelihood"))


def _word_rows(keys, doc_ids, words: np.ndarray, times: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys), doc_ids, pa.array(words.view(np.int64)), pa.array(times), pa.array(scores)],
        names=["row", "doc_id", "word", "times", "score"])


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language model scores of the documents of a folder."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
