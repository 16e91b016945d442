"""Personal data in documents: exact patterns, and a conditional random field for the rest.

Patterns find e-mail addresses, IP addresses, card and phone numbers that are
written in full. A linear-chain conditional random field over word-shape
features adds what they miss, such as phone numbers without a country code.
It is trained on a small table of marked sentences and labels the words that
hold a digit or ``@`` with their two neighbours on each side; all other words
count as outside. Its spans never replace or overlap those of the patterns.

Every search is linear in the length of the text, and whole texts are
searched. Positions count code points, the end excluded. A null text is empty.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optiledger.session import ship_package

KINDS = ("email", "ip", "card", "phone")
LABELS = ("outside", *KINDS)

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # start, kind, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            end = found.end()
            yield start, end


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by start and kind."""
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p) < 256 for p in (x.lstrip("0") or "0" for x in m[0].split("."))):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


# Words with a digit or @, and the words around them.
_HINT = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^ \t\n\v\f\r]+")
_BLANK = re.compile(r"[ \t\n\v\f\r]")
NEIGHBOURS = 2
FEATURES = 1 << 12


def candidate_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words to label, as word positions."""
    run: list[tuple[int, int]] = []
    hint = _HINT.search(text)
    while hint:
        start, before = hint.start(), []
        while start and not _BLANK.match(text, start - 1):
            start -= 1
        at = start
        while at > (run[-1][1] if run else 0) and len(before) < NEIGHBOURS:
            stop = at
            while stop and _BLANK.match(text, stop - 1):
                stop -= 1
            at = stop
            while at and not _BLANK.match(text, at - 1):
                at -= 1
            if stop == at or run and at < run[-1][1]:
                break
            before.append((at, stop))
        if run and (before[-1][0] if before else start) > run[-1][1] + 1 and len(before) == NEIGHBOURS:
            yield run
            run = []
        run += before[::-1]
        word = _WORD.match(text, start)
        run.append(word.span())
        hint = _HINT.search(text, word.end())
        limit, at = hint.start() if hint else len(text), word.end()
        for _ in range(NEIGHBOURS):
            word = _WORD.search(text, at)
            if not word or word.end() > limit:
                break
            run.append(word.span())
            at = word.end()
    if run:
        yield run


def _shape(word: str) -> str:
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", word[:60]))
    return re.sub(r"9{5,}", "9+", shape)


def word_features(words: list[str]) -> list[list[int]]:
    """Hashed features of each word: its shape, length and digits, and its neighbours'."""
    shapes = ["^", "^", *map(_shape, words), "$", "$"]
    lower = ["", "", *(w.lower().strip(".,:;") if w.isalpha() or w[:-1].isalpha() else "9" for w in words), "", ""]
    out = []
    for i, word in enumerate(words, 2):
        digits = sum(c.isdigit() for c in word[:60])
        names = (f"s{shapes[i]}", f"l{min(len(word), 24) // 3}", f"d{min(digits, 16)}", f"p{shapes[i - 1]}",
                 f"n{shapes[i + 1]}", f"P{lower[i - 1]}", f"Q{lower[i - 2]}", f"ps{shapes[i - 1]}|{shapes[i]}",
                 f"sn{shapes[i]}|{shapes[i + 1]}", f"@{'@' in word}{':' in word}{'.' in word}{digits > 0}")
        out.append([zlib.crc32(n.encode()) % FEATURES for n in names])
    return out


class ChainModel:
    """A linear-chain conditional random field over hashed features."""

    def __init__(self, labels: int = len(LABELS)):
        self.emission = np.zeros((FEATURES, labels))
        self.transition = np.zeros((labels, labels))

    def scores(self, sequences: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        """Padded emission scores (step, sequence, label) and lengths."""
        lengths = np.array([len(s) for s in sequences])
        out = np.zeros((lengths.max(), len(sequences), self.emission.shape[1]))
        for i, sequence in enumerate(sequences):
            out[:len(sequence), i] = self.emission[np.array(sequence)].sum(1)
        return out, lengths

    def fit(self, sequences: list[list[list[int]]], labels: list[list[int]], steps: int = 150,
            rate: float = 0.1, penalty: float = 0.01) -> ChainModel:
        """Maximise the penalised conditional likelihood by full gradient steps (Adam)."""
        moments = [np.zeros_like(x) for x in (self.emission, self.emission, self.transition, self.transition)]
        for step in range(1, steps + 1):
            gradients = self._gradient(sequences, labels, penalty)
            for k, (weights, gradient) in enumerate(zip((self.emission, self.transition), gradients)):
                moments[2 * k] = 0.9 * moments[2 * k] + 0.1 * gradient
                moments[2 * k + 1] = 0.99 * moments[2 * k + 1] + 0.01 * gradient ** 2
                weights += rate * moments[2 * k] / (1 - 0.9 ** step) / (
                    np.sqrt(moments[2 * k + 1] / (1 - 0.99 ** step)) + 1e-8)
        return self

    def _gradient(self, sequences, labels, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        emitted, lengths = self.scores(sequences)
        steps, count, width = emitted.shape
        forward, backward = np.zeros_like(emitted), np.zeros_like(emitted)
        forward[0] = emitted[0]
        for t in range(1, steps):
            forward[t] = emitted[t] + np.logaddexp.reduce(forward[t - 1][:, :, None] + self.transition, axis=1)
        for t in range(steps - 2, -1, -1):
            after = np.logaddexp.reduce(self.transition + (emitted[t + 1] + backward[t + 1])[:, None, :], axis=2)
            backward[t] = np.where((t + 1 < lengths)[:, None], after, 0)
        total = np.logaddexp.reduce(forward[lengths - 1, np.arange(count)], axis=1)
        likely = np.exp(forward + backward - total[:, None])
        emission, transition = -penalty * self.emission, -penalty * self.transition
        for i, (sequence, own) in enumerate(zip(sequences, labels)):
            change = np.eye(width)[own] - likely[:len(own), i]
            np.add.at(emission, np.array(sequence), change[:, None, :])
            for t in range(1, len(own)):
                pair = forward[t - 1, i][:, None] + self.transition + (emitted[t, i] + backward[t, i]) - total[i]
                transition[own[t - 1], own[t]] += 1
                transition -= np.exp(pair)
        return emission, transition

    def decode(self, sequences: list[list[list[int]]]) -> list[np.ndarray]:
        """The best labels of each sequence, by Viterbi over batches of similar length."""
        out: list[np.ndarray | None] = [None] * len(sequences)
        order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        while order:
            longest = len(sequences[order[-1]])
            size = max(1, min(len(order), 200_000 // longest))
            batch, order = order[-size:], order[:-size]
            emitted, lengths = self.scores([sequences[i] for i in batch])
            best, back = emitted[0], np.zeros(emitted.shape, np.int8)
            for t in range(1, len(emitted)):
                paths = best[:, :, None] + self.transition
                back[t] = paths.argmax(1)
                best = np.where((t < lengths)[:, None], paths.max(1) + emitted[t], best)
            label = best.argmax(1)
            path = np.zeros(emitted.shape[:2], np.int8)
            for t in range(len(emitted) - 1, -1, -1):
                path[t] = label
                label = np.where((t > 0) & (t < lengths), back[t][np.arange(len(batch)), label], label)
            for k, i in enumerate(batch):
                out[i] = path[:lengths[k], k]
        return out


def read_examples(lines: Iterator[str]) -> Iterator[tuple[list[str], list[int]]]:
    """Words and labels of marked sentences; lines that begin with # are comments."""
    for line in lines:
        if line.strip() and line[0] != "#":
            words, labels, kind = [], [], 0
            for part in re.findall(r"\[(?:email|ip|card|phone) |\]|[^\s\]]+", line):
                if part[0] == "[" and part[1:-1] in LABELS:
                    kind = LABELS.index(part[1:-1])
                elif part == "]":
                    kind = 0
                else:
                    words.append(part)
                    labels.append(kind)
            yield words, labels


def train_model(examples: list[tuple[list[str], list[int]]] | None = None) -> ChainModel:
    """Fit the field to marked sentences, by default those that come with the library."""
    if examples is None:
        text = resources.files("optiledger.llm").joinpath("pii_examples.txt").read_text(encoding="utf-8")
        examples = list(read_examples(iter(text.splitlines())))
    return ChainModel().fit([word_features(words) for words, _ in examples], [labels for _, labels in examples])


def all_spans(texts: list[str], model: ChainModel) -> Iterator[tuple[list[Span], list[Span]]]:
    """The pattern spans of each text, and all its spans."""
    base = [pattern_spans(t) for t in texts]
    runs = [(i, run) for i, t in enumerate(texts) for run in candidate_runs(t)]
    found: dict[int, list[Span]] = {}
    labelled = model.decode([word_features([texts[i][a:b] for a, b in run]) for i, run in runs])
    for (i, run), labels in zip(runs, labelled):
        cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if labels[a]:
                start, end = run[a][0], run[b - 1][1]
                text = texts[i][start:end]
                start, end = start + len(text) - len(text.lstrip(".,;:\"'<[")), end - len(text) + len(text.rstrip(".,;:\"'>]"))
                if start < end and _HINT.search(texts[i], start, end):
                    found.setdefault(i, []).append((start, int(labels[a]) - 1, end))
    for i, own in enumerate(base):
        new = [s for s in found.get(i, ()) if not any(s[0] < b[2] and b[0] < s[2] for b in own)]
        yield own, sorted(own + new)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       model: ChainModel | None = None) -> DataFrame:
    """Spans of personal data in every text.

    Returns ``doc_id``, the numbers of pattern spans ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``, the SHA-256 ``base_sha256`` of the pattern
    spans, and all ``spans`` as kind:start:end, joined by commas.
    """
    spark = df.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(model or train_model())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for base, spans in all_spans(batch.column(1).to_pylist(), model.value):
                kinds = [kind for _, kind, _ in base]
                rows.append((*[kinds.count(k) for k in range(4)], hashlib.sha256(_joined(base).encode()).hexdigest(),
                             _joined(spans)))
            columns = list(zip(*rows)) or [[]] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types)]],
                names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    texts = df.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.mapInArrow(find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                  "base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the documents of a folder."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
