"""Similarity join on word shingles: documents linked by Jaccard similarity, and their groups.

Two documents link when 100 * |A and B| >= percent * |A or B| over their sets
of distinct word shingles. Each set is ordered rare-first, by a corpus-wide
count of hashed shingles; linked sets then share a shingle among their first
|A| - ceil(percent * |A| / 100) + 1. Only these prefixes are joined. A pair
that meets must also pass

* the length filter: the smaller set is large enough,
* the positional filter: enough shingles follow the first shared one,
* the suffix filter: the sets' 512-bit parities, whose differing bits never
  outnumber the differing shingles, allow the overlap,

and is then verified once on the whole sets.

Equal sets are joined as one. Large groups of similar documents would still
make pairs without end, so the join runs twice: first every document is
verified only against its closest partner under each shared shingle, which
connects most of a group; then all pairs are that still lie in different
components. No link between components is lost, and none inside one is needed.

A null text has no words; texts without words are linked with nothing. Rows
with a null id are returned but link nothing. Shorter texts than one shingle
count as one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optiledger.llm.components import connected_components
from optiledger.llm.text import hashed_counts, mix, shingles, word_hashes
from optiledger.session import ship_package
from optiledger.sources.storage import cut_lineage

COUNT_SLOTS = 1 << 18
FILTER_SLOTS = 1 << 18
PARITY_WORDS = 8
# Shingles shared by more documents than this are compared block by block.
BLOCK = 1024


def document_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted shingle hashes of each text that has words."""
    for first, words, bounds in word_hashes(texts):
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()), first):
            if b > a:
                yield i, shingles(words[a:b], size)


def set_key(own: np.ndarray) -> int:
    """A 64-bit fingerprint of a whole set."""
    total = np.add.reduce(own, keepdims=True) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(len(own))
    return int(mix(total + np.bitwise_xor.reduce(mix(own), keepdims=True)).view(np.int64)[0])


def parity(own: np.ndarray) -> bytes:
    """512 bits, each the parity of the shingles that hash to it."""
    bits = np.bincount((own >> np.uint64(7)).astype(np.int64) & 511, minlength=512) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def prefix_length(n: int, percent: int) -> int:
    return n - (percent * n + 99) // 100 + 1


def rare_first_prefix(own: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set in the order of corpus count, then hash."""
    count = counts[(own >> np.uint64(20)).astype(np.int64) & (len(counts) - 1)]
    return own[np.lexsort((own, count))[:prefix_length(len(own), percent)]]


def least_overlap(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """The smallest intersection with which sets of n and m shingles link."""
    return -(-percent * (n + m) // (100 + percent))


def _fingerprints(size: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            n, node, bits = np.zeros(rows, np.int64), np.zeros(rows, np.int64), [None] * rows
            for i, own in document_sets(batch.column(1), size):
                n[i], node[i], bits[i] = len(own), set_key(own), parity(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:], pa.array(n), pa.array(node, mask=n == 0), pa.array(bits, pa.binary())],
                names=["doc_id", *batch.schema.names[2:], "n", "node", "parity"])
    return build


def _count(size: int, slots: int):
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(slots, np.int64)
        for batch in batches:
            for _, own in document_sets(batch.column(1), size):
                np.add.at(total, (own >> np.uint64(20)).astype(np.int64) & (slots - 1), 1)
        return total
    return count


def _prefixes(size: int, percent: int, counts):
    """Postings (token, node, n, position) of each distinct set of a task."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            parts, nodes, sizes = [], [], []
            for _, own in document_sets(batch.column(1), size):
                node = set_key(own)
                if node not in seen:
                    seen.add(node)
                    parts.append(rare_first_prefix(own, counts.value, percent))
                    nodes.append(node)
                    sizes.append(len(own))
            if parts:
                lengths = np.array([len(p) for p in parts])
                position = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(parts).view(np.int64)), pa.array(np.repeat(np.array(nodes), lengths)),
                     pa.array(np.repeat(np.array(sizes), lengths).astype(np.int32)), pa.array(position.astype(np.int32))],
                    names=["token", "node", "n", "position"])
    return build


def _by_token(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[tuple[np.ndarray, pa.RecordBatch, bool]]:
    """Regroup sorted rows so that small groups of a token stay whole and long ones come in blocks.

    The last value tells whether the last token may go on.
    """
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        if batch.num_rows == 0:
            continue
        token = batch.column(0).to_numpy()
        cut = int(np.argmax(token == token[-1]))
        more = batch.num_rows - cut > block
        if more:
            cut += (batch.num_rows - cut) // block * block
        if cut:
            yield token[:cut], batch.slice(0, cut), more
        rest = batch.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest.column(0).to_numpy(), rest, False


def _shared(block: int):
    """Drop repeated postings, and tokens that only one set holds."""
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for token, batch, more in _by_token(batches, block):
            node = batch.column(1).to_numpy()
            new = np.r_[(token[0], node[0]) != before, (np.diff(token) != 0) | (np.diff(node) != 0)]
            held = before is not None and before[0] == token[0]
            before = (token[-1], node[-1])
            batch, token = batch.filter(pa.array(new)), token[new]
            if len(token):
                same = np.diff(token) == 0
                yield batch.filter(pa.array(np.r_[held, same] | np.r_[same, more]))
    return drop


class Candidates:
    """Pairs of postings that pass all filters."""

    def __init__(self, percent: int, closest_only: bool):
        self.percent, self.closest_only = percent, closest_only

    def allowed(self, a, b, i, j) -> tuple[np.ndarray, np.ndarray]:
        """Whether postings i of block a and j of block b may link, and their differing bits."""
        n, m = a["n"][i], b["n"][j]
        need = least_overlap(n, m, self.percent)
        rest = np.minimum(n - a["position"][i], m - b["position"][j])
        differ = np.bitwise_count(a["parity"][i] ^ b["parity"][j]).sum(-1, dtype=np.int64)
        ok = (100 * np.minimum(n, m) >= self.percent * np.maximum(n, m)) & (rest >= need) & (differ <= n + m - 2 * need)
        return ok & (a["component"][i] != b["component"][j]), differ

    def choose(self, a, b, i, j) -> np.ndarray:
        """Node pairs of the postings that pass; only each later posting's closest, where asked."""
        ok, differ = self.allowed(a, b, i, j)
        i, j, differ = i[ok], j[ok], differ[ok]
        if self.closest_only and len(i):
            order = np.lexsort((a["node"][i], differ, j))
            i, j = i[order], j[order]
            first = np.r_[True, np.diff(j) != 0]
            i, j = i[first], j[first]
        x, y = a["node"][i], b["node"][j]
        return np.stack([np.minimum(x, y), np.maximum(x, y)], 1)

    def within(self, block, token: np.ndarray) -> np.ndarray:
        """All pairs under the same token, for sorted tokens."""
        starts = np.flatnonzero(np.r_[True, np.diff(token) != 0])
        sizes = np.diff(np.r_[starts, len(token)])
        later = np.arange(len(token)) - np.repeat(starts, sizes)  # earlier postings of each one's token
        out = []
        ends = np.cumsum(later)
        a = 0
        while a < len(token):  # about a million pairs at a time
            b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + 1_000_000, "right")))
            own = later[a:b]
            j = np.repeat(np.arange(a, b), own)
            i = j - 1 - (np.arange(len(j)) - np.repeat(np.cumsum(own) - own, own))
            out.append(self.choose(block, block, i, j))
            a = b
        return np.concatenate(out)

    def between(self, a, b) -> np.ndarray:
        out = []
        for start in range(0, len(b["n"]), 256):
            j = np.arange(start, min(start + 256, len(b["n"])))
            i, j = np.meshgrid(np.arange(len(a["n"])), j, indexing="ij")
            out.append(self.choose(a, b, i.ravel(), j.ravel()))
        return np.concatenate(out)


_FIELDS = {"node": np.int64, "n": np.int32, "position": np.int32, "component": np.int64}


def _arrays(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    out = {name: batch.column(name).to_numpy().astype(np.int64) for name in _FIELDS}
    joined = b"".join(batch.column("parity").to_pylist())
    return out | {"parity": np.frombuffer(joined, np.uint64).reshape(-1, PARITY_WORDS)}


_PAIRS = "a long, b long, token long, block long, rows binary"


def _pairs_batch(pairs: np.ndarray) -> pa.RecordBatch:
    pairs = np.unique(pairs, axis=0) if len(pairs) else pairs.reshape(0, 2)
    none = [None] * len(pairs)
    return pa.RecordBatch.from_arrays(
        [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(none, pa.int64()), pa.array(none, pa.int64()),
         pa.array(none, pa.binary())], names=["a", "b", "token", "block", "rows"])


def _pack(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(data: bytes) -> dict[str, np.ndarray]:
    return _arrays(pa.ipc.open_stream(data).read_next_batch())


def _compare(candidates: Candidates, limit: int):
    """Pairs under small tokens; blocks of the long ones, to be compared later."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, open_token, block = [], None, 0
        for token, batch, _ in _by_token(batches, limit):
            starts = np.flatnonzero(np.r_[True, np.diff(token) != 0])
            sizes = np.diff(np.r_[starts, len(token)])
            long = (sizes >= limit) | (token[starts] == open_token)
            for start, size in zip(starts[long].tolist(), sizes[long].tolist()):
                block = block if token[start] == open_token else 0
                open_token = token[start]
                for at in range(start, start + size, limit):
                    rows = _pack(batch.slice(at, min(limit, start + size - at)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([None], pa.int64()), pa.array([None], pa.int64()), pa.array([int(open_token)]),
                         pa.array([block]), pa.array([rows], pa.binary())], names=["a", "b", "token", "block", "rows"])
                    block += 1
            short = np.repeat(~long, sizes)
            if short.any():
                found.append(candidates.within(_arrays(batch.filter(pa.array(short))), token[short]))
            if sum(map(len, found)) > 1_000_000:
                found = [np.unique(np.concatenate(found), axis=0)]
                if len(found[0]) > 500_000:
                    yield _pairs_batch(found.pop())
        if found:
            yield _pairs_batch(np.concatenate(found))
    return compare


def _compare_blocks(candidates: Candidates):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for same, left, right in zip(*[c.to_pylist() for c in batch.columns]):
                a = _unpack(left)
                found.append(candidates.within(a, np.zeros(len(a["n"]), np.int64)) if same
                             else candidates.between(a, _unpack(right)))
            yield _pairs_batch(np.concatenate(found)).select(["a", "b"])
    return compare


def candidate_pairs(postings: DataFrame, percent: int, closest_only: bool, block: int = BLOCK) -> DataFrame:
    """Distinct pairs of sets that may link: ``a``, ``b``."""
    candidates = Candidates(percent, closest_only)
    placed = postings.repartition("token").sortWithinPartitions("token", "n", "node")
    found = cut_lineage(placed.mapInArrow(_compare(candidates, block), _PAIRS))
    blocks = found.where("token is not null")
    left = blocks.select("token", F.col("block").alias("i"), F.col("rows").alias("left"))
    right = blocks.select("token", F.col("block").alias("j"), F.col("rows").alias("right"))
    long = left.join(right, "token").where("i <= j").select(
        (F.col("i") == F.col("j")).alias("same"), "left", "right")
    return found.where("a is not null").select("a", "b").union(
        long.mapInArrow(_compare_blocks(candidates), "a long, b long")).distinct()


def short_hashes(own: np.ndarray) -> bytes:
    """The upper 48 bits of each hash: sets travel a quarter smaller.

    Two sets of n and m shingles get a false common one with a chance of n * m / 2**48.
    """
    return own.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def long_hashes(data: pa.Buffer) -> np.ndarray:
    """The numbers that ``short_hashes`` packed."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, 6)
    out = np.zeros((len(packed), 8), np.uint8)
    out[:, 2:] = packed
    return out.view("<u8").ravel()


def _verify(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = long_hashes(x.as_buffer()), long_hashes(y.as_buffer())
                both = len(x) + len(y)
                merged = np.sort(np.concatenate([x, y]), kind="stable")
                common = int(np.count_nonzero(merged[1:] == merged[:-1]))
                linked[i] = 100 * common >= percent * (both - common)
            yield batch.select(["a", "b"]).filter(pa.array(linked))
    return verify


def verified_links(pairs: DataFrame, texts: DataFrame, marks: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole sets link. Only documents that occur in pairs are hashed again."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    asked = marks.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(nodes, "node").select("doc_id", "node")

    def slot(values: np.ndarray) -> np.ndarray:
        return (mix(values.astype(np.uint64)) >> np.uint64(8)).astype(np.int64) & (FILTER_SLOTS - 1)

    # Two filters, on ids before the text is hashed and on sets after it.
    def mark(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        found = np.zeros(2 * FILTER_SLOTS, np.int64)
        for batch in batches:
            found[slot(batch.column(0).to_numpy())] = 1
            found[FILTER_SLOTS + slot(batch.column(1).to_numpy())] = 1
        return found

    wanted = texts.sparkSession.sparkContext.broadcast(np.packbits(hashed_counts(asked, 2 * FILTER_SLOTS, mark) > 0))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(bits[slot(batch.column(0).to_numpy())]))
            found = [(set_key(own), own) for _, own in document_sets(batch.column(1), size)]
            held = bits[FILTER_SLOTS + slot(np.array([k for k, _ in found], np.int64))]
            found = [(k, short_hashes(own)) for (k, own), asked_for in zip(found, held) if asked_for]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())],
                names=["node", "hashes"])

    hashed = texts.mapInArrow(sets, "node long, hashes binary").join(nodes, "node", "left_semi").dropDuplicates(["node"])
    x = hashed.select(F.col("node").alias("a"), F.col("hashes").alias("x"))
    y = hashed.select(F.col("node").alias("b"), F.col("hashes").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_verify(percent), "a long, b long")


def similar_groups(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5,
                   percent: int = 80, block: int = BLOCK, carry: str | None = None) -> DataFrame:
    """Every row's set size and group: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included. A ``carry`` column is returned with each row.
    """
    spark = df.sparkSession
    ship_package(spark)
    texts = df.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    carried = [F.col(carry)] if carry else []
    rows = texts if not carry else df.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), *carried)
    schema = T.StructType([f for f in rows.schema if f.name != "text"])
    schema = schema.add("n", "long").add("node", "long").add("parity", "binary")
    documents = cut_lineage(rows.mapInArrow(_fingerprints(size), schema))
    texts = texts.where("doc_id is not null")
    marks = documents.where("doc_id is not null and node is not null").select("doc_id", "node", "parity")
    counts = spark.sparkContext.broadcast(hashed_counts(texts, COUNT_SLOTS, _count(size, COUNT_SLOTS)))
    postings = texts.mapInArrow(_prefixes(size, percent, counts), "token long, node long, n int, position int")
    shared = postings.repartition("token").sortWithinPartitions("token", "node").mapInArrow(_shared(block), postings.schema)
    nodes = marks.groupBy("node").agg(F.first("parity").alias("parity"))
    shared = cut_lineage(shared.join(nodes, "node").select("token", "node", "n", "position", "parity"))

    columns = ["token", "node", "n", "position", "parity"]
    first = cut_lineage(candidate_pairs(shared.select(*columns, F.col("node").alias("component")), percent, True, block))
    links = cut_lineage(verified_links(first, texts, marks, size, percent))
    groups = connected_components(links).withColumnRenamed("component", "_component")
    apart = shared.join(groups, "node", "left").select(*columns, F.coalesce("_component", "node").alias("component"))
    second = cut_lineage(candidate_pairs(apart, percent, False, block).join(first, ["a", "b"], "left_anti"))
    links = links.union(verified_links(second, texts, marks, size, percent))

    groups = connected_components(links)
    member = marks.select("doc_id", "node").join(groups, "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component"))
    least = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    least = member.select("node", "component").distinct().join(least, "component").select("node", "component_id")
    return documents.join(least, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"), *carried)


def drop_similar(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5,
                 percent: int = 80) -> DataFrame:
    """The rows of ``df`` without those that are linked to a smaller id.

    Rows with a null id stay. Rows that repeat an id are judged by their own texts.
    """
    marked = df.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("hash")).alias("_key"),
                       F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    groups = similar_groups(marked, "_id", "_text", size, percent, carry="_key")
    dropped = groups.where("doc_id <> component_id").select(
        F.col("_key.id").alias("_dropped_id"), F.col("_key.hash").alias("_dropped_hash")).distinct()
    same = (F.col(id_column) == F.col("_dropped_id")) & (F.xxhash64(text_column) == F.col("_dropped_hash"))
    return df.join(dropped, same, "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), size=4, percent=85)
