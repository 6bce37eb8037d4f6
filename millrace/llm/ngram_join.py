"""Groups of near-duplicate documents: an exact Jaccard self-join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches the threshold, and
linked documents share a component. The join finds every link without comparing all pairs:

1. Documents with equal shingle sets are one node, named by their smallest id.
2. Shingles are put in one global order, frequent ones last. Two sets that reach the threshold share
   a shingle within their first ``n - ceil(threshold * n) + 1`` ones, and one more for each one that
   this lead is longer. With a lead longer by ``SLACK * n``, only nodes that share about as many
   leading shingles with others are candidates.
3. Candidates are partitioned into groups of similar documents: those that mostly share leading
   shingles with the same pivot node, split into groups of about ``GROUP_SIZE``, each with the pivot.
   A group is stored as one row of a token-group matrix: the union of its members' shingles, and
   for each shingle the members that hold it. Links inside a group follow from this matrix.
4. Groups that share a leading shingle and are not yet one component are compared as a whole. The
   overlap of a document with the other group's union bounds its overlap with every member, so
   only groups in which some document reaches its minimum are opened, member by member.

Groups whose documents are already connected are never compared again, so a mass of near copies
costs a pass over its documents and not over its pairs. Only a spanning forest of links is emitted.
Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.window import WindowSpec
from xxhash import xxh3_128_digest

from millrace.llm.ids import id_filter, may_contain, rows_with_ids, rows_without_ids
from millrace.llm.shingles import shingle_set
from millrace.llm.storage import stored
from millrace.operators.components import connected_components
from millrace.plans.tables import read_table

GROUP_SIZE = 48            # members of a group, on average
SLACK = 0.05               # by which part of a set its lead is longer than needed to share one shingle
FREQUENT_LIMIT = 100_000   # shingles that the global order puts last; the order never changes the result
ROWS_AT_ONCE = 1_000       # texts that a task holds with their shingles
COUNTED_AT_ONCE = 1 << 20  # shingles that a task holds to find repeated ones


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, threshold: Fraction = Fraction(4, 5),
                              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the document's own included. Texts
    with fewer words than a shingle are one shingle; NULL, empty and blank texts have none and link
    with nothing. Rows that repeat an id count as one document. A row with a NULL id links with
    nothing and has a NULL component. Other columns of ``docs`` are ignored."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    scanned = stored(texts.mapInArrow(_profile(shingle_words), "doc_id long, n_shingles long, set_hash binary, "
                                      "shingle long, times long"), "shingle-profile")
    documents = scanned.where("shingle IS NULL").select("doc_id", "n_shingles", "set_hash")
    frequent = (scanned.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("times").alias("times"))
                .orderBy(F.desc("times"), "shingle").limit(FREQUENT_LIMIT).toPandas())

    leading = (texts.where("doc_id IS NOT NULL")
               .mapInArrow(_leading(shingle_words, threshold, frequent["shingle"].to_numpy(np.int64).view(np.uint64)),
                           "doc_id long, set_hash binary, size int, leading array<long>")
               .groupBy("set_hash").agg(F.min("doc_id").alias("node"), F.first("size").alias("size"),
                                        F.first("leading").alias("leading")))
    postings = _shared(leading.select("node", "size", F.explode("leading").alias("shingle")))
    for _ in range(2):  # nodes that drop out leave others with fewer shared shingles
        able = postings.groupBy("node").agg(F.count(F.lit(1)).alias("shared"), F.first("size").alias("size"))
        postings = _shared(postings.join(able.where(F.col("shared") >= SLACK * F.col("size") - 1).select("node"), "node"))

    groups_of = stored(_assign_groups(postings), "shingle-groups")
    members = (texts.mapInArrow(_candidate_sets(shingle_words, id_filter(groups_of, "node")), "node long, shingles binary")
               .join(groups_of, "node").select("pivot", "part", "node", "shingles"))
    matrix = stored(members.groupBy("pivot", "part").applyInPandas(
        _group_matrix(threshold), "pivot long, part long, nodes array<long>, sizes array<long>, shingles binary, "
        "holders binary, links array<struct<src:long,dst:long>>"), "token-group-matrix")
    inner = matrix.select(F.explode("links").alias("l")).select("l.src", "l.dst")
    partial = stored(_components(inner), "components-of-groups")
    across = _open_groups(stored(_group_pairs(postings, groups_of, partial, threshold), "group-pairs"), matrix, threshold)

    sets = (documents.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("set_hash")
            .agg(F.min("doc_id").alias("node")))
    rows = stored(documents.join(sets, "set_hash", "left")
                  .select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")), "document-nodes")
    repeats = (rows.select(F.col("node").alias("src"), F.min("node").over(_per("doc_id")).alias("dst"))
               .where("src <> dst").distinct())
    merged = _components(_between_components(across.unionByName(repeats), partial))
    found = (rows.join(partial, "node", "left").withColumn("part", F.coalesce("component", "node"))
             .join(merged.select(F.col("node").alias("part"), F.col("component").alias("whole")), "part", "left"))
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("whole", "part"))
                        .alias("component_id"))


def _shared(postings: DataFrame) -> DataFrame:
    """Postings of shingles that several nodes lead with, and the smallest of these nodes."""
    return stored(postings.select("shingle", "node", "size")
                  .withColumns({"holders": F.count(F.lit(1)).over(_per("shingle")), "pivot": F.min("node").over(_per("shingle"))})
                  .where("holders > 1").drop("holders"), "shingle-postings")


def _components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of the nodes that occur in ``links``."""
    links = stored(links, "links")
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node"))
    return connected_components(nodes, links)


def _per(*columns: str) -> WindowSpec:
    return Window.partitionBy(*columns)


def _few_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, at most ``ROWS_AT_ONCE`` at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


def _profile(size: int):
    """Size and hash of every document's set, and the most repeated shingles of the task."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = RepeatedShingles()
        for batch in _few_rows(batches):
            sets = [shingle_set(t, size) for t in batch.column(1).to_pylist()]
            n = len(sets)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())],
                names=["doc_id", "n_shingles", "set_hash", "shingle", "times"])
            for s in sets:
                repeated.add(s)
        shingles, times = repeated.most()
        n = len(shingles)
        yield pa.RecordBatch.from_arrays([
            pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()),
            pa.array(shingles.view(np.int64)), pa.array(times)],
            names=["doc_id", "n_shingles", "set_hash", "shingle", "times"])
    return scan


class RepeatedShingles:
    """The most repeated shingles of any number of sets. They are counted whenever ``COUNTED_AT_ONCE`` have come
    together, so memory depends neither on the number of texts nor on their length."""

    def __init__(self) -> None:
        self.held, self.filled = np.empty(COUNTED_AT_ONCE, np.uint64), 0
        self.shingles, self.times = np.empty(0, np.uint64), np.empty(0, np.int64)

    def add(self, shingles: np.ndarray) -> None:
        while len(shingles):
            some = shingles[:len(self.held) - self.filled]
            self.held[self.filled:self.filled + len(some)] = some
            self.filled += len(some)
            shingles = shingles[len(some):]
            if self.filled == len(self.held):
                self._count()

    def most(self) -> tuple[np.ndarray, np.ndarray]:
        """The shingles and how often each came."""
        self._count()
        return self.shingles, self.times

    def _count(self) -> None:
        """Add what is held to the running counts and keep the largest ones."""
        found, self.filled = self.held[:self.filled], 0
        found.sort()
        again = found[1:][found[1:] == found[:-1]]  # each repeated shingle once less than it came
        starts = _run_starts(again)
        both = np.concatenate([self.shingles, again[starts]])
        counts = np.concatenate([self.times, np.diff(np.append(starts, len(again))) + 1])
        if not len(both):
            return
        order = np.argsort(both, kind="stable")
        both, counts = both[order], counts[order]
        starts = _run_starts(both)
        both, counts = both[starts], np.add.reduceat(counts, starts)
        top = np.argsort(-counts, kind="stable")[:FREQUENT_LIMIT // 4]
        self.shingles, self.times = both[top], counts[top]


def _run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.empty(0, np.int64)


def _leading(size: int, threshold: Fraction, frequent: np.ndarray):
    """The shingles of each document that a similar document must share one of."""
    order = np.argsort(frequent)
    known, rank = frequent[order], (len(frequent) - order).astype(np.int64)  # the most frequent comes last

    def first(shingles: np.ndarray) -> np.ndarray:
        n = len(shingles)
        count = n - -(-threshold.numerator * n // threshold.denominator) + 1 + int(SLACK * n)
        if not len(known):
            return shingles[:count]
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        late = np.where(known[at] == shingles, rank[at], 0)
        return shingles[np.argsort(late, kind="stable")[:count]]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            sets = [shingle_set(t, size) for t in batch.column(1).to_pylist()]
            full = np.array([len(s) > 0 for s in sets], bool)
            sets = [s for s in sets if len(s)]
            lead = [first(s) for s in sets]
            offsets = np.cumsum([0, *map(len, lead)]).astype(np.int32)
            values = np.concatenate([np.empty(0, np.uint64), *lead]).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).filter(pa.array(full)),
                pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.array(map(len, sets), pa.int32()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                names=["doc_id", "set_hash", "size", "leading"])
    return scan


def _assign_groups(postings: DataFrame) -> DataFrame:
    """``(node, pivot, part)``: each node joins the pivot it shares most leading shingles with; the
    pivot itself belongs to every part of its group."""
    shared = postings.groupBy("node", "pivot").count()
    home = shared.groupBy("node").agg(F.max_by("pivot", F.struct("count", -F.col("pivot"))).alias("pivot"))
    parts = home.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / GROUP_SIZE).alias("parts"))
    placed = home.join(parts, "pivot").select(
        "node", "pivot", F.pmod(F.xxhash64("node"), F.col("parts")).alias("part"))
    pivots = parts.select(F.col("pivot").alias("node"), "pivot",
                          F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return placed.unionByName(pivots).distinct()


def _candidate_sets(size: int, field: np.ndarray):
    """Shingle sets of the documents that may be in a group; the join that follows is exact."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(may_contain(field, ids)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([shingle_set(t, size).tobytes() for t in batch.column(1).to_pylist()],
                                          pa.binary())], names=["node", "shingles"])
    return scan


def _roots(count: int, pairs: np.ndarray) -> np.ndarray:
    """For each of ``count`` items the smallest item connected with it by ``pairs`` of positions."""
    root = np.arange(count)
    while len(pairs):
        lower = root.copy()
        np.minimum.at(lower, pairs[:, 0], root[pairs[:, 1]])
        np.minimum.at(lower, pairs[:, 1], root[pairs[:, 0]])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    return root


def _linked(overlap: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Positions of the pairs that reach the threshold, in whole numbers."""
    union = left[:, None] + right[None, :] - overlap
    return np.argwhere((threshold.denominator * overlap >= threshold.numerator * union) & (overlap > 0))


def _group_matrix(threshold: Fraction):
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", kind="stable")
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        nodes, sizes = rows["node"].to_numpy(np.int64), np.array([len(s) for s in sets], np.int64)
        union = distinct = np.sort(np.concatenate(sets))
        if len(distinct):
            union = distinct[np.append(True, distinct[1:] != distinct[:-1])]
        holds = np.zeros((len(union), len(sets)), bool)
        for i, s in enumerate(sets):
            holds[np.searchsorted(union, s), i] = True
        dense = holds.astype(np.float32)
        pairs = _linked((dense.T @ dense).astype(np.int64), sizes, sizes, threshold)
        root = _roots(len(nodes), np.concatenate([pairs, _repeats(nodes)]))
        return pd.DataFrame({
            "pivot": rows["pivot"].iloc[:1].to_numpy(), "part": rows["part"].iloc[:1].to_numpy(),
            "nodes": [nodes], "sizes": [sizes], "shingles": [union.tobytes()],
            "holders": [np.packbits(holds, axis=1).tobytes()],
            "links": [[{"src": int(nodes[i]), "dst": int(nodes[r])} for i, r in enumerate(root) if i != r]]})
    return build


def _repeats(nodes: np.ndarray) -> np.ndarray:
    """Neighbouring positions with the same node (rows that repeat an id)."""
    at = np.flatnonzero(nodes[1:] == nodes[:-1])
    return np.stack([at, at + 1], axis=1)


def _group_pairs(postings: DataFrame, groups_of: DataFrame, components: DataFrame,
                 threshold: Fraction) -> DataFrame:
    """Pairs of groups that may hold a link between different components.

    Two sets share at most their common leading shingles and what follows the leading ones of either.
    So linked sets of sizes ``x >= y`` have ``x * (t / (1 + t) * (1 + y / x) - t + SLACK) - 1`` leading
    shingles in common at least. Two groups are a pair if they have as many as their closest sizes need."""
    home = groups_of.groupBy("node").agg(F.min(F.struct("pivot", "part")).alias("g"))
    labelled = (postings.join(home, "node").join(components, "node", "left")
                .withColumn("component", F.coalesce("component", "node")).groupBy("shingle", "g")
                .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                     F.min("size").alias("least"), F.max("size").alias("most")))
    open_ = stored(labelled.withColumns({"lowest": F.min("low").over(_per("shingle")),
                                         "highest": F.max("high").over(_per("shingle"))})
                   .where("lowest < highest").drop("lowest", "highest"), "shingles-across-components")
    t = float(threshold)
    apart = "(a.low <> b.low OR a.low <> a.high OR b.low <> b.high)"
    close = f"a.most >= {t} * b.least AND b.most >= {t} * a.least"
    both = (open_.alias("a").join(open_.alias("b"), F.expr(f"a.shingle = b.shingle AND a.g < b.g AND {apart} AND {close}"))
            .groupBy(F.col("a.g").alias("g"), F.col("b.g").alias("h"))
            .agg(F.count(F.lit(1)).alias("shared"), F.greatest(F.min("a.least"), F.min("b.least")).alias("larger"),
                 (F.least(F.min("a.least"), F.min("b.least")) / F.greatest(F.max("a.most"), F.max("b.most"))).alias("ratio")))
    needed = F.col("larger") * (t / (1 + t) * (1 + F.greatest("ratio", F.lit(t))) - t + SLACK) - 1
    return both.where(F.col("shared") >= needed - 1e-6).select("g", "h")


def _open_groups(pairs: DataFrame, matrix: DataFrame, threshold: Fraction) -> DataFrame:
    """Links between the members of each pair of groups, as a spanning forest."""
    row = F.struct("nodes", "sizes", "shingles", "holders")
    matrix = rows_with_ids(matrix, pairs.select(F.explode(F.array("g.pivot", "h.pivot")).alias("pivot")), "pivot")
    left = matrix.select(F.struct("pivot", "part").alias("g"), row.alias("a"))
    right = matrix.select(F.struct("pivot", "part").alias("h"), row.alias("b"))
    both = pairs.join(left, "g").join(right, "h").select(
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("nodes", "sizes", "shingles", "holders")])

    def holders(packed: bytes, count: int, rows: np.ndarray) -> np.ndarray:
        width = -(-count // 8)
        return np.unpackbits(np.frombuffer(packed, np.uint8).reshape(-1, width)[rows], axis=1, count=count)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            src, dst = [], []
            for x in frame.itertuples(index=False):
                _, i, j = np.intersect1d(np.frombuffer(x.a_shingles, np.uint64), np.frombuffer(x.b_shingles, np.uint64),
                                         assume_unique=True, return_indices=True)
                p, q = (np.asarray(s, np.int64) for s in (x.a_sizes, x.b_sizes))
                left = holders(x.a_holders, len(p), i)
                bound = left.sum(axis=0, dtype=np.int64)  # overlap of each document with the other group's union
                if not (threshold.denominator * bound >= threshold.numerator * p).any():
                    continue
                overlap = left.T.astype(np.float32) @ holders(x.b_holders, len(q), j).astype(np.float32)
                found = _linked(overlap.astype(np.int64), p, q, threshold)
                nodes = np.concatenate([x.a_nodes, x.b_nodes])
                root = _roots(len(nodes), found + [0, len(p)])
                moved = np.flatnonzero(root != np.arange(len(nodes)))
                src.extend(nodes[moved].tolist())
                dst.extend(nodes[root[moved]].tolist())
            yield pd.DataFrame({"src": np.array(src, np.int64), "dst": np.array(dst, np.int64)})

    return both.mapInPandas(compare, "src long, dst long")


def _between_components(links: DataFrame, components: DataFrame) -> DataFrame:
    """Links between nodes as links between the components they are in so far."""
    of = components.select(F.col("node").alias("src"), F.col("component").alias("s"))
    to = components.select(F.col("node").alias("dst"), F.col("component").alias("d"))
    return (links.join(of, "src", "left").join(to, "dst", "left")
            .select(F.coalesce("s", "src").alias("src"), F.coalesce("d", "dst").alias("dst")).where("src <> dst"))


def one_of_each_component(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its component, and those without an id."""
    found = stored(near_duplicate_components(docs).where("doc_id <> component_id").select("doc_id"), "near-duplicates")
    return rows_without_ids(docs, found)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"))
