"""Near-duplicate embeddings with a product-quantised index (Jegou, Douze and Schmid, 2011).

Vectors lie in inverted lists around coarse centres, with short codes for what remains after the centre.  Every vector
looks through the lists nearest to it: table lookups bound the distance to each member, and members that may be close
enough are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbancarbon.llm.blocks import arrow_lists
from urbancarbon.llm.components import connected_components
from urbancarbon.llm.workspace import Workspace

LEAST_COSINE = 0.93
TRAINING_VECTORS = 20_000
PROBES = 8
SUBSPACES = 8
CODES = 64
#: At most about this many members and as many queries meet in one task's group.
GROUP_ROWS = 2_000


def _centres(vectors: np.ndarray, n: int, rounds: int, seed: int) -> np.ndarray:
    """Centres of ``n`` clusters by Lloyd's method; a centre that loses all vectors stays where it is."""
    centres = vectors[np.random.default_rng(seed).choice(len(vectors), n, replace=False)].copy()
    for _ in range(rounds):
        near = _nearest(vectors, centres, 1)[:, 0]
        size = np.bincount(near, minlength=n)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, vectors)
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


def _nearest(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` nearest centres, nearest first."""
    out = []
    for at in range(0, len(vectors), 4096):
        far = (centres**2).sum(axis=1) - 2 * vectors[at : at + 4096] @ centres.T
        some = np.argpartition(far, n - 1, axis=1)[:, :n]
        out.append(np.take_along_axis(some, np.take_along_axis(far, some, 1).argsort(axis=1), 1))
    return np.concatenate(out) if out else np.zeros((0, n), np.int64)


class Index:
    """Coarse centres and the code book of each subspace, trained on unit vectors."""

    def __init__(self, sample: np.ndarray, n_vectors: int):
        n = int(np.clip(np.sqrt(n_vectors), 1, max(1, len(sample) // 10)))
        self.centres = _centres(sample, n, 8, 1)
        rest = sample - self.centres[_nearest(sample, self.centres, 1)[:, 0]]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [_centres(rest[:, p], min(CODES, len(rest)), 6, 2) for p in self.parts]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lists to look through, own list first; codes; and how far each code is from its vector."""
        lists = _nearest(vectors, self.centres, min(PROBES, len(self.centres)))
        rest = vectors - self.centres[lists[:, 0]]
        codes = np.column_stack([_nearest(rest[:, p], book, 1)[:, 0] for p, book in zip(self.parts, self.books, strict=True)]).astype(np.uint8)
        for k, (part, book) in enumerate(zip(self.parts, self.books, strict=True)):
            rest[:, part] -= book[codes[:, k]]
        return lists, codes, np.linalg.norm(rest, axis=1)

    def distances(self, queries: np.ndarray, centre: int, codes: np.ndarray) -> np.ndarray:
        """Distances from queries to coded members of one list, by a table per query and subspace."""
        rest, total = queries - self.centres[centre], np.zeros((len(queries), len(codes)), np.float32)
        for k, (part, book) in enumerate(zip(self.parts, self.books, strict=True)):
            table = (rest[:, part] ** 2).sum(axis=1)[:, None] - 2 * rest[:, part] @ book.T + (book**2).sum(axis=1)
            total += table[:, codes[:, k]]
        return np.sqrt(np.maximum(total, 0))


def _unit(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors of length 1 in double precision; shorter ones are filled up with zeros, which changes no cosine."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that it reaches over the links."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(index: Index, width: int, least_cosine: float):
    reach = np.sqrt(2 - 2 * least_cosine)

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asks = group["asks"].to_numpy()
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        vectors = _unit(group["embedding"].combine_chunks(), width)
        lists = group["lists"].combine_chunks()
        lists = lists.flatten().to_numpy().reshape(len(asks), -1)
        q, m = np.flatnonzero(asks), np.flatnonzero(~asks)
        out = {"id": [], "links": [], "root": []}
        if len(q) and len(m):
            codes = np.frombuffer(b"".join(group["codes"].take(pa.array(m)).to_pylist()), np.uint8).reshape(len(m), -1)
            far = index.distances(vectors[q].astype(np.float32), int(group["list"][0].as_py()), codes)
            # The exact distance differs from the table's by no more than the member's own coding error.
            a, b = np.nonzero(far <= reach + group["error"].to_numpy()[m] + 1e-3)
            a, b = q[a], m[b]
            close = np.concatenate([np.zeros(0, bool), *[np.einsum("ij,ij->i", vectors[a[i : i + 50_000]], vectors[b[i : i + 50_000]]) >= least_cosine for i in range(0, len(a), 50_000)]])
            close &= ids[a] != ids[b]
            a, b = a[close], b[close]
            links = np.bincount(a, copies[b], len(ids))
            # Where the member does not look through the query's list, this is its only chance to count the link.
            alone = ~(lists[b] == lists[a, :1]).any(axis=1)
            links += np.bincount(b[alone], copies[a[alone]], len(ids))
            names, at = np.unique(ids, return_inverse=True)
            roots = _local_roots(at[a], at[b], len(names))
            touched = np.unique(np.concatenate([a, b]))
            out = {"id": ids[touched], "links": links[touched].astype(np.int64), "root": names[roots[at[touched]]]}
        return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})

    return compare


def close_vectors(embeddings: DataFrame, least_cosine: float = LEAST_COSINE, training_vectors: int = TRAINING_VECTORS) -> DataFrame:
    """Per vector, how many others with its label have a cosine of at least ``least_cosine``, and its group.

    ``component_id`` is the smallest ``vec_id`` reachable over such links, and ``kept`` marks the vector with that id.
    A vector or label that is null, a vector of zeros, and one with a null or non-finite component link with nothing.
    Only vectors of equal length are compared.  Equal vectors are searched for once.  The index is trained on at most
    ``training_vectors`` of them and holds all; links are exact where found, and a few may be missed.
    """
    spark, work = embeddings.sparkSession, Workspace(embeddings.sparkSession, "vectors")
    plain = embeddings.select("vec_id", "embedding", "label")
    usable = plain.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    )
    distinct = work.save(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    n, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n:
        return plain.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = distinct.orderBy(F.xxhash64("id")).limit(training_vectors).select("embedding").toArrow()["embedding"].combine_chunks()
    index = Index(_unit(sample, width).astype(np.float32), n)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                lists, codes, error = index.encode(_unit(batch.column("embedding"), width).astype(np.float32))
                flat = arrow_lists(lists.reshape(-1).astype(np.int32), np.full(len(lists), lists.shape[1]), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, flat, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error.astype(np.float32))], [*batch.schema.names, "lists", "codes", "error"])

    kind = distinct.schema["embedding"].dataType.simpleString()
    coded = work.save(distinct.withColumn("size", F.size("embedding")).select("id", "copies", "label", "size", "embedding").mapInArrow(
        encode, f"id long, copies long, label {distinct.schema['label'].dataType.simpleString()}, size int, embedding {kind}, lists array<int>, codes binary, error float"))

    key = ["label", "size", "list"]
    members = coded.withColumn("list", F.col("lists")[0]).withColumn("asks", F.lit(False))
    queries = coded.withColumn("list", F.explode("lists")).withColumn("asks", F.lit(True))
    blocks = lambda rows: F.ceil(F.count(F.when(rows, 1)) / GROUP_ROWS).cast("int")
    both = members.unionByName(queries)
    # A long list is dealt out in blocks, and every block of queries meets every block of members once.
    counted = work.save(both.select(*key, "asks").groupBy(*key).agg(blocks(F.col("asks")).alias("q"), blocks(~F.col("asks")).alias("m")).where("m > 0"))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    placed = (
        members.join(counted, key).withColumn("m_block", own("m")).withColumn("q_block", every("q"))
        .unionByName(queries.join(counted, key).withColumn("q_block", own("q")).withColumn("m_block", every("m")))
    )
    # Dealt out by block as well: the joins above leave all blocks of a list in one partition.
    placed = placed.repartition(*key, "q_block", "m_block")
    found = work.save(placed.groupBy(*key, "q_block", "m_block").applyInArrow(_compare(index, width, least_cosine), "id long, links long, root long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), work)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = distinct.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"),
    )
    same = (plain["label"] == F.col("_label")) & (plain["embedding"] == F.col("_embedding")) & plain["vec_id"].isNotNull()
    out = plain.join(named, same, "left").withColumn("component_id", F.coalesce("component", "vec_id"))
    return work.result(out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")))
