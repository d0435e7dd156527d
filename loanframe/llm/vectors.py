"""Near-duplicate vectors by comparing all that can be near each other, in blocks."""

from __future__ import annotations

from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from loanframe.llm.components import connected_components
from loanframe.llm.scratch import materialize


def _unit(vectors) -> np.ndarray:
    values = np.stack(list(vectors)).astype(float)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _apart(vectors: list[np.ndarray], most: float = 0.8) -> np.ndarray:
    """Those of the vectors, at unit length, that are not close to an earlier one; centres within one group would share all its members."""
    kept: list[np.ndarray] = []
    for value in _unit(vectors):
        if not kept or max(np.stack(kept) @ value) < most:
            kept.append(value)
    return np.stack(kept)


def compare(frame: pd.DataFrame, least: float) -> pd.DataFrame:
    """Compare the rows marked `asks` with those marked `answers` (node, copies, v).

    Gives (a, a, n) with the n rows that `a` links to, and (a, b, 0) for
    enough of the links to connect what all of them connect: never more rows
    than twice those that ask and once those that answer.
    """
    asks, answers = frame[frame["asks"]], frame[frame["answers"]]
    if asks.empty or answers.empty:
        return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
    left, right, copies = asks["node"].to_numpy(), answers["node"].to_numpy(), answers["copies"].to_numpy()
    queries, values, part, found = _unit(asks["v"]), _unit(answers["v"]), np.arange(len(answers)), []
    for start in range(0, len(left), 256):
        near = (queries[start:start + 256] @ values.T >= least) & (left[start:start + 256, None] != right)
        for row in np.flatnonzero(near.any(axis=1)):
            node, hits = left[start + row], np.flatnonzero(near[row])
            parts, first = np.unique(part[hits], return_index=True)
            found.append((node, node, copies[hits].sum()))
            found += [(node, other, 0) for other in right[hits[first]]]
            if len(parts) > 1:
                part[np.isin(part, parts)] = parts[0]
    return pd.DataFrame(found, columns=["a", "b", "n"], dtype="int64")


def link_vectors(vectors: DataFrame, least: float = 0.98, block_rows: int = 2000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is at least
    `least`; every such pair is found. Null, zero and non-finite vectors, and
    those without label, link with nothing. Equal vectors are merged first.
    Each vector is at home in the shard of its nearest centre and a guest in
    every shard where a vector that links to it can be at home. Shards are
    compared in pairs of blocks of about `block_rows`, so none is too large for a task.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    usable = F.coalesce(F.col("label").isNotNull() & (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    groups = materialize(rows.filter(usable).groupBy("label", "v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    total = groups.count()
    drawn: dict[int, list[np.ndarray]] = {}
    for row in groups.select("v").orderBy(F.xxhash64("v")).limit(min(1000, 1 + total // (10 * block_rows))).collect():
        drawn.setdefault(len(row["v"]), []).append(np.array(row["v"]))
    centres, reach = {size: _apart(found) for size, found in drawn.items()}, sqrt(max(0, 2 - 2 * least))

    @F.pandas_udf("array<int>")
    def shards(values: pd.Series) -> pd.Series:
        """The home shard, then those where the vector is a guest.

        A linked vector is at most `reach` away. If its home is another centre,
        the plane halfway between the two centres is no farther from this vector.
        """
        out = pd.Series([[0]] * len(values), index=values.index)
        for size, part in values.groupby(values.map(len)):
            if size in centres:
                near = _unit(part) @ centres[size].T
                home = near.argmax(axis=1)
                gaps = np.linalg.norm(centres[size][home][:, None] - centres[size], axis=2)
                guest = near.max(axis=1, keepdims=True) - near <= reach * gaps + 1e-9
                guest[np.arange(len(part)), home] = False
                for at, first, others in zip(part.index, home, guest):
                    out[at] = [int(first), *np.flatnonzero(others).tolist()]
        return out

    shard = ["label", "size", "shard"]
    placed = groups.select("label", F.size("v").alias("size"), "node", "copies", "v", F.posexplode(shards("v")).alias("place", "shard"))
    blocks = placed.groupBy(shard).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    own, every = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    cell = lambda i, j, asks, answers: F.struct(i.alias("i"), j.alias("j"), asks.alias("asks"), answers.alias("answers"))
    home = F.col("place") == 0
    cells = placed.join(blocks, shard).withColumn("own", own).withColumn("cell", F.explode(F.concat(
        F.transform(every, lambda k: cell(k, F.col("own"), home & (k == F.col("own")), F.lit(True))),
        F.transform(F.filter(every, lambda k: home & (k != F.col("own"))), lambda k: cell(F.col("own"), k, F.lit(True), F.lit(False))))))
    pairs = materialize(cells.select(*shard, "node", "copies", "v", "cell.*").groupBy(*shard, "i", "j").applyInPandas(
        lambda frame: compare(frame, least), "a long, b long, n long"))
    near = pairs.groupBy("a").agg(F.sum("n").alias("others"))
    labels = groups.join(near, groups["node"] == near["a"], "left").join(connected_components(pairs.select("a", "b")).withColumnRenamed("node", "n"), F.col("node") == F.col("n"), "left").select(
        "label", "v", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("component", "node").alias("component"))
    linked = rows.filter(usable).join(labels, ["label", "v"]).select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    alone = rows.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
