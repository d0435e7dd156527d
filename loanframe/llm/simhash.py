"""Near-duplicate documents by SimHash fingerprints and a trie self-join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from loanframe.llm.components import connected_components
from loanframe.llm.scratch import materialize

BLOCKS = 4


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text, repeats counted; 0 when it has no word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    counts, total = np.zeros(64, np.int64), max(1, len(words) - shingle_words + 1)
    for start in range(0, total, 65536):
        part = words[start:min(start + 65536, total) + shingle_words - 1]
        joined = map(b" ".join, zip(*(part[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in joined), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.uint64)[0])


def _trie_pairs(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Index pairs within `distance` bits: node pairs of the binary trie over sorted values, pruned on their prefix bits."""
    stack = [(0, len(values), 0, len(values), 63, 0)]
    while stack:
        a0, a1, b0, b1, bit, spent = stack.pop()
        if a0 == a1 or b0 == b1 or spent > distance:
            continue
        if bit < 0 or (a1 - a0) * (b1 - b0) <= 4096:
            near = np.bitwise_count(values[a0:a1, None] ^ values[None, b0:b1]) <= distance
            for i, j in zip(*np.nonzero(near)):
                if a0 + i < b0 + j:
                    yield a0 + int(i), b0 + int(j)
            continue
        one = np.uint64(1 << bit)
        am = a0 + int(np.count_nonzero((values[a0:a1] & one) == 0))
        bm = b0 + int(np.count_nonzero((values[b0:b1] & one) == 0))
        stack += [(a0, am, b0, bm, bit - 1, spent), (am, a1, bm, b1, bit - 1, spent), (a0, am, bm, b1, bit - 1, spent + 1)]
        if (a0, a1) != (b0, b1):
            stack.append((am, a1, b0, bm, bit - 1, spent + 1))


def _spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    root = list(range(len(values)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for i, j in _trie_pairs(values, distance):
        a, b = find(i), find(j)
        if a != b:
            root[max(a, b)] = min(a, b)
            links.append((i, j))
    return links


def simhash_groups(documents: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Fingerprints at most `distance` (up to 3) bits apart are linked; component_id is the
    smallest doc_id that links reach. Null and empty texts have fingerprint 0.
    Equal fingerprints are merged first, so copies cost one row. Two linked
    fingerprints agree in at least one of four 16-bit blocks: each block value
    has its own trie, which gives spanning links, not all pairs.
    """
    if not 0 <= distance < BLOCKS:
        raise ValueError("distance must be 0 to 3")

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "print"])

    def groups(frames: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        parts, last = [], None
        for frame in frames:
            keys, values = frame["key"].to_numpy(), frame["print"].to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.diff(keys, prepend=-1))
            for key, part in zip(keys[starts], np.split(values, starts[1:])):
                if parts and key != last:
                    yield np.sort(np.concatenate(parts))
                    parts = []
                parts.append(part)
                last = key
        if parts:
            yield np.sort(np.concatenate(parts))

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for values in groups(frames):
            if len(values) > 1:
                signed = values.view(np.int64)
                found += [(signed[i], signed[j]) for i, j in _spanning_links(values, distance)]
            if len(found) > 10_000:
                yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
                found = []
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    hashed = materialize(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(prints, "doc_id long, print long"))
    lowest = hashed.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    blocks = lowest.select("print", F.explode(F.array(*(
        F.shiftrightunsigned("print", 16 * k).bitwiseAND(F.lit(65535)) + (k << 16) for k in range(BLOCKS)))).alias("key"))
    pairs = blocks.repartition("key").sortWithinPartitions("key").mapInPandas(links, "a long, b long")
    reached = connected_components(pairs)
    labelled = lowest.join(reached, lowest["print"] == reached["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = labelled.join(ids, "component").select("print", "component_id")
    return hashed.join(labels, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"))
