"""Remove long byte strings that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from loanframe.llm.scratch import materialize

# Bytes of text whose ids are compared in one bucket.
BUCKET_BYTES = 16 << 20


def _refined(ids: np.ndarray, later: np.ndarray, salt: int) -> np.ndarray:
    """New bucket ids from the bucket at an offset and the one at a later offset."""
    ids = (ids * np.uint64(0x9E3779B97F4A7C15)) ^ (later + np.uint64(salt))
    ids = (ids ^ (ids >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ids ^ (ids >> np.uint64(29))


def string_buckets(raw: bytes, length: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, bucket) of the `length`-byte string at each offset.

    Buckets start from single bytes; each round refines them by the bucket id
    at a later offset and reuses the refined ids, doubling the bytes compared.
    The anchor is the least bucket id of the half as long strings inside, so equal
    strings have equal anchors, and neighbouring strings mostly share one.
    """
    if len(raw) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    ids, width, anchors = np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1), 1, None
    short = (length + 1) // 2
    while width < length:
        if width == short:
            anchors = ids
        step = min(width, (short if width < short else length) - width)
        ids = _refined(ids[:-step], ids[step:], width)
        width += step
    if anchors is None:
        return ids, ids
    covered = 1
    while covered < length - short + 1:
        step = min(covered, length - short + 1 - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered += step
    return anchors, ids


def _segments(anchors: np.ndarray, ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, id) of each run of up to `length` strings with one anchor; equal ids mean equal text."""
    if not len(ids):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), ids
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    place = np.arange(len(ids)) - np.repeat(starts, np.diff(starts, append=len(ids)))
    first = np.flatnonzero(place % length == 0)
    last = np.append(first[1:], len(ids)) - 1
    return first, last, _refined(_refined(ids[first], ids[last], 101), (last - first).astype(np.uint64), 103)


def _inside(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` places lie in one of the ranges."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, last + 1, -1)
    return np.cumsum(edges)[:-1] > 0


def _packed(rows: list[tuple[int, list[np.ndarray]]], buckets: int) -> pd.DataFrame:
    """Ids of several documents as one row of bytes per bucket.

    `rows` holds per document its ids and, where ids are dealt by another key, the
    keys of those ids. Document ids are kept as differences, which compress well.
    """
    if not rows:
        return pd.DataFrame({"bucket": [], "docs": [], "ids": [], "keys": []})
    docs = np.repeat(np.array([doc for doc, _ in rows], np.int64), [len(columns[0]) for _, columns in rows])
    ids, *keys = (np.concatenate(column) for column in zip(*(columns for _, columns in rows)))
    place = ((keys[0] if keys else ids) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    filled, starts = np.unique(place[order], return_index=True)
    parts = np.split(order, starts[1:]) if len(order) else []
    return pd.DataFrame({"bucket": filled, "docs": [np.diff(docs[part], prepend=0).tobytes() for part in parts],
                         "ids": [ids[part].tobytes() for part in parts],
                         "keys": [keys[0][part].astype(np.uint32).tobytes() if keys else b"" for part in parts]})


def _compared(bucket: pd.DataFrame) -> pd.DataFrame:
    """(doc_id, id, open) of one bucket of packed ids.

    Ids that an earlier document has too are repeated. Those that are not, but share
    their key with other ids of another document, stay open: parts of them may be.
    """
    docs = np.concatenate([np.cumsum(np.frombuffer(part, np.int64)) for part in bucket["docs"]])
    ids = np.frombuffer(b"".join(bucket["ids"]), np.int64)
    order = np.lexsort((docs, ids))
    docs, ids = docs[order], ids[order]
    first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    later = docs > np.repeat(docs[first], np.diff(first, append=len(ids)))
    keys = np.frombuffer(b"".join(bucket["keys"]), np.uint32)
    if len(keys):
        keys, owners = keys[order][first], docs[first]
        _, group = np.unique(keys, return_inverse=True)
        least, most = np.full(len(keys), np.iinfo(np.int64).max), np.full(len(keys), np.iinfo(np.int64).min)
        np.minimum.at(least, group, owners)
        np.maximum.at(most, group, owners)
        first = first[(least < most)[group]]
    else:
        first = first[:0]
    return pd.DataFrame({"doc_id": np.append(docs[later], docs[first]), "id": np.append(ids[later], ids[first]),
                         "open": np.arange(later.sum() + len(first)) >= later.sum()})


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per document.

    A byte goes when a `length`-byte string over it also starts in a document
    with a smaller id, judged on the input. Null texts count as empty; texts
    shorter than `length` stay whole.

    Runs of neighbouring strings (segments) are compared first. Single strings
    are compared only where an anchor has different segments in different
    documents, and only in the first document of each. Ids are 64-bit hashes and
    travel packed, many to a row; the number of buckets follows the size of the texts.
    """
    def marks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                anchors, ids = string_buckets((text or "").encode(), length)
                first, _, segments = _segments(anchors, ids, length)
                segments, places = np.unique(segments, return_index=True)
                rows.append((doc_id, [segments, anchors[first[places]]]))
            yield _packed(rows, buckets)

    def strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, wanted in zip(frame["doc_id"], frame["text"], frame["found"]):
                if wanted is not None:
                    anchors, ids = string_buckets((text or "").encode(), length)
                    first, last, segments = _segments(anchors, ids, length)
                    chosen = np.isin(segments.view(np.int64), wanted)
                    rows.append((doc_id, [np.unique(ids[_inside(first[chosen], last[chosen], len(ids))])]))
            yield _packed(rows, buckets)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, repeated in zip(frame["doc_id"], frame["text"], frame["found"]):
                raw = (text or "").encode()
                covered = np.zeros(len(raw), bool)
                if repeated is not None and len(raw) >= length:
                    anchors, ids = string_buckets(raw, length)
                    first, last, segments = _segments(anchors, ids, length)
                    whole = np.isin(segments.view(np.int64), repeated)
                    single = np.flatnonzero(np.isin(ids.view(np.int64), repeated))
                    covered = _inside(np.append(first[whole], single), np.append(last[whole], single) + length - 1, len(raw))
                spans = int(np.count_nonzero(np.diff(covered.view(np.int8), prepend=0) == 1))
                rows.append((doc_id, len(raw), int(covered.sum()), spans, np.frombuffer(raw, np.uint8)[~covered].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    def compared(packed: DataFrame) -> DataFrame:
        return packed.groupBy("bucket").applyInPandas(_compared, "doc_id long, id long, open boolean")

    def with_ids(ids: DataFrame) -> DataFrame:
        # the same join both times, so that Spark shuffles the texts once
        return texts.join(ids.groupBy("doc_id").agg(F.collect_list("id").alias("found")), "doc_id", "left")

    texts = documents.select("doc_id", "text")
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    packed = "bucket long, docs binary, ids binary, keys binary"
    segments = materialize(compared(texts.mapInPandas(marks, packed)))
    single = compared(with_ids(segments.filter("open")).mapInPandas(strings, packed))
    repeated = segments.filter("not open").select("doc_id", "id").union(single.select("doc_id", "id"))
    return with_ids(repeated).mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once strings of earlier documents are removed."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
