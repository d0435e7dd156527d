"""Find and cut passages of benchmark items in training documents."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from loanframe.llm.scratch import materialize

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BLOCK_BYTES = 16_000_000
FOUND = StructType().add("n_words", LongType()).add("hits", ArrayType(IntegerType())).add("items", ArrayType(StringType()))


def _words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


class Windows:
    """The word windows of benchmark items as sorted hashes, about 30 bytes each, with their places for checking hits.

    A window is `length` consecutive words; an item of fewer words is one window.
    """

    def __init__(self, items: list[tuple[str, str | None]], length: int):
        self.ids: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        coded = [np.array([self.ids.setdefault(word, len(self.ids)) for word in _words(text)], np.int32) for _, text in items]
        self.words = np.concatenate([*coded, np.zeros(0, np.int32)])
        self.owners = np.repeat(np.arange(len(coded), dtype=np.int32), [len(words) for words in coded])
        self.factors = np.random.default_rng(length).integers(1, 2**63, length, dtype=np.uint64) | np.uint64(1)
        starts: dict[int, list[np.ndarray]] = {}
        at = 0
        for words in coded:
            size = min(length, len(words))
            if size:
                starts.setdefault(size, []).append(np.arange(at, at + len(words) - size + 1))
            at += len(words)
        self.tables = []
        for size, places in starts.items():
            places = np.concatenate(places).astype(np.int32)
            hashes = self._hashes(self.words, size)[places]
            order = np.argsort(hashes, kind="stable")
            self.tables.append((size, hashes[order], places[order]))

    def _hashes(self, words: np.ndarray, size: int) -> np.ndarray:
        """A hash of the `size` words from each place on; the places of the last words have none."""
        count = max(len(words) - size + 1, 0)
        wide = words.astype(np.uint64) + np.uint64(1)
        return sum((wide[k:k + count] * self.factors[k] for k in range(size)), np.zeros(count, np.uint64))

    def find(self, text: str | None) -> tuple[int, list[int], list[str]]:
        """Number of words, positions of those inside benchmark windows, and the items' names in order."""
        words = np.array([self.ids.get(word, -1) for word in _words(text)], np.int32)
        hit, owners = np.zeros(len(words), bool), set()
        for size, hashes, places in self.tables:
            wanted = self._hashes(words, size)
            first, end = np.searchsorted(hashes, wanted), np.searchsorted(hashes, wanted, "right")
            for start in np.flatnonzero(first < end).tolist():
                own = words[start:start + size]
                for place in places[first[start]:end[start]]:
                    if (self.words[place:place + size] == own).all():
                        hit[start:start + size] = True
                        owners.add(int(self.owners[place]))
        return len(words), np.flatnonzero(hit).tolist(), sorted({self.names[owner] for owner in owners})


def _scanner(shared: Broadcast):
    """A function of a text column that looks for the windows of one block."""
    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.find(text) for text in texts], columns=["n_words", "hits", "items"])

    return scan


def _with_hits(documents: DataFrame, benchmark: DataFrame, length: int) -> DataFrame:
    """The documents with `_found`: n_words, hits and items of each row."""
    spark = documents.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    found = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        scan = _scanner(spark.sparkContext.broadcast(Windows([tuple(row) for row in part], length)))
        if found is None:
            found = documents.withColumn("_found", scan("text"))
        else:
            # Stored first, so that tasks hold one block at a time.
            both = materialize(found).withColumn("_more", scan("text"))
            merged = [F.array_sort(F.array_union(f"_found.{name}", f"_more.{name}")).alias(name) for name in ("hits", "items")]
            found = both.withColumn("_found", F.struct("_found.n_words", *merged)).drop("_more")
    return found


def find_contamination(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """(doc_id, n_words, hits, items) per row: positions of words inside benchmark windows, and the items' ids as text.

    The benchmark is broadcast in blocks of at most 16 MB of text, each against
    all documents; their number changes no result. Every row is judged by
    itself, also where doc_id is null or repeated. Null and empty texts have no
    words; an empty benchmark hits nothing.
    """
    return _with_hits(documents, benchmark, length).select("doc_id", "_found.*")


@F.pandas_udf(StringType())
def _cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
    out = []
    for text, positions in zip(texts, hits):
        if not len(positions):
            out.append(text)
            continue
        raw, kept, last = text.encode(), [], 0
        spans = [m.span() for m in WORD.finditer(raw.lower())]
        for position in positions:
            kept.append(raw[last:spans[position][0]])
            last = spans[position][1]
        out.append(b"".join([*kept, raw[last:]]).decode("utf-8", "replace"))
    return pd.Series(out, dtype=object)


def cut_contamination(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The documents without the words that benchmark windows cover; untouched texts stay as they are."""
    found = _with_hits(documents, benchmark, length)
    cut = found.withColumn("text", _cut("text", "_found.hits"))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.when(F.size("_found.hits") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return cut.select(documents.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat benchmark items, and which items."""
    found = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
