"""Predict the language of documents from character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

WIDTH = 1 << 15


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed one- to three-letter grams of a text and their counts."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    parts, ids = [], np.zeros(len(codes), np.uint64)
    for size in range(1, min(3, len(codes)) + 1):
        ids = ids[:len(codes) - size + 1] * np.uint64(1_000_003) + codes[size - 1:]
        parts.append(((ids * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64))
    counts = np.bincount(np.concatenate(parts), minlength=WIDTH) if parts else np.zeros(WIDTH, np.int64)
    used = np.flatnonzero(counts)
    return used, counts[used]


def _weighted(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    used, counts = _grams(text)
    values = (1 + np.log(counts)) * idf[used]
    return used, values / max(float(np.sqrt(values @ values)), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def sample_texts(labelled: DataFrame, sample_rows: int) -> DataFrame:
    """(text, lang, rank) of distinct texts chosen by hash, the same number of each language as far as it has them.

    All languages share `sample_rows`, but each may give at least 100 texts.
    """
    hashed = labelled.select("text", "lang", F.xxhash64("text").alias("hash"))
    distinct = hashed.select("lang", "hash").distinct()
    sizes = distinct.groupBy("lang").agg(F.count("*").alias("size"))
    each = max(100, sample_rows // max(sizes.count(), 1))
    # Twice as many as needed pass the first choice, so that only they are ranked.
    likely = distinct.join(F.broadcast(sizes), "lang").filter(F.pmod("hash", F.lit(1 << 40)) <= F.lit(2.0 * each * (1 << 40)) / F.col("size"))
    ranked = likely.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy("hash"))).filter(F.col("rank") <= each)
    return hashed.join(F.broadcast(ranked.drop("size")), ["lang", "hash"]).groupBy("hash", "lang", "rank").agg(F.min("text").alias("text")).orderBy("hash", "lang").select("text", "lang", "rank")


def fit_languages(labelled: DataFrame, sample_rows: int = 3000, epochs: int = 3, alpha: float = 0.5, l1: float = 1e-3, l2: float = 1e-4):
    """(names, idf, weights, temperature) of a sparse multinomial logistic regression.

    Gram frequencies come from every labelled row; the weights from a sample of
    every language's texts, by follow-the-regularised-leader with elastic-net
    penalties. Every fifth text of a language sets the temperature instead.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(WIDTH, np.int64)
        for frame in frames:
            for text in frame["text"]:
                seen[_grams(text)[0]] += 1
        yield pd.DataFrame({"gram": np.arange(WIDTH), "n": seen})

    rows = labelled.filter("text is not null and lang is not null").select("text", "lang")
    total, frequency = rows.count(), np.zeros(WIDTH)
    for row in rows.mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        frequency[row["gram"]] = row["n"]
    idf = np.log((1 + total) / (1 + frequency)) + 1
    learned, held = [], []
    for row in sample_texts(rows, sample_rows).toLocalIterator():
        (learned if row["rank"] % 5 else held).append((row["lang"], *_weighted(row["text"], idf)))
    names = sorted({lang for lang, *_ in learned})
    gradients, squares = np.zeros((WIDTH, len(names))), np.zeros((WIDTH, len(names)))

    def weights(used: np.ndarray) -> np.ndarray:
        z = gradients[used]
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(squares[used])) / alpha + l2))

    for _ in range(epochs):
        for lang, used, values in learned:
            now = weights(used)
            error = _softmax(values @ now)
            error[names.index(lang)] -= 1
            step = np.outer(values, error)
            gradients[used] += step - (np.sqrt(squares[used] + step ** 2) - np.sqrt(squares[used])) / alpha * now
            squares[used] += step ** 2
    final, temperature = weights(np.arange(WIDTH)), 1.0
    if held:
        scores, right = np.array([v @ final[u] for _, u, v in held]), [names.index(x) for x, *_ in held]
        loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(held)), right] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.05, 5, 40), key=loss))
    return names, idf, final, temperature


def predict_languages(documents: DataFrame, fitted) -> DataFrame:
    """Add `predicted` (lang_pred, score); texts that are null or hold no letter are `und` with score 0."""
    shared = documents.sparkSession.sparkContext.broadcast(fitted)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, idf, weights, temperature = shared.value
        rows = []
        for text in texts:
            if not names or text is None or not any(map(str.isalpha, text)):
                rows.append(("und", 0.0))
                continue
            used, values = _weighted(text, idf)
            chances = _softmax(values @ weights[used] / temperature)
            rows.append((names[int(chances.argmax())], float(chances.max())))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return documents.withColumn("predicted", predict("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out quarter."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return predict_languages(documents, fit_languages(documents.filter(~held_out))).select("doc_id", held_out.alias("held_out"), "predicted.*")
