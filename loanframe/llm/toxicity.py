"""Score documents for toxicity after undoing disguised spellings."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType

from loanframe.llm.scratch import materialize

#: What each symbol may stand for when it replaces a letter.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SPACED = re.compile(r"(?<![^\W_])(?:[^\W_@$!][ ._*-]){3,}[^\W_](?![^\W_])")
TOKEN = re.compile(r"[^\W_@$!|+]*(?:[0-9@$!|+]*[^\W\d_]+)+")
PLAIN = re.compile(r"[^\W\d_]+")
ODD = re.compile(r"[0-9@$!|+]|(.)\1\1")
STEMS = (4, 5, 6)
SYMBOLS = 27


def _codes(text: str) -> np.ndarray:
    raw = np.frombuffer(text.lower().encode("ascii", "replace"), np.uint8).astype(np.int64) - 96
    return np.where((raw > 0) & (raw < SYMBOLS), raw, 0)


def letter_model(documents: DataFrame) -> np.ndarray:
    """Log probabilities of a letter after two others, counted over every text; at most 27^3 counts reach the driver."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for frame in frames:
            for text in frame["text"].dropna():
                codes = _codes(text)
                if len(codes) > 2:
                    total += np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=len(total))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"gram": used, "n": total[used]})

    counts = np.full(SYMBOLS ** 3, 0.5)
    for row in documents.select("text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[row["gram"]] += row["n"]
    cube = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(cube / cube.sum(axis=2, keepdims=True))


def restore(word: str, model: np.ndarray, most: int | None = None) -> str:
    """The likeliest spelling: a Viterbi search where symbols may be letters and long repetitions one or two letters.

    The whole word is decoded; with `most`, only so many letters of the result are kept.
    """
    paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    for run in re.finditer(r"(.)\1*", word):
        char, length = run[1], len(run[0])
        choices = [x * n for x in LEET.get(char, char) for n in ((1, 2) if length > 2 else (length,))]
        following: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for choice in choices:
                first, second, total = a, b, score
                for code in _codes(choice):
                    total += model[first, second, code]
                    first, second = second, int(code)
                if total > following.get((first, second), (-np.inf, ""))[0]:
                    following[first, second] = (total, (text + choice)[:most])
        paths = following
    return max((score + model[a, b, 0], text) for (a, b), (score, text) in paths.items())[1]


def _stems(text: str | None, restored, starts: set[str] | None = None) -> set[str]:
    """Beginnings of the words, disguised ones restored; with `starts`, of those words only that begin so."""
    text = (text or "").lower()
    words = set(PLAIN.findall(text))
    for spaced in SPACED.findall(text):
        words.add(restored(re.sub(r"[ ._*-]", "", spaced)))
    for token in set(TOKEN.findall(text)) if ODD.search(text) else ():
        if ODD.search(token):
            words.add(restored(token))
    if starts is not None:
        words = [word for word in words if word[:STEMS[0]] in starts]
    return {word[:n] for word in words for n in STEMS if len(word) >= n}


def _restorer(model: np.ndarray):
    """Restores the beginnings of words, remembering those of usual length."""
    short = lru_cache(100_000)(lambda word: restore(word, model, STEMS[-1]))
    return lambda word: short(word) if len(word) <= 40 else restore(word, model, STEMS[-1])


@F.pandas_udf(LongType())
def _family(texts: pd.Series) -> pd.Series:
    """The least hash of three neighbouring words, which near copies mostly share."""
    def least(text: str) -> int:
        words = text.lower().split()
        return min(map(xxhash.xxh64_intdigest, map(" ".join, zip(words, words[1:], words[2:]))), default=xxhash.xxh64_intdigest(text))

    return pd.Series(np.array([least(text) for text in texts], np.uint64).view(np.int64))


def fit_toxicity(labelled: DataFrame, model: np.ndarray, sample_rows: int = 20_000) -> dict[str, float]:
    """Toxic share of each telling word stem, from about `sample_rows` rows (text, toxic) chosen by hash.

    Near copies count once. A stem is telling when chance would hardly give any
    of the stems seen so many toxic texts.
    """
    known = labelled.filter("text is not null and toxic is not null")
    share = min(1, sample_rows / max(known.count(), 1))
    sample = known.select(_family("text").alias("family"), "text", "toxic").filter(
        F.pmod(F.xxhash64("family"), F.lit(1_000_000)) < int(1_000_000 * share) + 1).groupBy("family").agg(
        F.min(F.struct("text", "toxic")).alias("first")).select("first.*")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restored, seen = _restorer(model), {0: Counter(), 1: Counter()}
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                seen[int(toxic == 1)].update([*_stems(text, restored), ""])
        stems = list(seen[0] | seen[1])
        if stems:
            yield pd.DataFrame({"stem": stems, "clean": [seen[0][x] for x in stems], "bad": [seen[1][x] for x in stems]})

    counts = materialize(sample.mapInPandas(count, "stem string, clean long, bad long").groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum("bad").alias("bad")))
    telling = counts.filter("stem = '' or (bad >= 3 and bad > clean)").toPandas().set_index("stem")
    if "" not in telling.index:
        return {"": 0.0}
    clean, bad = telling.loc[""]
    share, prior = bad / (clean + bad), 6 + 2 * log(1 + bad)
    if 0 < share < 1:
        part = telling["bad"] / (telling["bad"] + telling["clean"])
        surprise = telling["bad"] * np.log(part / share) + telling["clean"] * np.log(np.maximum(1 - part, 1e-9) / (1 - share))
        telling = telling[(surprise > log(counts.filter("bad + clean >= 3").count() + 1)) | (telling.index == "")]
    shares = (telling["bad"] + share * prior) / (telling["bad"] + telling["clean"] + prior)
    return {**shares.to_dict(), "": float(min(share, 0.2))}


def score_toxicity(documents: DataFrame, model: np.ndarray, shares: dict[str, float], name: str = "toxicity") -> DataFrame:
    """Add the column `name`, 0 to 1: the share of the most telling stem, or a tenth of the base rate without one (also for null and empty texts)."""
    shared = documents.sparkSession.sparkContext.broadcast((model, shares))

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        letters, known = shared.value
        restored, starts = _restorer(letters), {stem[:STEMS[0]] for stem in known if stem}
        for texts in parts:
            yield pd.Series([max((known[x] for x in _stems(text, restored, starts) & known.keys()), default=known[""] / 10) for text in texts], dtype=float)

    return documents.withColumn(name, score(F.col("text")))


def learned_toxicity(documents: DataFrame, labels: DataFrame, name: str = "toxicity") -> DataFrame:
    """Learn from labelled documents outside the held-out quarter and add the score of all as `name`; 0 without any labels."""
    model = letter_model(documents)
    learn = documents.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id").filter(~held_out())
    return score_toxicity(documents, model, fit_toxicity(learn, model), name)


def held_out():
    """The quarter of the documents kept for measuring the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    scored = learned_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
