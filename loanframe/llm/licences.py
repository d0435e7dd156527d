"""Recognise licence texts, headers and notices by the word pairs they share with templates."""

from __future__ import annotations

import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from importlib.resources import files
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

#: Short notices by which texts state their licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL", "This work is licensed under the GNU General Public License."),
    ("GPL-1.0", "This work is licensed under the GNU General Public License, version 1."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
]
#: A notice right after one of these words grants no licence.
DENIALS = {"never", "not"}
WORD = re.compile(r"[^\W_]+")


def known_templates() -> list[tuple[str, str]]:
    """(licence, text) of the short notices and of every full text and standard header in `licence_texts`."""
    texts = [x for x in files("loanframe.llm").joinpath("licence_texts").iterdir() if x.name.endswith(".txt")]
    return sorted(NOTICES + [(x.name.removesuffix(".txt").removesuffix("_header"), x.read_text(encoding="utf-8")) for x in texts])


class Matcher:
    """Finds the stretches of a text whose set of word pairs reaches a Dice score of `least` with a template's.

    That score is reached when the distinct pairs of a stretch, each counting
    2 - least if the template has it and -least if not, sum to at least `least`
    times the template's pairs. So the best end for a start is where a running
    sum peaks.
    """

    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.least, self.words, self.names, self.sizes = least, {}, [], []
        coded = []
        for name, text in templates:
            ids = np.array([self.words.setdefault(x, len(self.words)) for x in WORD.findall(text.lower())], np.int64)
            if len(ids) > 1:
                coded.append(ids)
                self.names.append(name)
        self.pairs = np.unique(np.concatenate([self._codes(x) for x in coded])) if coded else np.zeros(0, np.int64)
        self.has = np.zeros((len(coded), len(self.pairs)), np.float32)
        for row, ids in enumerate(coded):
            self.has[row, np.searchsorted(self.pairs, self._codes(ids))] = 1
        self.sizes = self.has.sum(axis=1)
        # Stretches hold at most this many pairs: the size bound of the score, over the template's length with its repeats.
        self.spans = [int((2 / least - 1) * (len(x) - 1)) + 1 for x in coded]

    def _codes(self, ids: np.ndarray) -> np.ndarray:
        return np.where((ids[:-1] < 0) | (ids[1:] < 0), -1, ids[:-1] * len(self.words) + ids[1:])

    def find(self, text: str) -> list[tuple[int, str, float]]:
        """(line, licence, dice) of the best stretches that don't overlap, in text order."""
        text = text.lower()
        words = WORD.findall(text)
        codes = self._codes(np.fromiter((self.words.get(x, -1) for x in words), np.int64, len(words)))
        if not len(self.pairs) or not len(codes):
            return []
        at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
        at[self.pairs[at] != codes] = -1
        held = np.unique(at[at >= 0])
        needed = self.least / (2 - self.least) * self.sizes - 1e-6
        templates = np.flatnonzero(self.has[:, held].sum(axis=1) >= needed)
        if not len(templates):
            return []
        own: dict[str, int] = {}
        ids = np.array([own.setdefault(x, len(own)) for x in words])
        _, same = np.unique(ids[:-1] * len(own) + ids[1:], return_inverse=True)
        order, before = np.argsort(same, kind="stable"), np.full(len(codes), -1)
        again = same[order[1:]] == same[order[:-1]]
        before[order[1:][again]] = order[:-1][again]

        def best(template: int, start: int, limit: int) -> tuple[float, int, str, int, int, float] | None:
            """The stretch from `start` that exceeds the least score most."""
            stop = min(start + self.spans[template], limit)
            new, shared = before[start:stop] < start, inside[template][start:stop]
            total = np.cumsum(new * (2.0 * shared - self.least))
            end = int(np.argmax(np.round(total, 6)))
            over = round(float(total[end] - self.least * self.sizes[template]), 6)
            if over < 0:
                return None
            new, shared = new[:end + 1], shared[:end + 1]
            return -over, start, self.names[template], template, start + end + 1, float(2 * (new & shared).sum() / (new.sum() + self.sizes[template]))

        inside, found = {}, []
        for template in templates:
            inside[template] = mine = (at >= 0) & (self.has[template, at] > 0)
            places = np.flatnonzero(mine)
            # A pair counts for the starts after its last occurrence that reach it.
            change = np.zeros(len(codes) + 1, np.int64)
            np.add.at(change, np.maximum(before[places], places - self.spans[template]) + 1, 1)
            np.add.at(change, places + 1, -1)
            for start in places[np.cumsum(change)[places] >= needed[template]].tolist():
                if stretch := best(template, start, len(codes)):
                    found.append(stretch)
        heapify(found)
        taken: list[tuple[int, int, str, float]] = []
        while found:
            _, start, name, template, end, dice = heappop(found)
            place = bisect_right(taken, start, key=lambda x: x[0])
            if place and taken[place - 1][1] > start:
                continue
            limit = taken[place][0] if place < len(taken) else len(codes)
            if end <= limit:
                insort(taken, (start, end, name, dice))
            elif stretch := best(template, start, limit):
                heappush(found, stretch)
        rows, matches, line, past, count = [], WORD.finditer(text), 0, 0, 0
        for start, _, name, dice in taken:
            if start and words[start - 1] in DENIALS:
                continue
            place = next(islice(matches, start - count, None)).start()
            line += text.count("\n", past, place)
            past, count = place, start + 1
            rows.append((line, name, dice))
        return rows


def find_licences(documents: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.9) -> DataFrame:
    """(doc_id, line, licence, dice) for each stretch of text that matches a template, with the line where it starts.

    Stretches may begin and end anywhere, also within a line or several lines
    apart. Where matches overlap, the one that exceeds `least` by most pairs
    stays, ties to the earlier start and then the first name. A notice that
    names no version gets none, and one that is denied ("not released under ...")
    gives no row. Null and empty texts give no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Matcher(known_templates() if templates is None else templates, least))

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(doc_id, *row) for doc_id, text in zip(frame["doc_id"], frame["text"]) if text for row in shared.value.find(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "line", "licence", "dice"])

    return documents.select("doc_id", "text").mapInPandas(scan, "doc_id long, line long, licence string, dice double")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence text, header and notice in the documents."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
