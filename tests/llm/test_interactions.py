"""The filter audit against applying every order to every document."""

import re
from itertools import permutations

from loanframe.llm.interactions import FILTERS, filter_cells, filter_interactions

DOCUMENTS = "doc_id long, text string, source string, mask string"
LABELS = "doc_id long, quality int, toxic int"


def _expected(rows, labels):
    """(part, order, step) -> the eight counts, by applying the filters one after another."""
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    read = []
    for doc_id, text, source, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "".join(name for name, failed in zip(FILTERS, (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search(r"[#$%&*|]", text), any((t or "") == text and d is not None and (doc_id is None or d < doc_id) for d, t, _, _ in rows))) if failed)
        read.append((source or "", doc_id, fails))
    found, shares = {}, {}
    for order in map("".join, permutations(FILTERS)):
        for part in {part for part, _, _ in read}:
            here = [(doc_id, fails) for part_, doc_id, fails in read if part_ == part]
            left = here
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[1]]
                gone = [row for row in here if row not in left and name in row[1]]
                left = [row for row in left if name not in row[1]]
                found[part, order, step] = [len(left), len(removed), len(gone), sum(fails == name for _, fails in here),
                                            sum(d in good for d, _ in removed), sum(d in toxic for d, _ in removed)]
                shares[part, name] = shares.get((part, name), 0) + len(removed)
    return {key: [*counts, shares[key[0], key[1][key[2] - 1]]] for key, counts in found.items()}


def test_every_order_gives_the_counts_of_applying_it(spark):
    long = " ".join(f"word{k}" for k in range(250))
    rows = [(1, long, "a", None), (2, long, "a", "x"), (3, long, "b", None), (4, long + " #", "b", None), (5, "word " * 300, "b", None),
            (6, "SHOUTED # words", "a", None), (7, None, None, None), (8, "", "a", None), (9, long.upper(), "b", None), (None, long, "b", None),
            (10, "non\xa0breaking\u2003spaces " * 90, "b", None)]
    labels = [(2, 1, 0), (6, 0, 1), (9, 1, 1), (9, 0, 0), (77, 1, 1)]
    cells = filter_cells(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, LABELS))
    found = {tuple(row)[:3]: list(row)[3:] for row in filter_interactions(cells).collect()}
    assert found == _expected(rows, labels)


def test_rows_of_one_document_share_its_verdict_and_no_documents_give_no_rows(spark):
    rows = spark.createDataFrame([(1, "same", "a", None)] * 3 + [(2, "same", "a", None)], DOCUMENTS)
    labels = spark.createDataFrame([], LABELS)
    assert {(row["mask"] & 16, row["documents"]) for row in filter_cells(rows, labels).collect()} == {(0, 3), (16, 1)}
    assert filter_interactions(filter_cells(rows.limit(0), labels)).count() == 0


def test_fewer_filters_have_fewer_orders(spark):
    cells = spark.createDataFrame([("a", 3, 5, 1, 0), ("a", 0, 2, 0, 0)], "part string, mask int, documents long, good long, toxic long")
    found = {row["filter_order"]: row for row in filter_interactions(cells, "XY").filter("step = 2").collect()}
    assert set(found) == {"XY", "YX"}
    assert [found["XY"][name] for name in ("kept", "removed", "redundant", "shapley")] == [2, 0, 5, 5]
