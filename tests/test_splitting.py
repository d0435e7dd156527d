"""Hash split and exact split laws."""

from pyspark.sql import functions as F

from loanframe.operators import splitting


def _flags(df):
    return sorted((r.id, r.is_test) for r in df.collect())


def test_hash_split_is_stable_under_repartitioning_and_growth(spark):
    base = spark.range(0, 2000).withColumnRenamed("id", "id")
    a = _flags(splitting.with_test_flag(base))
    b = _flags(splitting.with_test_flag(base.repartition(7)))
    assert a == b
    grown = dict(_flags(splitting.with_test_flag(spark.range(0, 4000))))
    assert all(grown[i] == t for i, t in a)
    share = sum(t for _, t in a) / len(a)
    assert 0.25 < share < 0.35


def test_exact_split_counts(spark):
    for n, k in [(10, 3), (11, 4), (1, 1), (0, 0), (333, 100)]:
        df = spark.range(0, n)
        flags = splitting.split_exact(df).collect()
        assert len(flags) == n
        assert sum(r.is_test for r in flags) == k


def test_exact_split_follows_hash_order(spark):
    df = spark.range(0, 500)
    flagged = splitting.split_exact(df).withColumn("h", splitting.split_hash())
    rows = sorted(flagged.collect(), key=lambda r: (r.h, r.id))
    flags = [r.is_test for r in rows]
    k = sum(flags)
    assert flags == [True] * k + [False] * (len(flags) - k)


def test_exact_split_with_many_copies_at_the_cut(spark):
    # made-up ids: one id repeated many times, so the cut lands among its copies
    ids = list(range(20)) + [7] * 50
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(4)
    flags = splitting.split_exact(df).collect()
    assert len(flags) == len(ids)
    assert sum(r.is_test for r in flags) == (3 * len(ids) + 9) // 10
