"""Promotion rules on small registries built here (all ids and scores are made up)."""

import datetime as dt

from loanframe import schema as S
from loanframe.operators import registry


def _runs(spark, rows):
    t = dt.datetime(2020, 1, 1)
    full = [(rid, exp, "Training", "FINISHED", t, t, "x", tags, metrics)
            for rid, exp, tags, metrics in rows]
    return spark.createDataFrame(full, S.RUNS_SCHEMA)


def _versions(spark, rows):
    t = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(n, v, r, s, t, None) for n, v, r, s in rows], S.VERSIONS_SCHEMA)


def _experiments(spark, rows):
    t = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(e, e, m, "dev", "active", t) for e, m in rows],
                                 S.EXPERIMENTS_SCHEMA)


def test_promotion_cases(spark):
    c = {"candidate": "true"}
    runs = _runs(spark, [
        ("a1", "e0", c, {"roc": 0.7}), ("p0", "e0", {}, {"roc": 0.9}),        # production better
        ("b1", "e1", c, {"roc": 0.9}), ("b2", "e1", c, {"roc": 0.9}),         # tie, tie with prod
        ("p1", "e1", {}, {"roc": 0.9}),
        ("c1", "e2", c, {"roc": 0.95}), ("p2", "e2", {}, {"roc": 0.6}),       # candidate better
        ("d1", "e5", {"candidate": "TRUE"}, {"roc": 0.99}),                  # no candidate
        ("f1", "e6", c, {"roc": 0.5}),                                       # no production
        ("g1", "e7", c, {"roc": float("nan")}), ("g2", "e7", c, None),       # no usable score
    ])
    versions = _versions(spark, [("m0", 1, "p0", "Production"), ("m1", 1, "x", "Production"),
                                 ("m1", 2, "p1", "Production"), ("m2", 3, "p2", "Production"),
                                 ("m2", 4, "zz", "Archived"), ("m5", 1, "q", "Production")])
    exps = _experiments(spark, [("e0", "m0"), ("e1", "m1"), ("e2", "m2"), ("e5", "m5"),
                                ("e6", "m6"), ("e7", "m7")])
    d = {r.experiment_id: r for r in registry.promotion_decision(exps, runs, versions).collect()}
    assert not d["e0"].promote
    assert d["e1"].promote and d["e1"].candidate_run_id == "b1"
    assert d["e2"].promote and d["e2"].production_roc == 0.6
    assert not d["e5"].promote and d["e5"].candidate_run_id is None
    assert d["e6"].promote and d["e6"].production_roc == -1.0
    assert not d["e7"].promote
    after = {(r.name, r.version): r.run_id for r in registry.promote_version(exps, runs, versions).collect()}
    assert after[("m1", 3)] == "b1" and after[("m2", 5)] == "c1" and after[("m6", 1)] == "f1"
    assert after[("m1", 1)] == "x"


def test_production_run_is_not_promoted_again(spark):
    runs = _runs(spark, [("r1", "e1", {"candidate": "true"}, {"roc": 0.9})])
    versions = _versions(spark, [("m1", 1, "r1", "Production")])
    exps = _experiments(spark, [("e1", "m1")])
    d = registry.promotion_decision(exps, runs, versions).collect()[0]
    assert not d.promote


def test_clear_candidates_keeps_other_tags(spark):
    runs = _runs(spark, [("r1", "e", {"candidate": "true", "owner": "a"}, None),
                         ("r2", "e", {"candidate": "TRUE"}, None), ("r3", "e", {}, None)])
    got = {r.run_id: r.candidate for r in registry.clear_candidates(runs).collect()}
    assert got == {"r1": "false", "r2": "TRUE", "r3": None}
    tags = {r.run_id: r.tags for r in runs.select("run_id", registry.cleared_tags().alias("tags")).collect()}
    assert tags["r1"] == {"candidate": "false", "owner": "a"}
