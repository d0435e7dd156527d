"""Saved logistic models: validity, single-model scoring and many-model scoring.

A saved model is a row ``(run_id, predictors, weights, intercept)`` plus its
category dictionary ``(run_id, column_name, value, code)``. It predicts 1 when
``intercept + sum(weight * feature) > 0``; coded predictors take the model's
own code for the row's value (-1 when null or unseen), numeric predictors
their value with null and NaN as 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanframe import schema as S
from loanframe.functions.metrics import confusion_sums
from loanframe.functions.parsing import zero_fill
from loanframe.operators.encoding import UNSEEN_CODE, encode
from loanframe.operators.sizing import bounded_broadcast, materialize, table_bytes


def lengths_match() -> Column:
    """As many weights as predictors."""
    return F.size("weights") == F.size("predictors")


def names_known() -> Column:
    """Every predictor name is one of the 17."""
    known = F.array(*[F.lit(p) for p in S.PREDICTORS])
    return F.forall("predictors", lambda p: F.array_contains(known, p))


def valid_artifacts(artifacts: DataFrame, require_known_names: bool = True) -> DataFrame:
    """Artifacts a scorer can use: matching lengths and, by default, known names."""
    cond = lengths_match()
    if require_known_names:
        cond = cond & names_known()
    return artifacts.where(cond)


@dataclass(frozen=True)
class Model:
    """One saved model's coefficients, small enough to hold on the driver."""

    run_id: str
    predictors: tuple
    weights: tuple
    intercept: float
    registered_name: str | None = None

    @staticmethod
    def from_row(row) -> "Model":
        return Model(row["run_id"], tuple(row["predictors"]), tuple(row["weights"]),
                     float(row["intercept"]))

    @property
    def coded(self) -> list[str]:
        return [c for c in S.CODED_PREDICTORS if c in self.predictors]


class ModelNotFound(LookupError):
    """No usable model for the requested run or model name."""


def load_model(artifacts: DataFrame, run_id: str) -> Model:
    """The valid artifact of ``run_id`` (one row is brought to the driver)."""
    rows = valid_artifacts(artifacts).where(F.col("run_id") == run_id).limit(1).collect()
    if not rows:
        raise ModelNotFound(f"run {run_id!r} has no valid saved model")
    return Model.from_row(rows[0])


def margin_expression(model: Model, prefix: str = "") -> Column:
    """intercept + sum of weight * feature over the model's listed predictors."""
    total = F.lit(model.intercept)
    for name, weight in zip(model.predictors, model.weights):
        total = total + F.lit(float(weight)) * F.col(prefix + name)
    return total


def model_features(df: DataFrame, model: Model, codes: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the model's predictors as numbers.

    Coded predictors are looked up in the model's own dictionary (a
    size-checked broadcast join per column); numeric predictors get null and
    NaN as 0.
    """
    coded = model.coded
    numeric = [p for p in S.NUMERIC_PREDICTORS if p in model.predictors]
    base = df.select(*keep, *[F.col(c).alias(f"__f_{c}") for c in coded],
                     *[zero_fill(c).alias(f"__f_{c}") for c in numeric])
    if not coded:
        return base
    dictionary = (codes.where((F.col("run_id") == model.run_id)
                              & F.col("column_name").isin(coded))
                  .dropDuplicates(["column_name", "value"])
                  .select(F.concat(F.lit("__f_"), F.col("column_name")).alias("column_name"),
                          "value", "code"))
    return encode(base, dictionary, [f"__f_{c}" for c in coded])


def score(df: DataFrame, model: Model, codes: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``margin`` and ``prediction`` (1 when margin > 0)."""
    feats = model_features(df, model, codes, keep)
    margin = margin_expression(model, prefix="__f_")
    return feats.select(*keep, margin.alias("margin"),
                        (margin > 0).cast("int").alias("prediction"))


def risk_reasons(rows: DataFrame, usual: DataFrame, model: Model, codes: DataFrame, key: str, top: int = 4) -> DataFrame:
    """key, rank, predictor, contribution: what raised the risk of each row predicted bad, most first.

    A contribution is the predictor's weight (summed when listed repeatedly)
    times the distance of the row's value from the mean over ``usual``, 0 without
    any such rows. ``net`` is never a reason: it is known only after the outcome.
    Contributions of 0 or less don't count; ties go by predictor name.
    """
    weights: dict[str, float] = {}
    for name, weight in zip(model.predictors, model.weights):
        if name != "net":
            weights[name] = weights.get(name, 0.0) + weight
    means = model_features(usual, model, codes, []).agg(F.count(F.lit(1)), *[F.avg(f"__f_{name}").alias(name) for name in weights]).first()
    parts = F.array(*[F.struct((F.lit(weight) * (F.lit(float(means[name] or 0)) - F.col(f"__f_{name}"))).alias("lowered"),
                               F.lit(name).alias("predictor")) for name, weight in weights.items()])
    raised = F.slice(F.sort_array(F.filter(parts, lambda part: part["lowered"] < 0)), 1, top)
    bad = model_features(rows, model, codes, [key]).where(margin_expression(model, prefix="__f_") > 0)
    return (bad.select(key, F.posexplode(raised).alias("place", "part"))
            .select(key, (F.col("place") + 1).alias("rank"), "part.predictor", (-F.col("part.lowered")).alias("contribution")))


# ---------------------------------------------------------------------------
# A model for each row
# ---------------------------------------------------------------------------


def _weight(predictor: str) -> Column:
    """A saved model's weight of ``predictor``; 0 when it isn't listed, the sum when it is repeatedly."""
    listed = F.filter(F.arrays_zip("predictors", "weights"), lambda x: x["predictors"] == predictor)
    return F.aggregate(listed, F.lit(0.0), lambda total, x: total + x["weights"])


def score_by_run(rows: DataFrame, artifacts: DataFrame, codes: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``margin`` and ``prediction``, each row scored by the model of its ``run_id``.

    Weights are joined by run, codes by run and value; both sides are broadcast
    only when their size allows, so pass the artifacts that can occur. Rows whose
    run is null or has no valid saved model get a null margin and prediction.
    """
    weights = materialize(
        valid_artifacts(artifacts).dropDuplicates(["run_id"]).select(
            "run_id", "intercept", *[_weight(p).alias(f"__w_{p}") for p in S.PREDICTORS]))
    entries = materialize(codes.join(weights.select("run_id"), "run_id", "left_semi")
                          .groupBy("run_id", "column_name", "value").agg(F.min("code").alias("code")))
    size = table_bytes(entries)
    out = rows.join(bounded_broadcast(weights), "run_id", "left")
    for c in S.CODED_PREDICTORS:
        side = entries.where(F.col("column_name") == c).select("run_id", F.col("value").alias(c), F.col("code").alias(f"__code_{c}"))
        out = out.join(bounded_broadcast(side, size), ["run_id", c], "left")
    margin = F.col("intercept")
    for p in S.PREDICTORS:
        feature = F.coalesce(f"__code_{p}", F.lit(UNSEEN_CODE)) if p in S.CODED_PREDICTORS else zero_fill(p)
        margin = margin + F.col(f"__w_{p}") * feature
    return out.select(*keep, margin.alias("margin"), (margin > 0).cast("int").alias("prediction"))


# ---------------------------------------------------------------------------
# Many models in one pass
# ---------------------------------------------------------------------------

# Models compared per pass over the rows; bounds the margins held in memory.
MODELS_PER_PASS = 2000
# Models counted per pass over the rows, and those of them that are multiplied at
# once: with ROWS_PER_COUNT rows, their products fit a core's cache.
COUNTED_PER_PASS = 16_000
MODELS_AT_ONCE = 1000
# Pairs of a row and a model computed again at once.
PAIRS_AT_ONCE = 100_000
# Dictionary entries held per pass, about 100 bytes each on the driver. A model
# with more of them is scored by itself, with joins.
ENTRIES_PER_PASS = 1_000_000
# Rows whose margins are held at once or, when counting, that are compared for what they have in common.
ROWS_PER_BLOCK = 1000
# Rows whose coded values are looked up together when counting, and rows then
# multiplied at once; up to 255, so that a byte holds their count.
ROWS_PER_LOOKUP = 4000
ROWS_PER_COUNT = 250
# Coded predictors, those with the most values first: rows sorted by them share most values with their neighbours.
_SORTED_BY = ["addr_state", "purpose", "home_ownership", "application_type", "term", "verification_status"]
# Most that rounding can change a margin of 17 terms, as a share of them: 20 times half a unit in
# the last place of single precision, and as much of double, each with room to spare.
_SINGLE_ERROR, _DOUBLE_ERROR = 2e-6, 1e-14


def _model_tables(models: list[Model], dictionary: pd.DataFrame) -> dict:
    """Arrays that score every model of a batch with one matrix product.

    ``dictionary`` has one row per entry: model (its place in the batch),
    column_name, value and code. Codes stay sparse: each column has its values,
    where the entries of a value start, and each entry's model and contribution.
    """
    numeric = S.NUMERIC_PREDICTORS
    w_num = np.zeros((len(numeric), len(models)))
    coded_w = {c: np.zeros(len(models)) for c in S.CODED_PREDICTORS}
    for j, model in enumerate(models):
        for name, weight in zip(model.predictors, model.weights):
            if name in coded_w:
                coded_w[name][j] += weight
            else:
                w_num[numeric.index(name), j] += weight
    lookups = {}
    for c, weights in coded_w.items():
        own = dictionary[dictionary["column_name"] == c]
        place, values = pd.factorize(own["value"], sort=True)
        order = np.argsort(place, kind="stable")
        model = own["model"].to_numpy(dtype=int)[order]
        lookups[c] = (pd.Index(values, dtype=object), np.searchsorted(place[order], np.arange(len(values) + 1)),
                      model, own["code"].to_numpy(dtype=float)[order] * weights[model], UNSEEN_CODE * weights)
    return {"intercepts": np.array([m.intercept for m in models], dtype=float), "w_num": w_num, "lookups": lookups}


def _margins(tables: dict, rows: pd.DataFrame) -> np.ndarray:
    """Margin of every row under every model of a batch."""
    x = rows[S.NUMERIC_PREDICTORS].to_numpy(dtype=float, na_value=0.0)
    margins = np.where(np.isnan(x), 0.0, x) @ tables["w_num"] + tables["intercepts"]
    for c, lookup in tables["lookups"].items():
        place, words = pd.factorize(rows[c].astype(object), use_na_sentinel=False)
        margins += _value_table(lookup, words)[place]
    return margins


def _value_table(lookup: tuple, words) -> np.ndarray:
    """What each of ``words`` adds to the margin under every model."""
    values, starts, model, contribution, unseen = lookup
    table = np.tile(unseen, (len(words), 1))
    for k, value in enumerate(values.get_indexer(pd.Index(words, dtype=object))):
        if value >= 0:
            entries = slice(starts[value], starts[value + 1])
            table[k, model[entries]] = contribution[entries]
    return table


@np.errstate(over="ignore", invalid="ignore")
def _predicted_bad(tables: dict, rows: pd.DataFrame) -> np.ndarray:
    """How many rows have a margin above 0 under each model of a batch.

    Blocks of rows are multiplied in single precision, as steps from what the
    block has in common. Each model's weights are first divided by the most that
    rounding can change its margins, so that a product above 1 is surely above 0
    and one of -1 or less surely isn't. Margins in between are computed again in
    double, as are all of a block's under models with values beyond any number.
    """
    x = rows[S.NUMERIC_PREDICTORS].to_numpy(dtype=float, na_value=0.0)
    x = np.where(np.isnan(x), 0.0, x)
    coded = []
    for c, lookup in tables["lookups"].items():
        place, words = pd.factorize(rows[c].astype(object), use_na_sentinel=False)
        coded.append((place, _value_table(lookup, words)))
    w_num, intercepts = tables["w_num"], tables["intercepts"]
    sizes = np.abs(w_num)
    counts = np.zeros(len(intercepts), np.int64)
    products = np.empty(ROWS_PER_COUNT * MODELS_AT_ONCE, np.float32)
    above = np.empty(products.shape, bool)
    unclear = []
    for start in range(0, len(x), ROWS_PER_BLOCK):
        block = slice(start, start + ROWS_PER_BLOCK)
        low, high = x[block].min(axis=0), x[block].max(axis=0)
        middle, reach = (low + high) / 2, (high - low) / 2
        common = middle @ w_num + intercepts
        whole = np.abs(middle) @ sizes + np.abs(intercepts)
        differ = reach != 0
        steps, weights = [(x[block] - middle)[:, differ] / reach[differ]], [w_num[differ] * reach[differ, None]]
        for place, table in coded:
            present, at = np.unique(place[block], return_inverse=True)
            usual = table[present[0]]
            common += usual
            whole += np.abs(usual)
            steps.append(at[:, None] == np.arange(1, len(present)))
            weights.append(table[present[1:]] - usual)
        steps = np.hstack([*steps, np.ones((len(at), 1))]).astype(np.float32)
        weights = np.vstack([*weights, common])
        size = np.abs(weights).sum(axis=0)
        finite = np.isfinite(size + whole)
        weights *= np.where(finite, 1 / (_SINGLE_ERROR * size + _DOUBLE_ERROR * whole + 1e-300), 0)
        weights[:, ~finite] = 0
        weights = weights.astype(np.float32)
        for row in range(0, len(steps), ROWS_PER_COUNT):
            for model in range(0, len(counts), MODELS_AT_ONCE):
                some, models = steps[row:row + ROWS_PER_COUNT], slice(model, model + MODELS_AT_ONCE)
                shape = len(some), len(counts[models])
                product, over = (buffer[:shape[0] * shape[1]].reshape(shape) for buffer in (products, above))
                np.matmul(some, weights[:, models], out=product)
                found, possible = (np.greater(product, np.float32(limit), out=over).view(np.uint8).sum(axis=0, dtype=np.uint8)
                                   for limit in (1, -1))
                counts[models] += found
                close = np.flatnonzero(found != possible)
                if len(close):
                    i, j = np.nonzero(np.abs(product[:, close]) <= 1)
                    unclear.append((start + row + i, model + close[j]))
    if unclear:
        i, j = (np.concatenate(part) for part in zip(*unclear))
        for some in range(0, len(i), PAIRS_AT_ONCE):
            row, model = i[some:some + PAIRS_AT_ONCE], j[some:some + PAIRS_AT_ONCE]
            exact = np.einsum("ij,ji->i", x[row], w_num[:, model]) + intercepts[model]
            for place, table in coded:
                exact += table[place[row], model]
            counts += np.bincount(model[exact > 0], minlength=len(counts))
    return counts


def _with_entries(artifacts: DataFrame, codes: DataFrame) -> DataFrame:
    """Valid models with the number of their dictionary entries."""
    sizes = codes.where(F.col("column_name").isin(S.CODED_PREDICTORS)).groupBy("run_id").agg(F.count(F.lit(1)).alias("entries"))
    return (valid_artifacts(artifacts).select("run_id", "predictors", "weights", "intercept")
            .join(sizes, "run_id", "left").fillna(0, ["entries"]))


def _passes(groups: Iterator[list], models_per_pass: int) -> Iterator[list]:
    """Lists of groups whose models fit one pass; a group is a list of artifact rows scored together."""
    batch, known, entries = [], set(), 0
    for group in groups:
        sizes = {row["run_id"]: row["entries"] for row in group}
        new = sizes.keys() - known
        if batch and (len(known) + len(new) > models_per_pass or entries + sum(sizes[m] for m in new) > ENTRIES_PER_PASS):
            yield batch
            batch, known, entries, new = [], set(), 0, sizes.keys()
        batch.append(group)
        known |= new
        entries += sum(sizes[m] for m in new)
    if batch:
        yield batch


def _broadcast_tables(models: list[Model], codes: DataFrame):
    """The arrays of a batch, sent to every executor."""
    spark = codes.sparkSession
    places = spark.createDataFrame([(m.run_id, j) for j, m in enumerate(models)], "run_id string, model int")
    dictionary = (codes.where(F.col("column_name").isin(S.CODED_PREDICTORS) & F.col("value").isNotNull())
                  .join(F.broadcast(places), "run_id").groupBy("model", "column_name", "value").agg(F.min("code").alias("code")))
    return spark.sparkContext.broadcast(_model_tables(models, dictionary.toPandas()))


def _blocks(batches: Iterator[pd.DataFrame], rows: int = ROWS_PER_BLOCK) -> Iterator[pd.DataFrame]:
    return (b.iloc[i:i + rows] for b in batches for i in range(0, len(b), rows))


def confusion_by_model(rows: DataFrame, artifacts: DataFrame, codes: DataFrame,
                       group_cols: list[str] | tuple = (),
                       models_per_pass: int = COUNTED_PER_PASS) -> DataFrame:
    """Confusion counts of every valid model on ``rows``, in one pass per model batch.

    ``rows`` carries the clean predictors (coded columns as text), ``label``
    and ``group_cols``. Each task sorts its rows by their coded values, computes
    the margins of many models for blocks of alike rows with one matrix product
    and emits, once at its end, per-(model, group) counts, which Spark then sums:
    no (row, model) pairs are ever materialized or shuffled. Models are streamed to the driver in
    batches bounded by ``models_per_pass`` and their dictionary entries; when
    more than one pass is needed the rows are materialized once first.
    Output: run_id, *group_cols, tp, fp, tn, fn. Without ``group_cols`` a model
    has zero counts when there are no rows.
    """
    spark = rows.sparkSession
    group_cols = list(group_cols)
    feats = (rows.select(*S.CODED_PREDICTORS, *S.NUMERIC_PREDICTORS, "label", *group_cols)
             .sortWithinPartitions("label", *group_cols, *_SORTED_BY))
    counts = [T.StructField(n, T.LongType()) for n in ("tp", "fp", "tn", "fn")]
    out_schema = T.StructType([T.StructField("run_id", T.StringType()), *[rows.schema[g] for g in group_cols], *counts])

    def counted(models: list[Model]) -> DataFrame:
        ids = [m.run_id for m in models]
        shared = _broadcast_tables(models, codes)

        def count(batches):
            totals = {}
            for pdf in _blocks(batches, ROWS_PER_LOOKUP):
                keys = pdf[group_cols].astype(object).assign(bad=pdf["label"] == 1)
                keys = keys.where(keys.notna(), None)
                for key, idx in keys.groupby([*group_cols, "bad"], dropna=False, sort=False).indices.items():
                    *key, bad = key if isinstance(key, tuple) else (key,)
                    found = _predicted_bad(shared.value, pdf.iloc[idx])
                    none = np.zeros_like(found)
                    key = tuple(None if (v is None or v != v) else v for v in key)
                    totals[key] = totals.get(key, 0) + np.stack(
                        [found, none, none, len(idx) - found] if bad else [none, found, len(idx) - found, none])
            for key, sums in totals.items():
                frame = pd.DataFrame({"run_id": ids})
                for g, v in zip(group_cols, key):
                    frame[g] = v
                frame["tp"], frame["fp"], frame["tn"], frame["fn"] = sums
                yield frame

        return feats.mapInPandas(count, out_schema)

    results, ids = [], []
    # computed in many tasks first; the one that hands the models over only reads them
    chosen = materialize(_with_entries(artifacts, codes)).coalesce(1).toLocalIterator()
    for batch in _passes(([row] for row in chosen), models_per_pass):
        if len(results) == 1:
            feats = materialize(feats)  # more passes follow: compute the rows once
        models = [Model.from_row(row) for row, in batch]
        ids += [m.run_id for m in models]
        if batch[0][0]["entries"] > ENTRIES_PER_PASS:
            scored = score(feats, models[0], codes, ["label", *group_cols])
            results.append(scored.groupBy(F.lit(models[0].run_id).alias("run_id"), *group_cols).agg(*confusion_sums()))
        else:
            results.append(counted(models))
    if not results:
        return spark.createDataFrame([], out_schema)
    if not group_cols:
        results.append(spark.createDataFrame([(i, 0, 0, 0, 0) for i in ids], out_schema))
    total = results[0]
    for r in results[1:]:
        total = total.unionByName(r)
    return (total.groupBy("run_id", *group_cols)
            .agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "tn", "fn")]))


def reversed_verdicts(rows: DataFrame, pairs: DataFrame, artifacts: DataFrame, codes: DataFrame,
                      models_per_pass: int = MODELS_PER_PASS) -> DataFrame:
    """How often a new model's prediction differs from an old one's, for many pairs in one pass over ``rows``.

    ``pairs`` holds (run_id, old_run_id), each once; those in which either run
    has no valid saved model are left out. Output: run_id, old_run_id, rows,
    newly_bad (new 1, old 0) and newly_good (new 0, old 1), zeros without rows.
    Passes are bounded as in :func:`confusion_by_model`; pairs of one old model
    come together, so that it is scored once.
    """
    spark = rows.sparkSession
    schema = "run_id string, old_run_id string, rows long, newly_bad long, newly_good long"
    feats = rows.select(*S.CODED_PREDICTORS, *S.NUMERIC_PREDICTORS)
    known = materialize(_with_entries(artifacts, codes))
    new = known.select("run_id", F.struct("*").alias("new"))
    old = known.select(F.col("run_id").alias("old_run_id"), F.struct("*").alias("old"))
    loaded = pairs.join(new, "run_id").join(old, "old_run_id").orderBy("old_run_id", "run_id").select("new", "old")

    def compared(batch: list) -> DataFrame:
        place = {row["run_id"]: row for group in batch for row in group}
        ids = {run_id: j for j, run_id in enumerate(place)}
        shared = _broadcast_tables([Model.from_row(row) for row in place.values()], codes)
        names = [(a["run_id"], b["run_id"]) for a, b in batch]
        first, second = (np.array([ids[pair[k]] for pair in names]) for k in (0, 1))

        def count(batches):
            n, bad, good = 0, np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
            for pdf in _blocks(batches):
                pred = _margins(shared.value, pdf) > 0
                n += len(pdf)
                bad += (pred[:, first] & ~pred[:, second]).sum(axis=0)
                good += (~pred[:, first] & pred[:, second]).sum(axis=0)
            yield pd.DataFrame(names, columns=["run_id", "old_run_id"]).assign(rows=n, newly_bad=bad, newly_good=good)

        return feats.mapInPandas(count, schema)

    def joined(a: Model, b: Model) -> DataFrame:
        once = score(feats, a, codes, feats.columns).withColumnRenamed("prediction", "__new")
        both = score(once, b, codes, ["__new"])
        return both.agg(F.count(F.lit(1)).alias("rows"), F.count_if((F.col("__new") == 1) & (F.col("prediction") == 0)).alias("newly_bad"),
                        F.count_if((F.col("__new") == 0) & (F.col("prediction") == 1)).alias("newly_good")).select(
            F.lit(a.run_id).alias("run_id"), F.lit(b.run_id).alias("old_run_id"), "*")

    results, names = [], []
    for batch in _passes((list(row) for row in loaded.toLocalIterator()), models_per_pass):
        if len(results) == 1:
            feats = materialize(feats)
        names += [(a["run_id"], b["run_id"], 0, 0, 0) for a, b in batch]
        if sum({row["run_id"]: row["entries"] for row in batch[0]}.values()) > ENTRIES_PER_PASS:
            results.append(joined(*map(Model.from_row, batch[0])))
        else:
            results.append(compared(batch))
    total = spark.createDataFrame(names, schema)
    for r in results:
        total = total.unionByName(r)
    return total.groupBy("run_id", "old_run_id").agg(*[F.sum(c).alias(c) for c in ("rows", "newly_bad", "newly_good")])
