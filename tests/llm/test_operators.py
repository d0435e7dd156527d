"""Operators on small tables with answers worked out by hand or by brute force."""

import re

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from loanframe.llm import archives, contamination, languages, licences, mixing, repeats, secrets, simhash, toxicity, vectors
from loanframe.llm.components import connected_components
from loanframe.llm.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hits string"


@pytest.fixture(scope="module")
def documents(spark):
    # Texts and credentials are made up for the test.
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(0, f"Start. {passage.title()} end", "en", "a", 1, None), (1, f"Start. {passage.title()} end", "en", "a", 1, "x"),
            (2, None, None, None, None, None), (3, "", "en", "b", 0, None), (4, 'token = "abcdefgh12" tail', "en", "b", 5, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_components_of_a_chain_and_a_pair(spark):
    edges = spark.createDataFrame([(k + 1, k) for k in range(10, 40)] + [(3, 2), (2, 3), (5, 5)], "a long, b long")
    found = {row["node"]: row["component"] for row in connected_components(edges).collect()}
    assert found == {**{k: 10 for k in range(10, 41)}, 2: 2, 3: 2}


def test_trie_finds_all_near_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 150, dtype=np.uint64)
    values = np.unique(np.concatenate([base, base ^ np.uint64(5), base ^ np.uint64(2**40 + 2**3 + 1)]))
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    assert set(simhash._trie_pairs(values, 3)) == {(i, j) for i, j in zip(*np.nonzero(near)) if i < j}


def test_simhash_groups_copies_and_wordless_texts(documents):
    found = {row["doc_id"]: row for row in simhash.simhash_groups(documents).collect()}
    assert [found[k]["component_id"] for k in range(5)] == [0, 0, 2, 2, 4]
    assert found[2]["fingerprint"] == "0" * 16


def test_contaminated_words_are_found_and_cut(spark, documents):
    items = spark.createDataFrame([(7, "one two three four five six seven eight nine ten"), (8, None), (9, "tail")], "item_id long, text string")
    found = {row["doc_id"]: row for row in contamination.find_contamination(documents, items).collect()}
    assert (len(found[0]["hits"]), found[0]["items"], found[4]["items"], found[2]["n_words"]) == (10, ["7"], ["9"], 0)
    cut = {row["doc_id"]: row["text"].split() for row in contamination.cut_contamination(documents, items).collect() if row["text"]}
    assert cut[0] == ["Start.", "Eleven", "end"]


def _contamination(texts, items):
    """Positions hit and items per text, by comparing every window with every other."""
    def words(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    found = []
    for own in map(words, texts):
        hit, names = set(), set()
        for name, item in items:
            size = min(10, len(words(item)))
            windows = [words(item)[k:k + size] for k in range(len(words(item)) - size + 1)] if size else []
            for start in range(len(own)):
                if own[start:start + size] in windows:
                    hit |= set(range(start, start + size))
                    names.add(str(name))
        found.append((len(own), sorted(hit), sorted(names)))
    return found


@pytest.mark.parametrize("block_bytes", [16_000_000, 300])
def test_contamination_equals_comparing_every_window(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(9)

    def text(size):
        return " ".join(rng.choice(["a", "b", "É"], size))

    items = [(k, text(size)) for k, size in enumerate((12, 11, 14, 3, 9, 10, 20, 40))] + [(20, None), (21, "..."), (3, "b a")]
    texts = [text(size) for size in rng.integers(0, 60, 25)] + [None, "", items[7][1].upper(), items[6][1].replace(" ", "-")]
    ids = [None if k % 7 == 3 else 2**53 + 1 + k // 2 for k in range(len(texts))]  # some missing, some repeated
    rows = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    found = contamination.find_contamination(rows, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = [(i, *row) for i, row in zip(ids, _contamination(texts, items))]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_secrets_link_weak_parts_only_together(spark):
    # Credentials are made up for the test.
    rows = [(1, "user=bob pwd=abcd http://x.example"), (2, "user=bob pwd=abcd"), (3, "password: token = 12345678"), (4, None)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"], row["kind"], row["start"], row["end"]) for row in found) == [
        (1, "endpoint", 18, 34), (1, "identifier", 0, 8), (1, "weak_secret", 9, 17)]


def test_redaction_keeps_other_text(documents):
    texts = {row["doc_id"]: row["text"] for row in secrets.redact_secrets(documents).collect()}
    assert texts[4] == '[secret]" tail' and texts[2] is None and texts[3] == ""


def test_mix_reaches_its_budget(spark):
    rows = spark.createDataFrame([(k, "w " * 10, "abc"[k % 3]) for k in range(300)], "doc_id long, text string, source string")
    taken = {row["source"]: row["n"] for row in mixing.mix_sources(rows).join(rows, "doc_id").groupBy("source").agg({"taken": "sum"}).toDF("source", "n").collect()}
    assert taken["a"] == 2000 and abs(taken["b"] - 5000 / 3) <= 20 and abs(taken["c"] - 2500 / 3) <= 20


def test_disguised_words_are_restored(spark):
    texts = spark.createDataFrame([("the moron sat there",), ("a clown and an idiot",), (None,)] * 30, "text string")
    model = toxicity.letter_model(texts)
    assert [toxicity.restore(x, model) for x in ("m0r0n", "1d1ot", "clooown")] == ["moron", "idiot", "clown"]


def test_long_disguises_count_and_tables_without_labels_score_zero(spark):
    # Texts and labels are made up for the test.
    rows = [(k, f"what a moron number {'abcdefghij'[k % 10] * 3}" if k % 2 else f"a table stands {'klmnopqrst'[k % 10] * 3}", "x") for k in range(1, 80)]
    texts = spark.createDataFrame(rows + [(100, "what a m" + "0" * 60 + "r0n", "x")], "doc_id long, text string, toxicity string")
    labels = texts.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    scored = {row["doc_id"]: row["score"] for row in toxicity.learned_toxicity(texts, labels, "score").collect()}
    assert scored[100] >= 0.3 > scored[2]
    for documents, known in ((texts, labels.limit(0)), (texts.limit(0), labels)):
        assert {row["score"] for row in toxicity.learned_toxicity(documents, known, "score").collect()} <= {0.0}


def test_toxicity_learns_disguised_words_and_counts_copies_once(spark):
    # Texts and labels are made up for the test; "river" occurs in many copies of one toxic text.
    rng = np.random.default_rng(4)
    words = ["".join(x) for x in rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (300, 6))]
    rows = [(f"{words[3 * k]} {words[3 * k + 1]} {w} {words[3 * k + 2]}", t) for k, (w, t) in
            enumerate([("moron", 1), ("m0r0n", 1), ("table", 0), ("chair", 0), ("stone", 0)] * 20)]
    rows += [(f"a river runs past the mill and the town {'x' * k}", 1) for k in range(1, 30)] + [("", 0), (None, 1), ("text", None)]
    texts = spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.letter_model(texts)
    shares = toxicity.fit_toxicity(texts, model)
    asked = spark.createDataFrame([(1, "what a m0r0n"), (2, "a river runs"), (3, None), (4, "")], "doc_id long, text string")
    scores = {row["doc_id"]: row["toxicity"] for row in toxicity.score_toxicity(asked, model, shares).collect()}
    assert scores[1] > 0.5 and max(scores[k] for k in (2, 3, 4)) < 0.3


def test_repeats_go_from_the_later_document(documents):
    found = {row["doc_id"]: row for row in repeats.remove_repeats(documents).collect()}
    assert [found[k]["n_removed"] for k in range(5)] == [0, found[1]["n_bytes"], 0, 0, 0] and found[1]["n_spans"] == 1


def test_repeats_equal_a_search_of_every_string(spark):
    rng = np.random.default_rng(3)
    letters = "".join(rng.choice(list("abcd é"), 1500))
    texts = {k: ("=" * (40 + 9 * k) + letters[start:start + size]).encode() for k, (start, size) in
             enumerate(zip(rng.integers(0, 1200, 30).tolist(), rng.integers(10, 400, 30).tolist()))}
    rows = spark.createDataFrame([(k, raw.decode()) for k, raw in texts.items()], "doc_id long, text string")
    first = {}
    for k, raw in texts.items():
        for at in range(len(raw) - 49):
            first.setdefault(raw[at:at + 50], k)
    for row in repeats.remove_repeats(rows).collect():
        raw = texts[row["doc_id"]]
        gone = {at + n for at in range(len(raw) - 49) if first[raw[at:at + 50]] < row["doc_id"] for n in range(50)}
        assert bytes(row["kept"]) == bytes(x for at, x in enumerate(raw) if at not in gone)
        assert row["n_removed"] == len(gone) and row["n_spans"] == sum(at - 1 not in gone for at in gone)


def test_archives_round_trip(spark, tmp_path):
    rows = [(3, "http://a", "x" * 200), (1, "http://b", "x" * 200), (2, None, None), (4, "http://c", "é\r\n\r\n")]
    target = f"file://{tmp_path}/archives"
    index = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), target)
    found = {row["page_id"]: row for row in archives.read_archives(index, target).collect()}
    assert (found[3]["record_type"], found[3]["refers_to"], found[3]["payload_bytes"]) == ("revisit", "1", 200)
    assert bytes(found[4]["payload"]).decode() == "é\r\n\r\n" and found[2]["payload_bytes"] == 0


def test_every_page_row_gives_one_record(spark, tmp_path):
    rows = [(2**53 + 1, "http://a", "x" * 200)] * 2 + [(2**53 + 3, "http://b", "x" * 200)] * 2 + [(None, None, "x" * 200), (5, "http://c", "y" * 200), (5, "http://c", "z")]
    target = f"file://{tmp_path}/archives"
    index = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), target)
    found = [(row["page_id"], row["record_type"], row["refers_to"], row["payload_bytes"]) for row in archives.read_archives(index, target).collect()]
    first = 2**53 + 1
    assert sorted(map(str, found)) == sorted(map(str, [(first, "response", None, 200)] * 2 + [(first + 2, "revisit", str(first), 200)] * 2 + [
        (None, "response", None, 200), (5, "response", None, 200), (5, "response", None, 1)]))


def test_vectors_link_within_labels(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    rows = [(k, v.tolist(), 1) for k, v in enumerate(np.concatenate([base, base[:20] * 2, base[:20] + 0.01]))]
    rows += [(200, base[0].tolist(), 2), (201, None, 1), (202, [0.0] * 16, 1), (203, base[0].tolist(), None)]
    found = {row["vec_id"]: row for row in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert all(found[k]["n_links"] == 2 and found[k + 80]["component_id"] == k for k in range(20))
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in (30, 200, 201, 202, 203))


def test_licence_lines_and_languages(spark):
    texts = [(1, "Text.\nReleased under the MIT License.", "en"), (2, None, "en"), (3, "123", None)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert [(row["doc_id"], row["line"], row["licence"]) for row in licences.find_licences(rows).collect()] == [(1, 1, "MIT")]
    predicted = languages.predict_languages(rows, languages.fit_languages(rows)).select("doc_id", "predicted.lang_pred").collect()
    assert {row["doc_id"]: row["lang_pred"] for row in predicted} == {1: "en", 2: "und", 3: "und"}


def test_licence_texts_headers_and_notices_anywhere(spark):
    header = 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.\n'
    full = dict(licences.known_templates())["BSD-3-Clause"].replace("copyright holder", "author")
    texts = [(1, "Copyright A. Body, released under\nthe MIT License. More text.\nLicensed under CC BY 4.0."), (2, "# Code\n" + header), (3, f"Title\n\n{full}\nEnd")]
    found = licences.find_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"], row["line"], row["licence"]) for row in found) == [(1, 0, "MIT"), (1, 2, "CC-BY-4.0"), (2, 1, "Apache-2.0"), (3, 2, "BSD-3-Clause")]


def test_notices_get_the_version_they_name_and_denials_none(spark):
    notice = "This work is licensed under the GNU General Public License"
    texts = [notice + ".", notice + ", version 1.", notice + ", version 2.", notice + ", version 3.", "Not released under the MIT License."]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["licence"] for row in found} == {0: "GPL", 1: "GPL-1.0", 2: "GPL-2.0", 3: "GPL-3.0"}


def _check_links(spark, values, *settings):
    """Compare links and groups with those of a search over all pairs."""
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    group = np.arange(len(values))
    while (lower := np.where(near, group, len(values)).min(axis=1)).tolist() != group.tolist():
        group = lower
    rows = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(values)], "vec_id long, embedding array<double>, label int")
    found = {row["vec_id"]: (row["n_links"], row["component_id"]) for row in vectors.link_vectors(rows, 0.98, *settings).collect()}
    assert found == {k: (int(near[k].sum()) - 1, int(group[k])) for k in range(len(values))}


def test_vectors_link_across_shards(spark):
    rng = np.random.default_rng(5)
    _check_links(spark, np.concatenate([rng.normal(size=(500, 4)), [1, 2, 3, 4] + rng.normal(size=(200, 4)) / 3]), 10)


def test_vectors_find_a_single_link_among_loose_clusters(spark):
    rng, side = np.random.default_rng(6), np.eye(16)[0] * 4
    values = np.concatenate([side + rng.normal(size=(150, 16)), rng.normal(size=(100, 16)) - side])
    _check_links(spark, np.concatenate([values, values[[203]] + 0.01]))


def test_vectors_link_in_groups_far_apart(spark):
    rng, side = np.random.default_rng(7), np.eye(16)[0]
    _check_links(spark, np.concatenate([side + rng.normal(size=(80, 16)) / 50, rng.normal(size=(60, 16)) / 50 - side]))


def test_vectors_of_a_large_group_give_few_rows():
    values = np.eye(8)[0] + np.random.default_rng(8).normal(size=(600, 8)) / 100
    found = vectors.compare(pd.DataFrame({"node": range(600), "copies": 1, "v": list(values), "asks": True, "answers": True}), 0.98)
    assert found["n"].sum() == 600 * 599 and len(found) <= 3 * 600


def test_rows_without_an_id_of_their_own_pass_every_stage(spark, tmp_path):
    # Texts and credentials are made up for the test.
    passage = "one two three four five six seven eight nine ten"
    rows = [(5, "the same text of a few words", "a"), (5, "the same text of a few words", "a"), (5, f"alpha beta {passage} gamma", "a"),
            (None, "entirely other words stand in here", "a"), (None, 'note token = "abcdefgh12" tail', "a"), (7, f"{passage} delta epsilon zeta", "a")]
    clashing = ["size", "taken", "toxicity", "hits", "items", "start", "kind", "weight"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", *[f"'old' as {name}" for name in clashing])
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    names = docs.columns
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect() == docs.collect()
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[1:]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert sorted(str(row["doc_id"]) for row in docs.collect()) == ["5", "5", "7", "None", "None"], name
        assert name == "mixing" or docs.columns == names
    texts = {row["text"] for row in docs.collect()}
    assert not any("three" in text or "abcdefgh12" in text for text in texts) and len(texts) == 5


def test_rare_languages_are_learned_and_repeated_texts_count_once(spark):
    # Texts are made up for the test.
    rows = [(f"plain words number {k}", "en") for k in range(3000)] + [("the very same words", "en")] * 2000 + [("ωψφ χξζ", "el"), ("ζξχ ψωφ", "el")]
    texts = spark.createDataFrame(rows, "text string, lang string")
    sample = languages.sample_texts(texts, 200).collect()
    assert len({row["text"] for row in sample}) == len(sample) <= 102
    asked = spark.createDataFrame([(1, "φωψ ξχζ"), (2, "words and number")], "doc_id long, text string")
    predicted = languages.predict_languages(asked, languages.fit_languages(texts, 200)).select("doc_id", "predicted.lang_pred").collect()
    assert {row["doc_id"]: row["lang_pred"] for row in predicted} == {1: "el", 2: "en"}


def test_ids_of_many_documents_travel_in_few_rows():
    rng = np.random.default_rng(5)
    own = [np.unique(rng.integers(0, 400, 90, dtype=np.uint64)) for _ in range(50)]
    packed = repeats._packed([(7 * k % 50, [ids, ids // np.uint64(9)]) for k, ids in enumerate(own)], 4)
    assert len(packed) == 4
    assert packed["ids"].str.len().sum() == 8 * sum(map(len, own)) and packed["keys"].str.len().sum() == 4 * sum(map(len, own))
    found = pd.concat([repeats._compared(bucket) for _, bucket in packed.groupby("bucket")])
    holders = {}
    for k, ids in enumerate(own):
        for i in ids.tolist():
            holders.setdefault(i, set()).add(7 * k % 50)
    repeated = {(doc, i) for i, docs in holders.items() for doc in docs if doc > min(docs)}
    assert set(found[~found["open"]][["doc_id", "id"]].itertuples(index=False, name=None)) == repeated
    owners = {}
    for i, docs in holders.items():
        owners.setdefault(i // 9, set()).add(min(docs))
    assert set(found[found["open"]][["doc_id", "id"]].itertuples(index=False, name=None)) == {
        (min(docs), i) for i, docs in holders.items() if len(owners[i // 9]) > 1}
