import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lotpulse.llm import near_duplicates as module
from lotpulse.llm.near_duplicates import drop_near_duplicates, is_marked, marks_of, near_duplicates, rare_items


def plain_groups(texts, words, percent):
    """Smallest reachable id of every text, from all pairs."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group, [len(s) for s in sets]


def families(seed, size=260):
    """Made-up texts: copies with a few or many words changed, a shared passage, short and empty ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(2000)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    texts = [None, "", " \n", "one", "ONE", "one two", "One  two", "a b c"]
    while len(texts) < size:
        base = rng.choices(vocabulary, k=rng.choice([5, 30, 120]))
        for _ in range(rng.choice([1, 1, 3, 12])):
            copy = [rng.choice(vocabulary) if rng.random() < rng.choice([0, 0.02, 0.05, 0.15]) else w for w in base]
            texts.append(" ".join(copy) + (f" {passage}" if rng.random() < 0.4 else ""))
    return texts


def test_groups_equal_those_of_all_pairs(documents):
    for seed, words in ((1, 2), (2, 5)):
        texts = families(seed)
        group, sizes = plain_groups(texts, words, 80)
        rows = {r.doc_id: r for r in near_duplicates(documents(list(enumerate(texts))), words, 80).collect()}
        assert len(rows) == len(texts)
        assert [rows[i].component_id for i in range(len(texts))] == group
        assert [rows[i].n_shingles for i in range(len(texts))] == sizes
        assert all(rows[i].kept == (group[i] == i) for i in range(len(texts)))


def test_one_document_of_each_group_stays_with_all_its_columns(documents):
    text = " ".join(np.arange(50).astype(str))
    docs = documents([(3, text), (5, text + " 50"), (9, "something else entirely here now"), (9, "something else entirely here now"), (None, "no id but this text"), (7, None)])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 3), (False, 7), (False, 9), (True, 0)]


def test_different_texts_with_one_id_are_judged_apart(documents):
    copy, own = " ".join(np.arange(50).astype(str)), " ".join(np.arange(100, 150).astype(str))
    kept = drop_near_duplicates(documents([(3, copy), (5, copy), (5, own), (5, own), (8, own + " x"), (None, "y"), (None, "y")]))
    assert sorted((r.doc_id or 0, r.text[:3]) for r in kept.collect()) == [(0, "y"), (3, "0 1"), (5, "100")]
    assert drop_near_duplicates(documents([])).count() == 0


def test_an_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0


def test_colliding_sets_are_found_once(documents, monkeypatch):
    plans, full_sets = [], module.full_sets

    def noted(docs, keys, words):
        plans.append(keys._jdf.queryExecution().toString())
        return full_sets(docs, keys, words)

    monkeypatch.setattr(module, "full_sets", noted)
    near_duplicates(documents([(1, "a b c"), (2, "a b c d")]))
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_flags_let_all_marked_keys_pass_and_hardly_any_other(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 200_000)
    marked, others = keys[:100_000], keys[100_000:]
    marks = marks_of(spark.range(len(marked)).limit(0).select(F.col("id").alias("key")))
    assert not is_marked(marks, keys).any()
    marks = marks_of(spark.createDataFrame(pa.table({"key": marked})))
    assert is_marked(marks, marked).all()
    assert is_marked(marks, others).mean() < 0.01


def test_items_are_moved_once(spark):
    sets = spark.range(100).select(F.col("id").alias("key"), F.array(F.col("id") % 7, F.lit(50)).alias("items"))
    nullable = sets.select(F.nullif("key", F.lit(-1)).alias("key"), "items")
    items = nullable.select("key", F.explode("items").alias("item"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = rare_items(nullable, items, F.lit(2), F.lit(2))._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plan.count("REPARTITION_BY_COL") == 2 and plan.count("ReusedExchange") == 1
