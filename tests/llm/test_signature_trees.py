import random

import numpy as np
import pytest

from loggerlake.llm import signature_trees

SCHEMA = "doc_id bigint, text string, n_shingles int, component_id string"


def trigrams(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute_force(texts):
    sets = {i: trigrams(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if sets[a] and label[a] != label[b] and 100 * shared >= 90 * (len(sets[a]) + len(sets[b]) - shared):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {i: (len(sets[i]), label[i]) for i in texts}


def made_up_texts():
    """Few different words, so that unrelated texts share trigrams; copies with few edits, chains of edits, odd texts."""
    rng = random.Random(11)
    word = lambda: f"w{min(rng.randrange(60), rng.randrange(60))}"
    texts, passage = [], [word() for _ in range(90)]
    for _ in range(6):
        base = [word() for _ in range(rng.randrange(20, 200))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(8)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    chain = [word() for _ in range(120)]
    for _ in range(15):
        chain[rng.randrange(120)] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(chain))
    texts += [" ".join(passage + [word() for _ in range(rng.randrange(40))]) for _ in range(15)]
    texts += [" ".join(f"x{k}" for k in range(n)) for n in range(18, 26)]  # similarities just above and below 0.9
    texts += [None, None, "", " \n\t ", "one", "ONE", "one two", "One  Two\n", "é É", "a b c", "A b C", "word " * 5000]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("part_ngrams", [signature_trees.PART_NGRAMS, 300])
def test_components_equal_brute_force(spark, monkeypatch, part_ngrams):
    monkeypatch.setattr(signature_trees, "PART_NGRAMS", part_ngrams)
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, None, "x") for i, t in texts.items()], SCHEMA).repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in signature_trees.ngram_components(rows).collect()}
    assert got == brute_force(texts)


def test_traversal_leaves_out_only_pairs_that_cannot_link():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 400).astype(np.uint64)
    sets = sorted((np.unique(np.concatenate([base[: rng.integers(50, 400)], rng.integers(0, 2**63, rng.integers(1, 60)).astype(np.uint64)])) for _ in range(90)), key=len)
    left = {(a, b) for x, y in signature_trees.pairs_that_may_link(signature_trees.build_tree(sets)) for a, b in zip(x.tolist(), y.tolist())}
    similar = {(a, b) for a in range(90) for b in range(a + 1, 90) if signature_trees.similar(sets[a], sets[b])}
    assert similar and similar <= left and len(left) < 90 * 89 / 4


def test_empty_table_repeated_rows_and_missing_ids(spark):
    text = "a b c d e f"
    rows = spark.createDataFrame([(3, text, 1, ""), (3, text, 2, ""), (2, text.upper(), 3, ""), (None, text, 4, ""), (None, "z", 5, "")], SCHEMA)
    found = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in signature_trees.ngram_components(rows).collect())
    assert found == [(0, 0), (0, 2), (2, 2), (3, 2), (3, 2)]
    assert signature_trees.ngram_components(rows.limit(0)).collect() == []
