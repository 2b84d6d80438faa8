import random

from pyspark.sql import functions as F

from loggerlake.llm.graph import connected_components
from loggerlake.llm.near_duplicates import near_duplicate_components, without_near_duplicates

SCHEMA = "doc_id bigint, text string, value int, n_shingles string"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if sets[a] and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {i: (len(sets[i]), label[i], label[i] == i) for i in texts}


def made_up_texts():
    """Random words; edited copies with chains of small steps, texts sharing a passage, short texts with longer copies, and odd ones."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(5000)}"
    texts, passage = [], [word() for _ in range(60)]
    base = [word() for _ in range(150)]
    for _ in range(25):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    for _ in range(8):
        base[rng.randrange(150)] = word()
        texts.append(" ".join(base))
    texts += [" ".join([word() for _ in range(rng.randrange(80))] + passage) for _ in range(20)]
    for n in [34, 35] * 40:  # 30 or 31 shingles, and 40 or 41 with the words added
        short = [word() for _ in range(n)]
        texts += [" ".join(short), " ".join(short + [word() for _ in range(10)])]
    texts += [None, None, "", " \n\t ", "one", "ONE", "one two three", "One  Two\nThree", "é É", "É É", "a b c d e", "a b c d e f"]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_components_equal_brute_force(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, None, "x") for i, t in texts.items()], SCHEMA).repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicate_components(rows).collect()}
    assert got == brute_force(texts)


def test_groups_larger_than_a_block_stay_whole(spark, monkeypatch):
    monkeypatch.setattr("loggerlake.llm.near_duplicates.BLOCK_TEXTS", 4)
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, 1, None) for i, t in texts.items()], SCHEMA)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicate_components(rows).collect()}
    assert got == brute_force(texts)


def test_one_text_of_a_group_stays_and_null_ids_stay(spark):
    text = "a b c d e f g h"
    rows = spark.createDataFrame([(3, text, 1, "x"), (1, text.upper(), 2, "y"), (None, text, 3, "z"), (7, "other words", 4, "")], SCHEMA)
    kept = without_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert {r["value"] for r in kept.collect()} == {2, 3, 4}
    assert without_near_duplicates(rows.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r["component_id"] for r in connected_components(chain).collect()} == {0}
