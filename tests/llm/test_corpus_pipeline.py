import os

import corpus_pipeline
from loggerlake.llm.secret_findings import REPLACEMENT


def test_stages_work_on_what_the_one_before_kept(spark, tmp_path):
    """A made-up table with one case for each stage: an undetermined text, copies, a benchmark passage and a secret."""
    english = "the river rises after the rain and the water of the spring runs clear through the old valley in the morning"
    german = "der Fluss steigt nach dem Regen und das Wasser der Quelle fliesst klar durch das alte Tal am fruehen Morgen"
    passage = " ".join(f"question{k}" for k in range(30))
    texts = [f"{text} number {k} of {k * 7919} readings" for k in range(40) for text in (english[k:] + english[:k], german[k:] + german[:k])]
    long = " ".join(f"{w} water{k}" for k, w in enumerate((english + " " + english).split()))
    texts += [long, long + " again", f"{english} {passage} {english}", "12 34 !!", None, f'the water token = "9f8a1c4e7b2d60539f8a1c4e7b2d6053" of the river and the rain']
    rows = [(k, t, "de" if k < 80 and k % 2 else "en", "made-up", len(t or "")) for k, t in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    root = str(tmp_path)
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(os.path.join(root, "benchmark.parquet"))
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(os.path.join(root, f"stage{number}"))
        before, docs = docs, spark.read.parquet(os.path.join(root, f"stage{number}"))
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == before.columns
    undetermined, copy, leak, secret = {83, 84}, {81}, {82}, 85
    assert kept[0] == set(range(86)) - undetermined
    assert kept[0] - kept[1] >= copy and 80 in kept[1] and 82 in kept[1]
    assert kept[1] - kept[2] == leak
    assert kept[2] == kept[3] == kept[4] and secret in kept[4]
    assert REPLACEMENT in before.where(f"doc_id = {secret}").first()["text"]
    assert docs.where("size(token_ids) > 0").count() == len(kept[4])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, root).select("doc_id").collect()} == kept[4]
