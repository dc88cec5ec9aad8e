"""Every stage on small made-up documents, and what stays in the end."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(900)]

    def text(n):
        return " ".join(rng.choices(words, k=n))
    item, copied = text(40), text(120)
    docs, labels = [], []
    for i in range(600):
        body, toxic, good = text(rng.randrange(30, 120)), i % 5 == 0, i % 7 > 0
        body = body + " scoundrel " + text(5) if toxic else body
        docs.append((i, body if good else body.replace(" ", "### "), "en", f"s{i % 3}", len(body)))
        labels.append((i, int(good), int(toxic)))
    docs += [(1000 + i, copied + " x" * (i % 2), "en", "s1", 5) for i in range(30)] + [(1000, copied, "en", "s1", 5)]
    docs += [(2000, text(30) + " " + item + " " + text(30), "en", None, 5), (None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    rows, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, rows, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        before, rows = rows, spark.read.parquet(f"{tmp_path}/{number}")
        assert rows.columns[:5] == before.columns[:5]
        kept[name] = [r.doc_id for r in rows.select("doc_id").collect()]
    clean = {i for i in range(600) if i % 5}
    assert clean <= set(kept["toxicity"]) and not {i for i in range(600) if i % 5 == 0} & set(kept["toxicity"])
    good = {i for i in clean if i % 7}
    assert len(good - set(kept["quality"])) <= 3 and len((clean - good) & set(kept["quality"])) <= 3
    assert sum(i is not None and 1000 <= i < 1030 for i in kept["near duplicates"]) == 1
    assert kept["near duplicates"].count(1000) == 1 and len(good - set(kept["near duplicates"])) <= 3
    assert set(kept["near duplicates"]) - set(kept["benchmark leaks"]) == {2000}
    assert rows.filter("taken <= 0 OR slots IS NULL").count() == 0 and rows.count() > 300
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == rows.count()
