"""The stages on small documents built here.  Toxic words, addresses and labels are made up for the test."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark, scratch):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]

    def words(n):
        return rng.choices(vocabulary, k=n)

    passage = words(60)
    texts = {i: " ".join(words(80)) for i in range(400)}
    toxic = set(range(0, 100, 2))
    for i in toxic:
        texts[i] += " nastyword"
    texts[301] = texts[300]
    texts[303], texts[305] = (" ".join([*words(40), *passage, *words(40)]) for _ in range(2))
    texts[307] += " mail a@b.co"
    texts |= {500: None, 501: ""}
    rows = [(i, t, "en", None, len(t or "")) for i, t in texts.items()]
    rows += [rows[399], (None, "no id at all", None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(0, 300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            docs.write.parquet(f"{scratch}/{name}")
            docs = spark.read.parquet(f"{scratch}/{name}")
        seen[name] = docs.collect()
    ids = {name: sorted(r.doc_id for r in found if r.doc_id is not None) for name, found in seen.items()}
    assert ids["toxicity"] == sorted([*(set(texts) - toxic), 399])
    clean = sorted(set(texts) - toxic - {301, 501})
    assert ids["near_duplicates"] == ids["repeated_passages"] == ids["personal_data"] == clean
    final = {r.doc_id: r for r in seen["personal_data"]}
    assert len(final[303].text.split()) == len(final[305].text.split()) == 80
    assert final[307].text.endswith(" mail [EMAIL]") and final[307].n_chars == len(final[307].text)
    assert final[350].text == texts[350] and final[500].text is None and final[None].text == "no id at all"
    assert set(ids["packing"]) == set(clean)
