import random

import corpus_pipeline


def test_bad_documents_go_and_the_others_are_packed(spark, documents, workdir):
    rng = random.Random(6)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 9))) for _ in range(900)]
    texts = {i: " ".join(rng.choices(words, k=60)) for i in range(300)}
    for i in range(0, 100):
        # A made-up word stands for an insult.
        texts[i] += " grumbo"
    texts |= {300: texts[200] + " more", 301: "too short", 302: None, 303: "again and " * 40}
    documents(list(texts.items())).write.parquet(f"{workdir}/documents.parquet")
    labels = [(i, 1, int(i < 100)) for i in range(50, 200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    packed = corpus_pipeline.run(spark, workdir).collect()
    assert sorted(r.doc_id for r in packed) == list(range(100, 300))
    assert [name for name, _ in corpus_pipeline.STAGES][2] == "near duplicates"
