"""The whole pipeline on small made-up tables."""

import corpus_pipeline

WORDS = "amber birch cedar delta ember frost grove heron inlet juniper kelp lark maple nettle otter pine quartz reed".split()


def prose(seed, length=60):
    """Made-up text that differs from seed to seed."""
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i) % len(WORDS)] + str((seed * 31 + i) % 97) for i in range(length))


def save(documents, folder, rows, benchmark, toxic):
    spark = documents.sparkSession
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(doc_id, 1, int(doc_id in toxic)) for doc_id, _ in rows if doc_id is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, documents, scratch):
    item = prose(1000, 30)
    rows = [(i, prose(i)) for i in range(60)]
    rows += [(100, prose(3)), (101, prose(3).replace(" ", "  ")), (102, prose(70, 300)), (103, prose(70, 300) + " more")]
    rows += [(104, f"{prose(71)} {item} {prose(72)}"), (105, None), (106, ""), (None, prose(73)), (2, prose(2))]
    # "grumbol" and "fnarg" stand in for insults.
    toxic = range(200, 240)
    rows += [(i, f"{prose(i)} you grumbol fnarg grumbol") for i in toxic]
    save(documents(rows), scratch, rows, [("a", item), ("b", None)], toxic)
    pieces = corpus_pipeline.run(spark, scratch).collect()
    kept = {piece.doc_id for piece in pieces}
    assert kept == {*range(60), 102, 105, None}
    assert sum(piece.doc_id == 2 and piece.start == 0 for piece in pieces) == 1


def test_pipeline_of_an_empty_table(spark, documents, scratch):
    save(documents([(1, "x")]).where("false"), scratch, [], [], ())
    assert corpus_pipeline.run(spark, scratch).count() == 0
