"""The stages on a small corpus made up for the test: each removes what it is for and nothing else."""

import random

import corpus_pipeline

RNG = random.Random(9)
WORDS = ["".join(RNG.choice("abdehilmnorstu") for _ in range(RNG.randrange(2, 8))) for _ in range(800)]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def test_stages(spark, tmp_path):
    docs = [(i, prose(80), "en", "a") for i in range(200)]
    toxic = [(200 + i, f"{prose(30)} idiot {prose(30)} moron {prose(9)}", "en", "a") for i in range(80)]
    copies = [(300 + i, docs[i][1].upper(), None, "b") for i in range(20)]
    near = [(400 + i, docs[40 + i][1] + " end", "en", None) for i in range(20)]
    item = prose(40)
    leaks = [(500 + i, f"{prose(20)} {item} {prose(20)}", "en", "a") for i in range(5)]
    table = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    table([*docs, *toxic, *copies, *near, *leaks, (600, None, None, None)], "doc_id long, text string, lang string, source string", "documents")
    table([(i, 0) for i in range(150)] + [(200 + i, 1) for i in range(60)], "doc_id long, toxic int", "labels")
    table([(1, item)], "item_id long, text string", "benchmark")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == {*range(20, 200), *range(300, 320), 600}
    assert out[300].decoded == copies[0][1] and len(out[300].ids) > 80
    assert out[600].decoded == ""


def test_stages_keep_columns_and_take_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, kept int")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and out.count() == 0
