"""The stages from raw documents to clean ones, on made-up rows."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def text(draw, letters="abcdefgh", n=60):
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 7))) for _ in range(n))


def test_rows_are_dropped_one_by_one(spark, tmp_path):
    """Documents without an id, or with the id of another text, don't share each other's fate."""
    draw = random.Random(3)
    unique = [(doc_id, text(draw)) for doc_id in (None, None, None, 7, 7, 8)]
    leaked, copied, again = text(draw), text(draw), text(draw)
    bad = [(None, "123 456"), (7, "--"), (None, f"{text(draw)} {leaked}"), (None, copied), (9, copied), (5, copied), (None, again), (None, again)]
    rows = [(k, t, "xx", None, len(t)) for k, t in unique + bad]
    docs = spark.createDataFrame(rows, DOCS)
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema == docs.schema
        docs = kept.checkpoint()
    order = lambda pairs: sorted(pairs, key=str)
    assert order((r.doc_id, r.text) for r in docs.collect()) == order([*unique, (5, copied), (None, again)])


def test_unlabelled_documents_with_letters_stay(spark, tmp_path):
    texts = ["some words", "Ünï", "語", "12 34", "", None]
    docs = spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(texts)], DOCS)
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()) == [0, 1, 2]


def test_columns_of_any_name_pass_through(spark, tmp_path):
    """Extra columns with names like those of the stages' own helpers keep their values."""
    extra = ["own_id", "_id", "_doc", "owner", "hidden", "component_id", "hash"]
    draw = random.Random(8)
    rows = [(k, f"{text(draw)} password = \"Xy7{k}pQ92mZ\"", "xx", None, 1, *[f"{c}{k}" for c in extra]) for k in range(4)]  # made-up passwords
    docs = spark.createDataFrame(rows, f"{DOCS}, {', '.join(f'{c} string' for c in extra)}")
    spark.createDataFrame([(1, text(draw))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    assert {tuple(r[c] for c in ["doc_id", *extra]) for r in docs.collect()} == {(k, *[f"{c}{k}" for c in extra]) for k in range(4)}
