import os

import corpus_pipeline
from tidewater.llm import bpe


def test_stages_on_planted_rows(spark, tmp_path):
    item = "please list all of the rivers that flow from the high hills to the cold sea in spring"
    passage = " ".join(f"shared{i}" for i in range(40))
    words = lambda tag, n=60: " ".join(f"{tag}{i}" for i in range(n))
    rows = [
        (1, words("a"), "en"), (2, words("a"), "en"),  # copies
        (3, f"{words('b')} {passage}", "en"), (4, f"{passage} {words('c')}", None),
        (5, f"{words('d')} {item}", "en"), (6, "12 34", "fr"), (7, None, "fr"), (8, words("e"), "fr"),
    ]
    docs = spark.createDataFrame([(i, t, l, None, 0, "x") for i, t, l in rows], "doc_id long, text string, lang string, source string, n_chars long, language string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(result) == [1, 3, 4, 8]
    assert result[4].text == words("c") and result[3].text.endswith(passage)
    decoded = bpe.decode_ids(corpus_pipeline.run(spark, str(tmp_path)), bpe.vocabulary_path())
    assert decoded.where("decoded <> text").count() == 0


def test_documents_without_any_language_label_stay(spark, tmp_path):
    rows = [(1, "the cat sat", None), (2, "où est-il", None), (3, "12 34", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_stages_keep_the_columns_and_take_empty_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs, folder).count() == 0
