"""The corpus pipeline from end to end.  All texts are made up for the test."""

import random

import corpus_pipeline


def test_the_pipeline_keeps_clean_documents_and_their_columns(spark, tmp_path):
    chance = random.Random(8)
    letters = {"aa": "abcdef", "bb": "uvwxyz"}

    def text(lang, *added):
        words = ["".join(chance.choices(letters[lang], k=chance.randrange(3, 8))) for _ in range(60)] + list(added)
        return " ".join(chance.sample(words, len(words)))

    insults = ["zumprok", "wolxqurt"]  # stand for insults
    rows = [(n, text(lang, *insults * 3) if n % 4 == 3 else text(lang), lang) for n, lang in enumerate([*letters] * 150)]
    rows += [(1000, rows[0][1], "aa"), (1001, rows[0][1] + " more", None), (1002, None, None), (1003, "", "aa"), (1004, "12 34", None)]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, lang string, toxicity int, LANG_PRED string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, int(n % 4 == 3)) for n in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {(r.toxicity, r.LANG_PRED) for r in kept.collect()} == {(7, "x")}
    assert corpus_pipeline.keep_languages(spark, docs, "").columns == docs.columns
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {n for n in range(300) if n % 4 != 3}
    assert len(packed & clean) > 0.97 * len(clean) and len(packed - clean) < 5
    assert not packed & {1000, 1001, 1002, 1003, 1004}
