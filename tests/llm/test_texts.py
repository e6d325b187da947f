"""Text operators against brute force and round trips.  All texts are made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from feedwright.llm import byte_pairs, language_id, licence_scan, overlap_join, packing, simple8b, token_files, toxicity
from feedwright.llm.shingles import shingle_set
from feedwright.llm.storage import discard, new_folder, stored
from feedwright.llm.tokens import WordEncoder, tokenizer_file

ODD = [None, "", " ", "one", "One  two\n three", "MIT License, cc by 4.0", "don't  stop...\n\n É x", "a b " * 3000]
SCHEMA = "doc_id long, text string, lang string, toxicity int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, 7) for i, t in enumerate(texts)], SCHEMA)


def ids_of(name, text, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_packing_places_every_id_once(spark):
    rows = packing.pack_documents(table(spark, ODD), tokenizer_file("word_bpe_49k.json")).toPandas()
    for doc, text in enumerate(ODD):
        ids, own = ids_of("word_bpe_49k.json", text, 2), rows[rows.doc_id == doc].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length, strict=True)]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= packing.WINDOW


def test_best_fit_takes_the_tightest_sequence():
    assert packing.best_fit_decreasing([7, 6, 4, 3, 1], 10) == [(0, 0), (1, 0), (1, 6), (0, 7), (2, 0)]


def test_token_files_return_what_was_written(spark):
    files = token_files.write_token_files(table(spark, ODD), tokenizer_file("byte_bpe_50k.json"), new_folder(spark, "tokens"))
    rows, start = token_files.read_token_files(files).toPandas().sort_values("doc_id"), 0
    for row, text in zip(rows.itertuples(), ODD, strict=True):
        ids = ids_of("byte_bpe_50k.json", text, 0)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_simple8b_round_trip_with_escapes():
    values = np.array([random.Random(n).getrandbits(bits) for n, bits in enumerate([1, 3, 16, 32, 61, 64] * 1500)], np.uint64)
    words, _, escapes = simple8b.encode(values)
    assert len(escapes) and (simple8b.decode(words, escapes) == values).all()


def test_byte_pairs_equal_the_reference_library(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    pattern = byte_pairs.PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S").replace(r"[^\s", r"[^\s")
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    rows = byte_pairs.encode_and_decode(table(spark, ODD), path).toPandas().sort_values("doc_id")
    for row, text in zip(rows.itertuples(), ODD, strict=True):
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_near_duplicates_equal_all_pairs(spark):
    chance = random.Random(4)
    bases = [[f"w{chance.randrange(400)}" for _ in range(chance.choice([3, 30, 90]))] for _ in range(12)]
    texts = [None, "", "  "]
    for _ in range(120):
        words = list(chance.choice(bases))
        for _ in range(chance.randrange(4)):
            words[chance.randrange(len(words))] = f"x{chance.randrange(99)}"
        texts.append(" ".join(words))
    sets = [set(shingle_set(t).tolist()) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    rows = overlap_join.near_duplicates(table(spark, texts)).toPandas().sort_values("doc_id")
    assert rows.n_shingles.tolist() == [len(s) for s in sets]
    assert rows.component_id.tolist() == component


def test_licence_phrases_and_texts(spark):
    isc = licence_scan.resources.files("feedwright.llm").joinpath("licences", "isc.txt").read_text("utf-8")
    rows = licence_scan.scan_licences(table(spark, [*ODD, f"x {isc} y"])).toPandas().sort_values("doc_id").set_index("doc_id")
    assert rows.labels.tolist() == ["", "", "", "", "", "cc-by,mit", "", "", "isc"]
    assert (rows.n_base[5], rows.first_word[5], rows.last_word[5], rows.base_labels[5]) == (2, 0, 2, "cc-by,mit")
    assert rows.score.between(0, 1).all() and rows.n_base[8] == 0


@pytest.mark.parametrize("texts", [[], ODD])
def test_classifiers_score_odd_and_no_rows(spark, texts):
    docs = table(spark, texts)
    toxic = toxicity.score_toxicity(docs, toxicity.train_on(docs, docs.selectExpr("doc_id", "CAST(NULL AS INT) AS toxic")))
    language = language_id.predict_languages(docs, language_id.train_on(docs))
    assert toxic.count() == language.count() == len(texts)
    assert {r.lang_pred for r in language.collect()} <= {"und"}


def test_toxic_stems_count_anywhere_in_a_word(spark):
    chance = random.Random(3)
    plain = ["".join(chance.choices("abcdefghij", k=chance.randrange(3, 9))) for _ in range(300)]
    signs = [chr(0x4E00 + n) for n in range(200)]
    made_up = ["zumprok", "wolxqurt", "\u7000\u7001\u7002\u7003"]  # stand for insults

    def text(*added):
        words = [*chance.choices(plain, k=20), "".join(chance.choices(signs, k=12)), *added]
        return " ".join(chance.sample(words, len(words)))

    toxic = np.arange(600) % 3 // 2
    texts = [text(*chance.choices(made_up, k=2)) if y else text() for y in toxic]
    order = np.random.default_rng(1).permutation(600)
    model = toxicity.train([texts[i] for i in order], toxic[order], 0.3)
    hidden = ["abcdefghijzumprok", "hijabcdef-wolxqurt", "hijabcdef/zumprok", "hijabcdef.wolxqurt", "abcdezumprokabcde", "".join(signs[:20]) + made_up[2] + "".join(signs[20:30])]
    rows = toxicity.score_toxicity(table(spark, [text(), *(text(w, w) for w in hidden)]), model).orderBy("doc_id").toPandas()
    assert (rows.toxicity >= toxicity.TOXIC).tolist() == [False] + [True] * len(hidden)


def test_texts_in_equal_parts_of_several_languages_are_kept(spark):
    chance = random.Random(5)
    letters = {"aa": "abcdef", "bb": "ghijkl", "cc": "mnopqr", "dd": "stuvwx"}

    def passage(lang):
        return " ".join("".join(chance.choices(letters[lang], k=5)) for _ in range(60))

    rows = [(n, passage(lang), lang) for n, lang in enumerate([*letters] * 30)]
    rows += [(1000, " ".join(map(passage, letters)), None), (1001, "12 34 56", None)]
    kept = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {r[0] for r in rows} - {1001}


def test_classifiers_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").filter("held_out").toPandas()
    hits = ((rows.predicted == 1) & (rows.toxic == 1)).sum()
    assert hits / (rows.toxic == 1).sum() > 0.7 and hits / (rows.predicted == 1).sum() > 0.8
    named = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, folder).join(named, "doc_id").filter("held_out AND lang IS NOT NULL").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.97


def test_words_whose_lower_case_ends_in_a_mark_and_number_signs(spark):
    texts = [" İ,", "aİ. bİ İ!c", "½", "² Ⅷ", "½ a"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        for text in texts:
            assert WordEncoder(tokenizer_file(name)).encode(text) == ids_of(name, text, 2)[:-1].tobytes()
    assert [language_id.has_letter(t) for t in texts] == [True, True, False, False, True]


def test_discard_deletes_only_stored_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    given, own = spark.read.parquet(f"{tmp_path}/given"), stored(spark.range(3).toDF("n"), "own")
    files = own.inputFiles()
    discard(given)
    discard(own)
    assert given.count() == 3 and not any(os.path.exists(f.removeprefix("file://")) for f in files)
