from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from tests.llm.samples import generate_text

ITEM = generate_text(100, 40)
PASSAGE = generate_text(101, 90)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_removes_bad_data_and_preserves_clean_text(spark, docs_of, folder):
    clean_texts = [
        generate_text(1, 3000),
        generate_text(2, 100),
        f"{generate_text(3, 1000)} {ITEM[:120]}",
    ]
    texts_with_passage = [
        f"{generate_text(4, 80)}<{PASSAGE}>",
        f"[{PASSAGE}]{generate_text(5, 80)}",
    ]
    bad_texts = [
        None,
        "1234 ...",
        clean_texts[0],
        clean_texts[0] + " abc",
        f"{generate_text(6, 60)} {ITEM}",
    ]
    metadata_columns = {
        "lang": lit("xx"),
        "source": lit("test"),
        "n_chars": length("text").cast("bigint"),
    }
    docs_of(clean_texts + texts_with_passage + bad_texts).withColumns(
        metadata_columns
    ).write.parquet(f"{folder}/documents.parquet")

    rows = corpus_pipeline.run(spark, folder).orderBy("doc_id").collect()
    shortened_texts = [f"{generate_text(4, 80)}<>", f"[]{generate_text(5, 80)}"]
    assert [(row.doc_id, row.text) for row in rows] == list(
        enumerate(clean_texts + shortened_texts)
    )
    for row in rows:
        assert row.n_chars == len(row.text) and row.n_tokens == len(row.token_ids) > 0
        assert row.decoded_sha256 == sha256(row.text.encode()).hexdigest()


def test_removes_repeats_meeting_word_or_byte_threshold(spark, docs_of, folder):
    passages = [generate_text(7, 52), generate_text(8, 50), "語" * 67 + "本" * 67]
    assert [250 < len(passage.encode()) < 400 for passage in passages] == [
        True,
        True,
        False,
    ]
    docs_df = docs_of(
        [f"{marker}{passage}{marker}" for passage in passages for marker in "<>"]
    )
    rows = (
        corpus_pipeline.cut_repeated_passages(spark, docs_df, folder)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows[::2]] == ["<<", f"<{passages[1]}<", "<<"]


def test_removes_repeat_of_many_short_words(spark, docs_of, folder):
    passage = " ".join(map(str, range(51)))
    docs_df = docs_of([f"{marker} {passage} {marker}" for marker in "<>"])
    assert {
        row.text
        for row in corpus_pipeline.cut_repeated_passages(
            spark, docs_df, folder
        ).collect()
    } == {"<<", ">>"}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_empty_input(spark, odd_docs, folder, stage):
    docs_df = odd_docs.withColumns(
        {"lang": when(col("doc_id") > 4, "xx"), "n_chars": lit(None).cast("bigint")}
    )
    result_df = stage(spark, docs_df, folder)
    rows = result_df.collect()
    assert rows and all(
        row["a.b"] == row["contaminated"] == row["repeats"] == "extra" for row in rows
    )
    assert stage is corpus_pipeline.tokenize or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), folder).collect() == []


def test_language_filter_drops_only_non_alphabetic_texts_when_unlabelled(
    spark, docs_of, folder
):
    docs_df = docs_of(["é", "12", None]).withColumn("lang", lit(None).cast("string"))
    assert [
        row.text
        for row in corpus_pipeline.filter_languages(spark, docs_df, folder).collect()
    ] == ["é"]


def test_language_filter_avoids_leakage_from_documents_own_label(spark, folder):
    # The languages and gibberish texts are synthetic.
    alphabets = {"aa": "abcdef", "bb": "ghijkl", "cc": "mnopqr", "d:d": "stuvwx"}
    clean_rows = [
        (generate_text(seed, 200, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for seed in range(8)
    ]
    ideographs = "".join(map(chr, range(0x4E00, 0x5600)))
    rare_language_rows = [
        (generate_text(1, 200, "абвгде"), "ee"),
        *((generate_text(seed, 20, ideographs), "ff") for seed in range(4)),
    ]
    valid_rows = [
        *clean_rows,
        *rare_language_rows,
        (generate_text(9, 200, "abcdef"), None),
    ]
    gibberish_rows = [
        *[(generate_text(1, 200, "αβγδεζ"), "aa")] * 3,
        (generate_text(2, 200, "אבגדהו"), None),
    ]
    docs = [(doc_id, *doc) for doc_id, doc in enumerate(valid_rows + gibberish_rows)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    filtered_rows = corpus_pipeline.filter_languages(spark, docs, folder).collect()
    assert sorted(row.doc_id for row in filtered_rows) == list(range(len(valid_rows)))
