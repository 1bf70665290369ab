from __future__ import annotations

from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from lendtally.llm.language import (
    identify_languages,
    keep_known_languages,
    fit_language_filters,
)
from lendtally.llm.queries import document_languages
from tests.compare import collect_rows
from tests.llm.samples import generate_text, read_table_rows

# Use 11 synthetic languages so the language bitmask needs two bytes. Adjacent languages share half their alphabet.
ALPHABETS = {
    f"l{i}": "".join(chr(0x4E00 + 3 * i + offset) for offset in range(6))
    for i in range(11)
}


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (lang, generate_text(1, 3000 if lang == "l0" else 400, alphabet))
        for lang, alphabet in ALPHABETS.items()
    ]
    rows += [(None, "unlabelled"), ("mute", "123"), ("l1", None)]
    return spark.createDataFrame(rows, "lang string, text string")


def test_distinguishes_more_than_eight_languages(examples, docs_of):
    filters = fit_language_filters(examples)
    texts = [generate_text(2, 40, alphabet) for alphabet in ALPHABETS.values()]
    assert sorted(filters.languages) == sorted(ALPHABETS)
    filtered_df = keep_known_languages(
        docs_of([*texts, generate_text(3, 40), "12", None]), filters
    )
    assert collect_rows(filtered_df, "doc_id", "lang_pred") == list(
        enumerate(ALPHABETS)
    )


def test_prediction_uses_full_text(examples, docs_of):
    text = (
        generate_text(2, 20_000, ALPHABETS["l3"])
        + " "
        + generate_text(2, 30_000, ALPHABETS["l9"])
    )
    assert (
        identify_languages(docs_of([text]), fit_language_filters(examples))
        .first()
        .lang_pred
        == "l9"
    )


def test_corrects_for_false_positives_in_saturated_filters(examples):
    filters = fit_language_filters(examples, max_filter_bytes=4000)
    match_rates, _ = filters.shares(
        pa.array(
            [
                generate_text(3, 3000).encode(),
                generate_text(3, 300, ALPHABETS["l1"]).encode(),
            ]
        )
    )
    assert filters.false_positive_rates.max() > 0.5
    assert abs(match_rates[0]).max() < 0.25
    assert filters.languages[match_rates[1].argmax()] == "l1"


def test_handles_edge_case_rows(odd_docs):
    labelled_df = odd_docs.withColumn("lang", lit("xx"))
    predictions = identify_languages(
        odd_docs, fit_language_filters(labelled_df)
    ).collect()
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred, row.lang_score) == (
            ("xx", pytest.approx(1)) if has_letter else ("und", 0)
        )
    empty_filters = fit_language_filters(labelled_df.limit(0))
    assert set(
        collect_rows(
            identify_languages(odd_docs, empty_filters), "lang_pred", "lang_score"
        )
    ) == {("und", 0)}
    assert identify_languages(odd_docs.limit(0), empty_filters).collect() == []


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    true_labels = dict(read_table_rows(medium_dir, "documents", "doc_id", "lang"))
    result_df = document_languages(spark, medium_dir)
    predictions = collect_rows(result_df)
    assert (
        mean(
            true_labels[doc_id] == language
            for doc_id, held_out, language, _ in predictions
            if held_out
        )
        > 0.98
    )

    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet").join(
        result_df.select("doc_id", "held_out"), "doc_id"
    )
    docs_df.withColumn("lang", expr("if(held_out, 'xx', lang)")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_rows(document_languages(spark, str(tmp_path))) == predictions
