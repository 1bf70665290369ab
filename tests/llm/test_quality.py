from __future__ import annotations

from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from lendtally.llm import quality
from lendtally.llm.attention import AttentionModel
from lendtally.llm.quality import fit_quality_model, score_quality
from lendtally.llm.queries import quality_scores
from tests.compare import collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, read_table_rows

# Synthetic spam text.
SPAM = "BUY NOW!!! $$$ " * 30


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    model = AttentionModel(
        *(
            rng.normal(size=weights.shape) / 2
            for weights in AttentionModel.untrained(5, rng)
        )
    )
    features = rng.normal(size=(9, 5))
    bounds = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        probabilities = model.pool(model.embed(features), bounds).probabilities
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for weights, gradient in zip(
        model, model.gradient(features, bounds, labels), strict=True
    ):
        base_loss = compute_loss()
        perturbation = rng.normal(size=weights.shape) * 1e-7
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation


def test_attention_locates_single_low_quality_passage(docs_of):
    texts = [
        generate_text(seed, 50 + 7 * seed)
        + SPAM * (seed % 2)
        + generate_text(-seed, 600 - 7 * seed)
        for seed in range(80)
    ]
    train_df = docs_of(texts)
    model = fit_quality_model(
        train_df, train_df.withColumn("quality", 1 - col("doc_id") % 2)
    )
    clean_text = generate_text(99, 1500)
    clean_row, spam_row = score_quality(
        docs_of([clean_text, clean_text + SPAM]), model
    ).collect()
    assert clean_row.quality_score > 0.9 > 0.1 > spam_row.quality_score
    assert spam_row.key_passage.end > len(clean_text)


@pytest.mark.parametrize(
    ("bound", "expected"),
    [({"max_sample_docs": 7}, 7), ({"max_sample_bytes": 2000}, 20)],
)
def test_training_sample_respects_size_limits(docs_of, monkeypatch, bound, expected):
    docs_df = docs_of(["x" * 100] * 50)
    monkeypatch.setattr(quality, "fit", lambda features, bounds, labels: len(labels))
    assert (
        fit_quality_model(docs_df, docs_df.withColumn("quality", lit(1)), **bound)
        == expected
    )


def test_handles_edge_case_rows(spark, odd_docs):
    labels = [
        (1, 0),
        (2, None),
        (None, 1),
        (5, 1),
        (5, 0),
        (6, 1),
        (6, 1),
        (-7, 0),
        (404, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    scored_rows = score_quality(odd_docs, fit_quality_model(odd_docs, labels)).collect()
    scores = {(row.text or "", row.quality_score) for row in scored_rows}
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and len(scores) == len(dict(scores))
    assert all(0 <= score <= 1 for _, score in scores)
    untrained_model = fit_quality_model(odd_docs, labels.limit(0))
    assert set(
        collect_rows(score_quality(odd_docs, untrained_model), "quality_score")
    ) == {(0.5,)}
    assert score_quality(odd_docs.limit(0), untrained_model).collect() == []


def test_predicts_held_out_labels_without_label_leakage(spark, medium_dir, tmp_path):
    true_labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    result_df = quality_scores(spark, medium_dir)
    predictions = collect_rows(result_df)
    eval_pairs = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in predictions
        if held_out and doc_id in true_labels
    ]
    assert mean(label == predicted for label, predicted in eval_pairs) > 0.93

    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet").join(
        result_df.select("doc_id", "held_out"), "doc_id"
    )
    labels_df.withColumn("quality", expr("if(held_out, 0, quality)")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.read.parquet(f"{medium_dir}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_rows(quality_scores(spark, str(tmp_path))) == predictions
