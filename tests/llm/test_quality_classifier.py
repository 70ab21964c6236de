import random

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from farspan.llm.quality_classifier import CoTrainingConfig, score_quality
from farspan.llm.quality_views import VIEWS, extract_feature_views, feature_matrix
from farspan.llm.queries import quality_scores, read_corpus_table
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, tables

LABELS_SCHEMA = "doc_id bigint, label boolean"


def accuracy(scores, column, true_label):
    return scores.agg(avg(((col(column) >= 0.5) == true_label).cast("int"))).first()[0]


def fit_logistic_regression(features, labels):
    """Fit L2-regularized logistic regression and return a function from features to log odds."""
    design = np.column_stack([features, np.ones(len(features))])
    theta, ridge = np.zeros(design.shape[1]), 0.3 * np.eye(design.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-design @ theta))
        hessian = design.T * (p * (1 - p)) @ design + ridge
        theta -= np.linalg.solve(hessian, (p - labels) @ design + ridge @ theta)
    return lambda rows: rows @ theta[:-1] + theta[-1]


def reference_co_training_scores(views, labels, is_calibration, n_exchanges):
    """Co-train on two feature matrices and return a score for every row. Missing labels are NaN."""
    is_labeled = ~np.isnan(labels)
    held_out, train_labels = (
        is_labeled & is_calibration,
        [np.where(is_calibration, np.nan, labels)] * 2,
    )
    for _ in range(n_exchanges + 1):
        log_odds = []
        for features, view_labels in zip(views, train_labels):
            train_mask = ~np.isnan(view_labels)
            raw_logits = fit_logistic_regression(
                features[train_mask], view_labels[train_mask]
            )(features)[:, None]
            log_odds.append(
                fit_logistic_regression(raw_logits[held_out], labels[held_out])(
                    raw_logits
                )
            )
        pseudo_labels = [
            np.where(abs(logits) >= np.log(0.95 / 0.05), logits > 0, np.nan)
            for logits in log_odds
        ]
        train_labels = [
            np.where(is_labeled, train_labels[0], predicted)
            for predicted in reversed(pseudo_labels)
        ]
    stacked = np.column_stack(log_odds)
    return 1 / (
        1
        + np.exp(-fit_logistic_regression(stacked[held_out], labels[held_out])(stacked))
    )


def test_quality_scores_query_matches_reference_co_training(spark):
    docs, labels = (
        read_corpus_table(spark, tables(), name) for name in ("documents", "labels")
    )
    rows = extract_feature_views(docs, CoTrainingConfig().metadata).join(
        labels, "doc_id", "left"
    )
    rows = rows.toArrow().sort_by("doc_id")
    views = [feature_matrix(rows["views"].combine_chunks(), view) for view in VIEWS]
    is_calibration = rows["text_hash"].to_numpy() % 4 == 0
    expected = reference_co_training_scores(
        views, rows["quality"].to_numpy(), is_calibration, n_exchanges=3
    )
    _, scores, is_kept = zip(
        *collect_sorted_rows(quality_scores(spark, tables()), "doc_id", "score", "kept")
    )
    assert np.allclose(scores, expected, atol=0.01) and np.array_equal(
        is_kept, expected >= 0.5
    )


def test_metadata_view_is_independent_of_text(spark):
    fixed_metadata = {"source": lit("a"), "n_chars": lit(500)}
    features_df = extract_feature_views(
        documents(spark, EDGE_CASE_ROWS).withColumns(fixed_metadata),
        CoTrainingConfig().metadata,
    )
    assert features_df.select("views.metadata").distinct().count() == 1


def test_accuracy_on_held_out_labels(spark):
    data_dir = tables("sf0.01")
    labels = read_corpus_table(spark, data_dir, "labels").withColumn(
        "label", expr("quality = 1")
    )
    scores, _ = score_quality(
        read_corpus_table(spark, data_dir), labels.filter("doc_id % 3 != 0")
    )
    held_out_df = (
        scores.filter("label IS NULL").join(labels.drop("label"), "doc_id").cache()
    )
    for quality in (0, 1):
        assert (
            accuracy(
                held_out_df.filter(col("quality") == quality), "score", quality == 1
            )
            >= 0.9
        )


def test_text_view_learns_unlabeled_vocabulary_from_metadata_pseudo_labels(spark):
    """Use synthetic documents where odd IDs are high quality and only two of four vocabularies are labeled."""
    rng = random.Random(8)

    def make_document(i):
        letters = ("abc", "def", "ghi", "jkl")[i % 4]
        words = [f"{letters[rng.randrange(3)]}{rng.randrange(9)}" for _ in range(40)]
        return i, " ".join(words), f"site{2 * rng.randrange(3) + i % 2}"

    docs = documents(spark, map(make_document, range(1600)))
    labels = make_df(
        spark, [(i, i % 2 == 1) for i in range(400) if i % 4 < 2], LABELS_SCHEMA
    )

    def evaluate_text_view(n_exchanges):
        scores, model = score_quality(
            docs, labels, CoTrainingConfig(n_exchanges=n_exchanges)
        )
        error = avg(F.abs(col("text_score") - col("doc_id") % 2))
        return (
            scores.filter("doc_id % 4 >= 2").agg(error).first()[0],
            model.n_pseudo_labels,
        )

    baseline_error, baseline_n_pseudo_labels = evaluate_text_view(0)
    co_trained_error, n_pseudo_labels = evaluate_text_view(2)
    assert (
        max(baseline_n_pseudo_labels.values()) == 0
        and min(n_pseudo_labels.values()) > 500
    )
    assert co_trained_error < 0.05 and baseline_error > 0.2


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    rng = random.Random(9)
    rows = [(i, f"page {i}", f"site{i % 2}") for i in range(6000)]
    labels = make_df(
        spark,
        [(i, rng.random() < (0.3, 0.8)[i % 2]) for i in range(5000)],
        LABELS_SCHEMA,
    )
    config = CoTrainingConfig(max_labelled=4000, n_exchanges=1)
    scores, _ = score_quality(documents(spark, rows), labels, config)
    means = (
        scores.filter("label IS NULL").groupBy(expr("doc_id % 2 AS site")).avg("score")
    )
    assert np.allclose(
        collect_sorted_rows(means.toDF("site", "mean")), [(0, 0.3), (1, 0.8)], atol=0.06
    )


def test_edge_case_rows_and_labels(spark, either_join):
    labels = [(-1, False), (-4, True), (-4, False), (-8, True), (-8, True)]
    labels += [(-5, None), (None, True)]
    config = CoTrainingConfig(n_exchanges=1)
    scores, _ = score_quality(
        documents(spark, EDGE_CASE_ROWS), make_df(spark, labels, LABELS_SCHEMA), config
    )
    rows = scores.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 < row.score < 1 for row in rows)
    assert {row.doc_id: row.label for row in rows if row.label is not None} == {
        -1: False,
        -8: True,
    }
    assert len({row for row in rows if row.doc_id == -8}) <= 2


def test_no_labels_and_no_documents(spark):
    empty_labels = make_df(spark, [], LABELS_SCHEMA)
    config = CoTrainingConfig(n_exchanges=1)
    scores, _ = score_quality(documents(spark, EDGE_CASE_ROWS), empty_labels, config)
    assert collect_sorted_rows(scores, "score") == [(0.5,)] * len(EDGE_CASE_ROWS)
    assert score_quality(documents(spark, []), empty_labels, config)[0].isEmpty()
