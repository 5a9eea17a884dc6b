"""Tests for the ML jobs, evaluated on held-out months or against a reference solution."""

from collections import Counter
from timeit import repeat

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    run_reference_sql,
    table,
    write_parquet,
    write_text,
)
from tickerchorus.jobs.stages import SymbolFiles
from tickerchorus.jobs.stance import score_by_stance
from tickerchorus.learning import clusters, forecast, sarcasm, stance
from tickerchorus.learning.classifier import TermClassifier
from tickerchorus.learning.evaluation import read_report
from tickerchorus.plans import learned
from tickerchorus.sources import schemas
from tickerchorus.sources.model_files import write_model_outputs, read_model_outputs
from tickerchorus.sources.versions import resolve_current_path


@pytest.fixture
def folder(tmp_path, monkeypatch):
    """Redirect the catalog queries' models and reports to a temporary directory."""
    monkeypatch.setattr(learned, "new_work_folder", lambda *_: str(tmp_path))
    return str(tmp_path)


def accuracy_and_baseline(rows, predict):
    test_rows = [row for row in rows if row.held_out and row.label is not None]
    majority_count = max(Counter(row.label for row in test_rows).values())
    return sum(predict(row) == row.label for row in test_rows) / len(
        test_rows
    ), majority_count / len(test_rows)


def make_labelled_corpus(spark, *examples):
    """Build synthetic comments and one annotation per comment from ``(body, month, stance)`` tuples."""
    comments = [
        (index, body, 2024, month) for index, (body, month, _) in enumerate(examples)
    ]
    labels = [
        {"comment_id": index, "stance": label}
        for index, (*_, label) in enumerate(examples)
    ]
    comments_df = table(
        spark, "comment_id long, body string, year int, month int", comments
    )
    return comments_df, table(spark, schemas.ANNOTATIONS, labels)


def test_stance_beats_majority_baseline_on_held_out_months(spark, tables, folder):
    rows = learned.stance_model(spark, tables).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        run_reference_sql("stance_examples", tables).fetchall(),
    )
    assert all(
        row.predicted in (-1, 0, 1) and 1 / 3 <= row.confidence <= 1 for row in rows
    )
    accuracy, baseline = accuracy_and_baseline(rows, lambda row: row.predicted)
    assert accuracy >= baseline + 0.1
    report = read_report(spark, folder).first()
    assert report.converged and (report.accuracy, report.baseline) == pytest.approx(
        (accuracy, baseline)
    )


def test_classifier_learns_rare_terms_in_large_vocabulary_and_reports_non_convergence(
    spark, tmp_path
):
    common_terms = [f"term{n}" for n in range(140_000)]
    examples = table(
        spark,
        "terms array<string>, label int",
        [(common_terms, 0), (common_terms, 0), (["rare"], 1), (["odd"], 0)],
    )
    classifier = TermClassifier(spark, str(tmp_path), (0, 1))
    classifier.train(examples, penalty=0.01)
    assert all(
        row.predicted == row.label
        for row in classifier.predict(examples).drop("terms").collect()
    )
    classifier.train(examples, penalty=0.01, max_iterations=1)
    classifier.report(classifier.predict(examples))
    assert read_report(spark, str(tmp_path)).first().converged is False


@pytest.mark.parametrize("classes", [(0, 1), (0, 1, -1)])
def test_predictions_match_saved_pipeline_model(spark, tmp_path, classes):
    words = [
        None,
        "",
        "long" * 500,
        *("aé漢🚀zebra's"[start:end] for end in range(12) for start in range(end)),
    ]
    term_lists = [
        [],
        *([word] for word in words),
        *(words[step::step] * 2 for step in range(1, 20)),
    ]
    labelled_rows = [
        (n, terms, classes[n % len(classes)]) for n, terms in enumerate(term_lists)
    ]
    examples = table(spark, "n int, terms array<string>, label int", labelled_rows)
    classifier = TermClassifier(spark, str(tmp_path), classes)
    classifier.train(examples, penalty=0.1, num_features=211, max_iterations=5)
    expected = sorted(
        PipelineModel.load(resolve_current_path(spark, f"{tmp_path}/model"))
        .transform(examples)
        .collect()
    )
    actual = sorted(classifier.predict(examples).collect())
    assert [row.predicted for row in actual] == [
        classes[int(row.prediction)] for row in expected
    ]
    np.testing.assert_allclose(
        [row.probabilities for row in actual],
        [row.probability for row in expected],
        1e-12,
    )
    assert classifier.predict(examples.filter("n = 0")).collect() == actual[:1]


def test_large_vocabulary_does_not_slow_down_predictions(spark, tmp_path):
    terms_df = spark.range(200_000, numPartitions=1).selectExpr(
        "array(string(id), string(id + 1)) as terms"
    )

    def time_prediction(vocab_size):
        training_rows = [
            ([str(n) for n in range(label, vocab_size, 3)], label) for label in range(3)
        ]
        classifier = TermClassifier(spark, f"{tmp_path}/{vocab_size}", (0, 1, 2))
        classifier.train(
            table(spark, "terms array<string>, label int", training_rows),
            penalty=1.0,
            max_iterations=1,
        )
        return min(
            repeat(
                lambda: classifier.predict(terms_df).agg(F.sum("predicted")).first(),
                number=1,
                repeat=2,
            )
        )

    assert time_prediction(100_000) < 5 * time_prediction(3)


def test_training_excludes_held_out_labels_and_saved_model_scores_new_text(
    spark, tmp_path
):
    training_examples = [("to the zorp", 1, 1), ("not zorp at all", 2, -1)] * 10
    stance.train_and_predict_stance(
        *make_labelled_corpus(
            spark, *training_examples, *[("to the zorp", 7, -1)] * 50
        ),
        str(tmp_path),
    )
    scored_df = stance.score_stance(
        table(spark, "body string", [("TO THE ZORP",), ("it isn’t zorp",)]),
        str(tmp_path),
    )
    assert [(row.predicted, row.stance_score > 0) for row in scored_df.collect()] == [
        (1, True),
        (-1, False),
    ]


def test_stance_defaults_to_neutral_without_labels(spark, tmp_path):
    predictions_df = stance.train_and_predict_stance(
        *make_labelled_corpus(spark, ("anything", 1, None)), str(tmp_path)
    )
    assert_same_rows(predictions_df, [(0, None, False, 0, 1 / 3)])


def test_symbol_sense_beats_majority_baseline_on_held_out_months(spark, tables, folder):
    rows = learned.symbol_sense_model(spark, tables).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        run_reference_sql("symbol_sense_examples", tables).fetchall(),
    )
    assert all(row.is_stock == (row.probability >= 0.5) for row in rows)
    accuracy, baseline = accuracy_and_baseline(rows, lambda row: row.is_stock)
    assert accuracy >= baseline + 0.2
    report = read_report(spark, folder).first()
    assert (
        report.accuracy == pytest.approx(accuracy)
        and min(report.precision, report.recall) > 0.75
    )


def test_corrected_scores_are_more_accurate_than_lexicon_scores(spark, tables, folder):
    rows = learned.sarcasm_aware_scores(spark, tables).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        run_reference_sql("stance_examples", tables).fetchall(),
    )
    assert all(
        (row.reading == "literal") == (row.corrected_score == row.compound)
        for row in rows
    )
    lexicon_accuracy, _ = accuracy_and_baseline(rows, lambda row: np.sign(row.compound))
    corrected_accuracy, _ = accuracy_and_baseline(
        rows, lambda row: np.sign(row.corrected_score)
    )
    report = read_report(spark, folder).first()
    assert (report.accuracy, report.lexicon_accuracy) == pytest.approx(
        (corrected_accuracy, lexicon_accuracy)
    )
    assert corrected_accuracy > lexicon_accuracy


def test_irony_cue_flips_positive_and_negative_sentiment(spark, tmp_path):
    cases = {
        "great": 1,
        "awful": -1,
        "great, yeah right": -1,
        "awful, yeah right": 1,
        "zorp": 1,
        "the date": 0,
    }
    corpus = make_labelled_corpus(
        spark, *[(body, 1, label) for body, label in cases.items()] * 40
    )
    lexicon = table(
        spark,
        schemas.VALENCE_LEXICON,
        [{"word": "great", "valence": 3}, {"word": "awful", "valence": -3}],
    )
    rows = sorted(sarcasm.correct_scores(*corpus, lexicon, str(tmp_path)).collect())[
        : len(cases)
    ]
    assert [row.reading for row in rows] == [
        "literal",
        "literal",
        "ironic",
        "ironic",
        "slang",
        "literal",
    ]
    assert [np.sign(row.corrected_score) for row in rows] == list(cases.values())


def test_forecast_matches_ridge_regression_on_training_months(spark, tables, folder):
    rows = run_reference_sql("forecast_features", tables).fetchall()
    design_matrix = np.array([(1.0, *row[5:]) for row in rows])
    growth = np.array([row[4] for row in rows], dtype=float)
    held_out = np.array([row[3] for row in rows])
    train_mask = ~held_out & ~np.isnan(growth)
    test_mask = held_out & ~np.isnan(growth)
    coefficients = np.linalg.lstsq(
        np.vstack([design_matrix[train_mask], np.eye(5)[1:]]),
        np.append(growth[train_mask], [0] * 4),
    )[0]
    predicted = design_matrix @ coefficients
    expected = [(*row[:5], value) for row, value in zip(rows, predicted.tolist())]
    assert_same_rows(learned.return_forecast(spark, tables), expected)
    coefficients_df = spark.read.parquet(
        resolve_current_path(spark, f"{folder}/coefficients")
    )
    assert [row.coefficient for row in coefficients_df.collect()] == pytest.approx(
        coefficients
    )
    estimates = (predicted[test_mask], growth[train_mask].mean())
    rmse_values = [
        np.sqrt(np.mean((growth[test_mask] - estimate) ** 2)) for estimate in estimates
    ]
    assert read_report(spark, folder).first() == pytest.approx(
        (test_mask.sum(), *rmse_values)
    )


def test_forecast_is_null_without_training_rows(spark, tmp_path):
    schema = "model string, ticker string, year int, month int, mentions long, scored long, score_sum double"
    sums_df = table(spark, schema, [("m", "A", 2024, 1, 10, 10, 1.0)])
    forecast_df = forecast.forecast_growth(
        sums_df, table(spark, schemas.PRICES, []), str(tmp_path), models=["m"]
    )
    assert_same_rows(forecast_df, [("A", 2024, 1, False, None, None)])


def test_clusters_are_a_fixed_point_of_k_means(spark, tables, folder):
    counts = Counter(
        run_reference_sql("ticker_mentions", tables)
        .select("subreddit, ticker")
        .fetchall()
    )
    totals = Counter(community for community, _ in counts.elements())
    rows = learned.community_clusters(spark, tables).collect()
    assert_same_rows(
        [row[:2] for row in rows], [item for item in totals.items() if item[1] >= 10]
    )
    tickers = sorted({ticker for _, ticker in counts})
    profiles = np.array(
        [
            [counts[row.subreddit, ticker] / row.mentions for ticker in tickers]
            for row in rows
        ]
    )
    assignments = np.array([row.cluster for row in rows])
    assert set(assignments) == set(range(8))
    centroids = np.array(
        [profiles[assignments == cluster].mean(0) for cluster in range(8)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(2)
    assert [row.distance for row in rows] == pytest.approx(
        distances[np.arange(len(rows)), assignments], abs=1e-12
    )
    assert np.array_equal(distances.argmin(1), assignments)
    assert distances.min(1).sum() <= 0.85 * ((profiles - profiles.mean(0)) ** 2).sum()
    centroids_df = spark.read.parquet(resolve_current_path(spark, f"{folder}/profiles"))
    assert_same_rows(
        centroids_df,
        [
            (int(c), tickers[t], float(centroids[c, t]))
            for c, t in zip(*centroids.nonzero())
        ],
    )


@pytest.mark.parametrize("topics, groups", [("", 0), ("AA", 1), ("AAABBC", 3)])
def test_cluster_count_is_limited_to_distinct_profiles(spark, tmp_path, topics, groups):
    mentions_df = table(
        spark,
        "subreddit string, tickers array<string>",
        [(f"{t}{i}", [t]) for i, t in enumerate(topics)],
    )
    clusters_df = clusters.cluster_communities(
        mentions_df, str(tmp_path), min_mentions=1
    )
    rows = (
        clusters_df.select(F.substring("subreddit", 1, 1), "cluster", "distance")
        .distinct()
        .collect()
    )
    assert sorted(row[1:] for row in rows) == [
        (cluster, 0) for cluster in range(groups)
    ]


def test_stance_signals_aggregate_predictions_and_overwrite_only_stance_outputs(
    spark, tmp_path
):
    examples = [("AAA to the zorp", 1, 1)] * 12 + [("BBB will blarg", 1, -1)] * 10
    examples += [("AAA CCC to the zorp", 7, -1)] * 3
    comments = [
        (n, "s", body, None, 1, 2024, month)
        for n, (body, month, _) in enumerate(examples)
    ]
    labels = [
        {"comment_id": n, "stance": label} for n, (*_, label) in enumerate(examples)
    ]
    valence_pick = ("valence", "s", 2024, 1, "ZZZ", 1, 10, 0.5, 10, 5.0, 10, 5.0, 5.0)
    model_picks_schema = schemas.schema(
        schemas.schema(model=schemas.STRING), schemas.PICKS
    )
    existing_picks_df = table(
        spark, model_picks_schema, [valence_pick, ("stance", *valence_pick[1:])]
    )
    write_model_outputs(existing_picks_df, f"{tmp_path}/picks", schemas.PICKS)
    panel_df = score_by_stance(
        spark,
        write_parquet(
            tmp_path / "comments.parquet", schemas.EXTRACT, [*comments, comments[0]]
        ),
        write_parquet(tmp_path / "labels.parquet", schemas.ANNOTATIONS, labels),
        SymbolFiles([write_text(tmp_path / "east.csv", "symbol\nAAA\nBBB\nCCC\n")]),
        str(tmp_path),
    )
    expected = [
        ("s", 2024, 1, "AAA", 13, 1.0, 16, 16.0, 16, 16.0, 13.0, True, 1),
        ("s", 2024, 7, "AAA", 3, 1.0, 16, 16.0, 16, 16.0, 3.0, True, 1),
        ("s", 2024, 1, "BBB", 10, -1.0, 10, -10.0, 10, -10.0, -10.0, False, None),
        ("s", 2024, 7, "CCC", 3, 1.0, 3, 3.0, 3, 3.0, 3.0, False, None),
    ]
    assert_same_rows(panel_df, expected)
    published_df = read_model_outputs(spark, f"{tmp_path}/panels", schemas.PANEL)
    assert_same_rows(published_df, [("stance", *row[:10]) for row in expected[:2]])
    picks_df = read_model_outputs(spark, f"{tmp_path}/picks", schemas.PICKS)
    assert_same_rows(picks_df.filter("model <> 'stance'"), [valence_pick])
    assert_same_rows(
        picks_df.filter("model = 'stance'").select("month", "ticker"),
        [(1, "AAA"), (7, "AAA")],
    )
