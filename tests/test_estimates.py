"""Compare estimates with exact results, and models with simple baselines on held-out rows."""

import numpy as np
import pandas as pd
import pytest

from acreline.operators.sketches import QUANTILES, estimate_counts
from acreline.plans import estimates
from acreline.plans.shared_sql import ENTITIES, FETCHES, STORED_ROWS, build_query
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    to_multiset,
    run_sql,
    to_tuples,
)
from tests.tables import at

CUTOFF = "TIMESTAMPTZ '2025-02-10 00:00:00+00'"


@pytest.mark.parametrize("job", estimates.JOBS)
def test_empty_input_returns_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).isEmpty()


def test_approx_distinct_counts_match_exact_weekly_and_total_counts(
    spark, unruly_source
):
    exact_counts = run_sql(
        unruly_source,
        """SELECT dataset, date_trunc('week', collected_at)::DATE AS week, count(*), count(DISTINCT entity),
                  count(DISTINCT resource)
           FROM fact_store GROUP BY dataset, ROLLUP (week)""",
    )
    assert to_multiset(
        estimates.approx_entity_counts(spark, unruly_source)
    ) == to_multiset(exact_counts)


def test_stored_weekly_sketches_merge_into_multi_week_estimates(
    spark, source_of, output
):
    facts = [
        {"entity": 20_000 * week + i, "collected_at": at(7 * week), "value": ""}
        for week in range(3)
        for i in range(30_000)
    ]
    estimates.approx_entity_counts(spark, source_of(fact_store=facts), output)
    sketches_df = spark.read.parquet(f"{output}/weekly_sketch")
    two_week_counts = estimate_counts(
        sketches_df.where("week_start < '2025-01-13'")
    ).first()
    assert (two_week_counts.n_rows, two_week_counts.approx_entities) == (
        60_000,
        pytest.approx(50_000, rel=0.03),
    )


@pytest.mark.parametrize("source_name", ["sample_source", "unruly_source"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, source_name
):
    source = request.getfixturevalue(source_name)
    values_sql = """SELECT collection, name, list(value)
               FROM (UNPIVOT (FROM fetches WHERE ok) ON n_bytes, elapsed_ms) GROUP BY ALL"""
    values_by_group = {
        (collection, name): np.array(values)
        for collection, name, values in to_tuples(
            run_sql(source, build_query(FETCHES, values_sql))
        )
    }
    for row in estimates.approx_fetch_quantiles(spark, source).collect():
        values = values_by_group.pop((row.collection, row.measure))
        assert (row.n_values, row.max_value) == (len(values), values.max())
        for name, quantile in QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).mean() <= quantile + 0.005 and (
                values <= row[name]
            ).mean() >= quantile - 0.005
    assert not values_by_group


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (len(labels) - n_positive)
    )


def test_failure_model_auc_beats_last_outcome_baseline(spark, sample_source):
    baseline_sql = f"""
        SELECT fetch_id, NOT ok AS truth,
               coalesce((SELECT last(NOT e.ok ORDER BY e.fetched_at, e.fetch_id) FROM fetches e
                         WHERE e.endpoint = f.endpoint AND e.fetched_at < f.fetched_at), false) AS last_failed
        FROM fetches f WHERE fetched_at >= {CUTOFF}"""
    predictions_pdf = estimates.predict_fetch_failure(spark, sample_source).toPandas()
    pdf = predictions_pdf.merge(
        run_sql(sample_source, build_query(FETCHES, baseline_sql)).to_pandas(),
        "outer",
        validate="1:1",
    )
    assert pdf.failed.equals(pdf.truth) and pdf.p_failure.between(0, 1).all()
    assert (
        area_under_curve(pdf.failed, pdf.p_failure)
        > area_under_curve(pdf.failed, pdf.last_failed) + 0.03
    )


def test_failure_scores_have_no_leakage_from_simultaneous_or_later_fetches(
    spark, source_of
):
    def predict_scores(later_status: int) -> dict:
        past_fetches = [
            {"fetched_at": at(day), "status": 404 if day % 7 < 3 else 200}
            for day in range(45)
        ]
        later_fetches = [
            {"fetched_at": at(day), "status": later_status} for day in (45, 45, 46)
        ]
        predictions_df = estimates.predict_fetch_failure(
            spark, source_of(fetch_log=past_fetches + later_fetches)
        )
        return dict(
            to_tuples(
                predictions_df.where("fetch_id < 48").select("fetch_id", "p_failure")
            )
        )

    assert predict_scores(200) == predict_scores(500)


def test_duration_model_beats_median_baseline(spark, sample_source):
    valid_runs_sql = "transform_runs WHERE status = 'done' AND seconds_taken > 0 AND isfinite(seconds_taken)"
    summary_sql = f"""SELECT median(seconds_taken) FILTER (started_at < {CUTOFF}), count_if(started_at >= {CUTOFF})
                  FROM {valid_runs_sql}"""
    [(median, n_holdout)] = to_tuples(run_sql(sample_source, summary_sql))
    pdf = estimates.predict_transform_seconds(spark, sample_source).toPandas()
    model_error, baseline_error = (
        np.log(pred / pdf.seconds_taken).abs().mean()
        for pred in (pdf.predicted_seconds, median)
    )
    assert len(pdf) == n_holdout and model_error < 0.5 * baseline_error


@pytest.mark.parametrize("cutoff", [at(-100), at(20)])
def test_predicted_durations_are_finite_for_edge_cases_and_without_training_data(
    spark, unruly_source, cutoff
):
    predicted = (
        estimates.predict_transform_seconds(spark, unruly_source, cutoff=cutoff)
        .toPandas()
        .predicted_seconds
    )
    assert len(predicted) > 0 and (np.isfinite(predicted) & (predicted > 0)).all()


def test_category_model_beats_majority_class_baseline(spark, sample_source):
    named_pdf = run_sql(
        sample_source, build_query(ENTITIES, "FROM entities WHERE name IS NOT NULL")
    ).to_pandas()
    train_pdf = named_pdf[named_pdf.category.notna() & (named_pdf.entity % 5 != 0)]
    predictions_pdf = estimates.suggest_entity_category(spark, sample_source).toPandas()
    assert (
        len(predictions_pdf) == len(named_pdf) - len(train_pdf)
        and predictions_pdf.suggested.isin(train_pdf.category).all()
    )
    holdout_pdf = predictions_pdf.dropna(subset="category")
    baseline_accuracy = (holdout_pdf.category == train_pdf.category.mode()[0]).mean()
    assert (
        holdout_pdf.category == holdout_pdf.suggested
    ).mean() > baseline_accuracy + 0.3


def test_suggests_majority_class_for_unseen_words_and_null_without_training_data(
    spark, source_of
):
    name_facts = [
        {"entity": entity, "value": name}
        for entity, name in enumerate(["?", "Barn", "Flats", "Court", "Zoo"])
    ]
    label_facts = [
        {"entity": i, "field": "category", "value": label}
        for i, label in enumerate(["farm", "home", "home"], 1)
    ]
    predictions_df = estimates.suggest_entity_category(
        spark, source_of(fact_store=name_facts + label_facts)
    )
    assert_rows(
        predictions_df.select("entity", "suggested"), [(0, "home"), (4, "home")]
    )
    assert_rows(
        estimates.suggest_entity_category(
            spark, source_of(fact_store=name_facts)
        ).select("suggested"),
        [(None,)] * 5,
    )


def test_segments_have_low_within_cluster_variance_and_are_deterministic(
    spark, sample_source, configure
):
    rates_sql = """
        SELECT * FROM (SELECT organisation, avg((NOT is_fact)::INT) AS issue_rate FROM stored
                       GROUP BY ALL HAVING bool_or(is_fact))
        JOIN (SELECT organisation, avg((NOT ok)::INT) AS failure_rate FROM fetches GROUP BY ALL) USING (organisation)"""
    segments = estimates.segment_providers(spark, sample_source).toArrow()
    assert_matches_sql(
        segments.drop_columns("segment"),
        sample_source,
        build_query(STORED_ROWS, FETCHES, rates_sql),
    )
    pdf = segments.to_pandas()
    scaled = pdf[["issue_rate", "failure_rate"]].apply(
        lambda rate: (rate - rate.mean()) / rate.std(ddof=0)
    )
    residuals = scaled - scaled.groupby(pdf.segment).transform("mean")
    assert (
        set(pdf.segment) == {0, 1, 2, 3}
        and (residuals**2).sum().sum() < 0.4 * (scaled**2).sum().sum()
    )
    configure("spark.sql.adaptive.enabled", "false")
    assert to_multiset(
        estimates.segment_providers(spark, sample_source)
    ) == to_multiset(segments)


def test_providers_with_identical_rates_form_one_segment(spark, source_of):
    rows = [{"organisation": name, "value": "x", "status": 200} for name in "abc"]
    segments_df = estimates.segment_providers(
        spark, source_of(fact_store=rows, fetch_log=rows)
    )
    assert_rows(segments_df, [(name, 0.0, 0.0, 0) for name in "abc"])
