"""Test sketches against exact results and evaluate models on held-out data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.crosscheck import expand_sql
from forecourt.models import (
    demand,
    prices,
    provinces,
    queries,
    returns,
    segments,
    sketches,
)
from forecourt.session import create_small_df
from forecourt.sources.tables import Tables
from tests.helpers import RAW_SALE_SCHEMA, VISIT_SCHEMA, connect_duckdb, collect_sorted

NEW_YEAR = date(2026, 1, 1)


@pytest.fixture(scope="module")
def source(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def exact(source):
    return (
        lambda statement: connect_duckdb(source).sql(expand_sql(statement)).fetchall()
    )


def make_visits(spark, rows):
    """Build a visits DataFrame from (vin, customer_id, service_date) tuples."""
    records = [
        ("T", vin, customer_id, "M", day, "routine", None)
        for vin, customer_id, day in rows
    ]
    return create_small_df(spark, records, VISIT_SCHEMA)


def test_distinct_counts_are_within_five_percent(spark, source, exact):
    estimates = {
        row[0]: row[1:]
        for row in queries.approx_active_vehicles(spark, source).collect()
    }
    exact_counts = exact("""
        SELECT periode, count(*), count(DISTINCT upper(vin)), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(service_date, '%Y-%m') AS month,
                     unnest([month, month[:4], 'all']) AS periode
              FROM after_sales_raw WHERE service_date IS NOT NULL)
        GROUP BY periode""")
    assert estimates == {
        period: (
            row_count,
            *[pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts],
        )
        for period, row_count, *distinct_counts in exact_counts
    }


def test_distinct_counts_are_zero_for_month_with_only_null_keys(spark):
    sketches_df = sketches.build_monthly_activity_sketches(
        make_visits(spark, [(None, None, NEW_YEAR)])
    )
    assert collect_sorted(sketches.estimate_activity_by_period(sketches_df)) == [
        (period, 1, 0, 0) for period in ("2026", "2026-01", "all")
    ]


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark):
    row_counts = {"LARGE": 200_000, "SEVEN": 7, "ONE": 1}
    base_price = 2**60 + 1
    models_df = create_small_df(spark, row_counts.items(), "model string, size bigint")
    sales_df = models_df.select(
        "model",
        F.lit(NEW_YEAR).alias("invoice_date"),
        F.explode(F.sequence(F.lit(base_price + 1), base_price + F.col("size"))).alias(
            "price"
        ),
    )
    for _, model, count, *quantiles in sketches.estimate_price_quantiles(
        sales_df.repartition(8)
    ).collect():
        assert count == row_counts[model] and quantiles == sorted(quantiles)
        for probability, price in zip((0.1, 0.5, 0.9), quantiles):
            assert 1 <= price - base_price <= count
            assert abs(price - base_price - probability * count) <= 0.01 * count + 1


def test_finds_heavy_hitters_among_long_tail_customers(spark):
    total = 300_000
    hot_key_counts = {-1: 100_000, -2: 1_500, -3: 1_199}
    position = F.col("id") * 7919 % total
    customer_col = F.col("id")
    start = 0
    for customer_id, row_count in hot_key_counts.items():
        in_range = position.between(start, start + row_count - 1)
        customer_col = F.when(in_range, customer_id).otherwise(customer_col)
        start += row_count
    visits_df = spark.range(total + 50, numPartitions=8).select(
        F.when(F.col("id") < total, customer_col).alias("customer_id")
    )
    assert collect_sorted(sketches.find_heavy_hitter_customers(visits_df)) == [
        (id_, pytest.approx(hot_key_counts[id_], abs=total / 1000), total)
        for id_ in (-2, -1)
    ]


def test_price_estimates_halve_median_baseline_error(spark, source, exact, warehouse):
    estimates_pdf = queries.price_estimate(
        spark, source, warehouse=warehouse
    ).toPandas()
    ((median_price,),) = exact("""SELECT median(price) FROM {{plans/counted_sales}}
                           WHERE invoice_date < '2026-01-01' AND price > 0""")
    assert (
        np.isfinite(estimates_pdf.estimated_price) & (estimates_pdf.estimated_price > 0)
    ).all()
    valid_pdf = estimates_pdf[estimates_pdf.price > 0]
    error, baseline_error = (
        (abs(x / valid_pdf.price - 1)).median()
        for x in (valid_pdf.estimated_price, median_price)
    )
    assert error <= baseline_error / 2
    assert warehouse.read(prices.PRICE_MODEL).count() > 14


def test_price_model_fits_trend_and_ignores_outliers_and_future_sales(spark):
    rows = [
        ("Á", date(year, 1, 1), 1000 * 1.1 ** (year - 2020))
        for year in range(2020, 2026)
    ] * 50
    rows += [("a", date(2025, 1, 1), 10**12), ("A", date(2024, 1, 1), -5)]
    rows += [("A", NEW_YEAR, 5), ("NEW", NEW_YEAR, 5)] * 500
    rows = [("V", 1, model, day, str(int(price)), None) for model, day, price in rows]
    sales_df = create_small_df(spark, rows, RAW_SALE_SCHEMA)
    holdout_df = sales_df.where(F.col("invoice_date") == NEW_YEAR).distinct()

    estimates_df = prices.estimate_prices(
        holdout_df, prices.fit_prices(sales_df, NEW_YEAR)
    )
    assert (
        collect_sorted(estimates_df, "estimated_price")
        == [pytest.approx(1000 * 1.1**6, rel=0.01)] * 2
    )
    untrained_df = prices.estimate_prices(
        holdout_df, prices.fit_prices(holdout_df, NEW_YEAR)
    )
    assert collect_sorted(untrained_df, "estimated_price") == [None, None]


def test_return_model_meets_auc_and_calibration_targets_without_leakage(spark, source):
    scores_pdf = (
        queries.service_return_model(spark, source).toPandas().sort_values("vin")
    )
    n_positive = scores_pdf.returned.sum()
    n_negative = (~scores_pdf.returned).sum()
    rank_sum = scores_pdf.return_probability.rank()[scores_pdf.returned].sum()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.65
    assert abs(scores_pdf.return_probability.mean() - scores_pdf.returned.mean()) <= 0.1

    tables = Tables(spark, source)
    point_in_time_df = returns.predict_return_probabilities(
        tables.visits.where("service_date < '2025-01-01'"),
        tables.sales.where("invoice_date < '2025-01-01'"),
        2024,
    )
    point_in_time_scores = [
        score
        for _, score in collect_sorted(point_in_time_df, "vin", "return_probability")
    ]
    assert point_in_time_scores == pytest.approx(
        list(scores_pdf.return_probability), abs=1e-6
    )


def test_return_probabilities_without_any_history(spark):
    visits_df = make_visits(
        spark, [("v", 1, date(2024, 1, 1)), ("V", 1, date(2025, 1, 1))]
    )
    scores_df = returns.predict_return_probabilities(
        visits_df, create_small_df(spark, [], RAW_SALE_SCHEMA), 2024
    )
    assert collect_sorted(scores_df) == [("V", 1, True, 0.5)]


@pytest.mark.parametrize("scale, allowed", [("sf0.01", 0.9), ("sf0.1", 0.6)])
def test_forecast_beats_prior_year_daily_mean_baseline(
    spark, data_root, scale, allowed
):
    source = str(data_root / scale)
    forecast_pdf = queries.service_demand_forecast(spark, source).toPandas()
    daily_means = connect_duckdb(source).sql(
        """SELECT upper(service_type), count(*) / 365
        FROM after_sales_raw WHERE year(service_date) = 2025 GROUP BY ALL"""
    )
    baseline = forecast_pdf.service_type.map(dict(daily_means.fetchall())).fillna(0)
    assert set(forecast_pdf.groupby("service_type").size()) == {120}
    assert (
        np.isfinite(forecast_pdf.forecast_visits) & (forecast_pdf.forecast_visits >= 0)
    ).all()
    error = abs(forecast_pdf.forecast_visits - forecast_pdf.actual_visits).sum()
    assert error <= allowed * abs(baseline - forecast_pdf.actual_visits).sum()


@pytest.mark.parametrize("history_days", [1, 800])
def test_forecast_period_is_excluded_from_training(spark, history_days):
    history_dates = [
        date.fromordinal(NEW_YEAR.toordinal() - offset - 1)
        for offset in range(history_days)
    ]
    visits_df = make_visits(
        spark, [("V", 1, day) for day in history_dates * 2 + [NEW_YEAR] * 500]
    )
    forecast_df = demand.forecast_visits(visits_df, NEW_YEAR, date(2026, 1, 2))
    assert collect_sorted(forecast_df) == [
        ("ROUTINE", NEW_YEAR, 500, pytest.approx(2)),
        ("ROUTINE", date(2026, 1, 2), 0, pytest.approx(2)),
    ]


def test_oldest_visits_affect_forecast(spark, source):
    def forecast_total(visits_df):
        forecast_df = demand.forecast_visits(visits_df, NEW_YEAR, date(2026, 4, 30))
        return forecast_df.agg(F.sum("forecast_visits")).first()[0]

    visits_df = Tables(spark, source).visits
    doubled_2020_df = visits_df.union(visits_df.where("year(service_date) = 2020"))
    assert forecast_total(doubled_2020_df) != pytest.approx(
        forecast_total(visits_df), rel=1e-4
    )


def test_province_prediction_uses_first_city_in_slash_separated_value(spark):
    labeled_rows = [
        ("MEDAN", "SUMUT"),
        ("KAB BOGOR", "JABAR"),
        ("KAB DELI", "SUMUT"),
        ("BOGOR", "JABAR"),
    ]
    train_df = create_small_df(
        spark, labeled_rows * 30 + labeled_rows[1:2] * 9, "city string, province string"
    )
    cities_df = create_small_df(
        spark, zip(["BOGOR / MEDAN", "KAB/KOTA MEDAN"]), "city string"
    )
    predictions_df = provinces.predict_provinces(
        cities_df, provinces.fit_provinces(train_df)
    )
    assert [row[1] for row in collect_sorted(predictions_df)] == ["JABAR", "SUMUT"]


def test_province_holdout_accuracy_is_robust_to_prefix_or_second_city(spark, source):
    labeled_df = Tables(spark, source).addresses.where("city != '' AND province != ''")
    holdout_rows = collect_sorted(
        labeled_df.where("id % 5 = 0"), "id", "city", "province"
    )
    cases = [
        (variant, text, province)
        for (_, city, province), (_, other_city, _) in zip(
            holdout_rows, reversed(holdout_rows)
        )
        for variant, text in enumerate(
            [city, f"KAB/KOTA {city}", f"{city} / {other_city}"]
        )
    ]
    cities_df = create_small_df(
        spark, zip({text for _, text, _ in cases}), "city string"
    )
    model = provinces.fit_provinces(labeled_df.where("id % 5 != 0"))
    predicted = {
        row[0]: row[1]
        for row in provinces.predict_provinces(cities_df, model).collect()
    }
    for target_variant in range(3):
        is_correct = [
            predicted[text] == label
            for variant, text, label in cases
            if variant == target_variant
        ]
        assert np.mean(is_correct) > 0.8


def test_province_accuracy_on_new_files_is_at_least_ninety_percent(
    spark, source, exact
):
    rows = queries.province_from_city(spark, source).collect()
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert sorted(row[:2] for row in rows) == sorted(
        exact(
            "SELECT city, count(*) FROM {{plans/clean_text}} WHERE city <> '' GROUP BY city"
        )
    )
    predicted = {row.city: row.predicted_province for row in rows}
    holdout_rows = exact(
        """
        SELECT city, province FROM {{plans/clean_text}} WHERE city <> '' AND province IN (
            SELECT province FROM customer_address WHERE city <> '' AND province <> '')"""
    )
    assert (
        np.mean([predicted[city] == province for city, province in holdout_rows]) >= 0.9
    )


def test_province_prediction_tolerates_typos_and_lowers_confidence_for_unknown_cities(
    spark,
):
    labeled_rows = [("BANDUNG BARAT", "JAWA")] * 30 + [
        ("MANOKWARI BARAT", "PAPUA")
    ] * 10
    train_df = create_small_df(spark, labeled_rows, "city string, province string")
    cities_df = create_small_df(spark, zip(["???", "KOTA MANOKWRI"]), "city string")
    unknown, typo = collect_sorted(
        provinces.predict_provinces(cities_df, provinces.fit_provinces(train_df))
    )
    assert (unknown[1], typo[1]) == ("JAWA", "PAPUA") and unknown[2] < typo[2]

    untrained_df = provinces.predict_provinces(
        cities_df, provinces.fit_provinces(train_df.limit(0))
    )
    assert (
        collect_sorted(untrained_df, "predicted_province", "confidence")
        == [(None, None)] * 2
    )


def test_five_segments_explain_at_least_half_of_variance(spark, source, exact):
    segments_df = queries.customer_segments(spark, source)
    assert collect_sorted(segments_df.drop("segment")) == exact("""
        SELECT customer_id, DATE '2026-05-01' - max(service_date), count(*),
               count(DISTINCT upper(vin))
        FROM after_sales_raw WHERE customer_id IS NOT NULL AND service_date <= '2026-05-01'
        GROUP BY customer_id ORDER BY customer_id""")
    segments_pdf = segments_df.toPandas()
    log_features = np.log1p(segments_pdf[list(segments.FEATURES)])
    z_scores = (log_features - log_features.mean()) / log_features.std(ddof=0)
    inertia = (
        ((z_scores - z_scores.groupby(segments_pdf.segment).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert set(segments_pdf.segment) == set(range(5))
    assert inertia <= (z_scores**2).sum().sum() / 2
    assert segments_pdf.groupby(list(segments.FEATURES)).segment.nunique().max() == 1


@pytest.mark.parametrize("customers", [0, 3])
def test_too_few_distinct_feature_vectors_yield_single_segment(spark, customers):
    visits_df = make_visits(spark, [("V", id_, NEW_YEAR) for id_ in range(customers)])
    assert (
        collect_sorted(segments.segment_customers(visits_df, NEW_YEAR), "segment")
        == [0] * customers
    )
