"""Predict which vehicles return next year, using logistic regression on their service history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.plans.vehicles import get_first_sale_dates, prepare_vehicle_visits
from forecourt.session import materialize

FEATURES = (
    "log_visits",
    "log_visits_last_year",
    "log_visits_ever",
    "routine_share",
    "years_quiet",
    "years_known",
    "sold_here",
    "years_owned",
)


def build_vehicle_year_features(visits: DataFrame, sales: DataFrame) -> DataFrame:
    """Build :data:`FEATURES` and the ``returned`` label for each vehicle and year with a visit.

    The features use only data available at the end of that year.
    """
    yearly_visits = (
        prepare_vehicle_visits(visits)
        .groupBy("vin", F.year("service_date").alias("year"))
        .agg(
            F.count("*").alias("visits"),
            F.count_if(F.upper("service_type") == "ROUTINE").alias("routine_visits"),
            F.max(F.dayofyear("service_date")).alias("last_day"),
        )
    )
    vin_window = Window.partitionBy("vin").orderBy("year")
    year, visit_count = F.col("year"), F.sum("visits")
    years_owned = F.when(F.year("sale_day") <= year, year - F.year("sale_day"))
    features = (
        F.log1p("visits"),
        F.log1p(visit_count.over(vin_window.rangeBetween(-1, -1))),
        F.log1p(visit_count.over(vin_window)),
        F.col("routine_visits") / F.col("visits"),
        1 - F.col("last_day") / 366,
        F.log1p(year - F.min(year).over(vin_window)),
        years_owned.isNotNull().cast("double"),
        F.log1p(years_owned),
    )
    return yearly_visits.join(get_first_sale_dates(sales), "vin", "left").select(
        "vin",
        "year",
        "visits",
        F.lead(year).over(vin_window).eqNullSafe(year + 1).alias("returned"),
        *[
            F.coalesce(value, F.lit(0.0)).alias(name)
            for name, value in zip(FEATURES, features)
        ],
    )


def predict_return_probabilities(
    visits: DataFrame, sales: DataFrame, year: int
) -> DataFrame:
    """Score the vehicles serviced in ``year`` with a model trained on earlier years.

    ``returned`` is the actual outcome, included for evaluation. It does not affect the score.
    """
    examples = materialize(
        build_vehicle_year_features(visits, sales).filter(F.col("year") <= year),
        "examples",
    )
    training_df = examples.filter(F.col("year") < year)
    scoring_df = examples.filter(F.col("year") == year)

    training_count, positive_count = training_df.agg(
        F.count("*"), F.count_if("returned")
    ).first()
    if 0 < positive_count < training_count:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        assembled_df = assembler.transform(training_df).withColumn(
            "label", F.col("returned").cast("int")
        )
        model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(
            assembled_df
        )
        # Score with a native column expression to stay within whole-stage codegen.
        terms = [
            F.col(name) * float(weight)
            for name, weight in zip(FEATURES, model.coefficients)
        ]
        probability = 1 / (1 + F.exp(-model.intercept - sum(terms)))
    else:
        # Fall back to a smoothed base rate when the training set is empty or has only one class.
        probability = F.lit((positive_count + 1) / (training_count + 2))
    return scoring_df.select(
        "vin",
        F.col("visits").alias(f"visits_{year}"),
        "returned",
        probability.alias("return_probability"),
    )
