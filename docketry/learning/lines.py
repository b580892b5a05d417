"""Impute missing service line values: operation codes, pay types and labor hours."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.text import words
from docketry.learning.classifier import binned_token, classify, categorical_token
from docketry.operators.joins import lookup_join
from docketry.operators.medians import exact_medians
from docketry.presets.repair_orders import PAY_TYPES
from docketry.reports.orders import deduplicate_order_headers
from docketry.sources.scratch import checkpoint_to_parquet

LINE_KEY = ["ro_number", "line_number"]

# Columns used to estimate labor hours, from most to least predictive.
JOB_DESCRIPTION_COLUMNS = ("op_code", "operation_description", "complaint")
# Shrink each vehicle year's factor towards 1, as if it had this many extra lines at the baseline hours.
PRIOR_LINES = 10


def learn_operation_codes(lines: DataFrame, held_out: Column) -> DataFrame:
    """Predict an operation code for every line from the words in its complaint, cause and correction."""
    tokens = F.concat(
        *(
            F.array_distinct(words(F.col(name)))
            for name in ("complaint", "cause", "correction")
        )
    )
    features = lines.select(
        *LINE_KEY, "op_code", held_out.alias("held_out"), tokens.alias("tokens")
    )
    return classify(
        features,
        "op_code",
        ~F.col("held_out") & (F.col("op_code") != ""),
        "predicted_op_code",
    )


def learn_pay_types(orders: DataFrame, lines: DataFrame, held_out: Column) -> DataFrame:
    """Predict each line's pay type from its hourly rate, extra charges, discounts, text and vehicle age."""
    hourly_rate = F.try_divide("labor_subtotal", "labor_hours")
    line_tokens = F.concat(
        F.array_distinct(words(F.col("correction"))),
        F.transform(
            F.array_distinct(words(F.col("complaint"))),
            lambda word: categorical_token("complaint", word),
        ),
        F.array(
            categorical_token("operation", F.col("op_code")),
            binned_token("rate", hourly_rate, 1),
            binned_token("rate band", hourly_rate, 5),
            categorical_token("sundries", F.col("misc_charges") > 0),
            categorical_token("discount", F.col("labor_discount") > 0),
        ),
    )
    header_tokens = F.array(
        categorical_token("year", F.col("vehicle_year")),
        binned_token("miles", F.col("miles_in"), 12_000),
        categorical_token("nothing due", F.col("total_due") == 0),
    )
    line_features = lines.select(
        *LINE_KEY, "pay_type", held_out.alias("held_out"), line_tokens.alias("tokens")
    )
    headers = deduplicate_order_headers(orders, "vehicle_year", "miles_in", "total_due")
    joined = lookup_join(line_features, headers, ["ro_number"], "left")
    features = joined.withColumn("tokens", F.concat("tokens", header_tokens)).select(
        *line_features.columns
    )
    return classify(
        features,
        "pay_type",
        ~F.col("held_out") & F.col("pay_type").isin(*PAY_TYPES),
        "predicted_pay_type",
    )


def learn_labor_hours(
    orders: DataFrame, lines: DataFrame, held_out: Column
) -> DataFrame:
    """Estimate each line's labor hours as the median for similar jobs multiplied by a vehicle year factor.

    Jobs are matched by operation code, falling back to description, then complaint, then all jobs.
    Medians minimize absolute error and are robust to outliers from misread hours.
    """
    group_keys = {
        name: F.when(F.col(name) != "", F.xxhash64(F.lit(name), F.lower(name)))
        for name in JOB_DESCRIPTION_COLUMNS
    }
    line_features = lines.select(
        *LINE_KEY,
        "labor_hours",
        held_out.alias("held_out"),
        *(key.alias(name) for name, key in group_keys.items()),
    )
    features = checkpoint_to_parquet(
        lookup_join(
            line_features,
            deduplicate_order_headers(orders, "vehicle_year"),
            ["ro_number"],
            "left",
        )
    )

    hours = F.col("labor_hours")
    is_training = ~F.col("held_out") & (F.abs(hours) < float("inf"))
    global_key = F.xxhash64(F.lit("all jobs"))
    group_hours = features.filter(is_training).select(
        F.explode(F.array(*group_keys, global_key)).alias("group"), hours
    )
    medians = exact_medians(group_hours.dropna(), ["group"], "labor_hours").drop(
        "num_rows"
    )
    global_row = medians.filter(F.col("group") == global_key).select("median").first()

    def with_median(df: DataFrame, name: str) -> DataFrame:
        return lookup_join(
            df, medians.toDF(name, f"by_{name}"), [name], "left", origin=features
        )

    baseline = F.coalesce(
        *(f"by_{name}" for name in group_keys),
        F.lit(global_row and global_row.median).cast("double"),
    )
    estimates = checkpoint_to_parquet(
        reduce(with_median, group_keys, features).select(
            *LINE_KEY, hours, "held_out", "vehicle_year", baseline.alias("usual")
        )
    )

    hours_ratio = F.round(F.try_divide(hours, "usual"), 2)
    ratios = estimates.filter(is_training).select(
        "vehicle_year", hours_ratio.alias("ratio")
    )
    year_medians = exact_medians(ratios, ["vehicle_year"], "ratio")
    year_factor = 1 + (F.col("median") - 1) * F.col("num_rows") / (
        F.col("num_rows") + PRIOR_LINES
    )
    prediction = F.col("usual") * F.coalesce(year_factor, F.lit(1.0))
    return lookup_join(estimates, year_medians, ["vehicle_year"], "left").select(
        *LINE_KEY,
        hours,
        "held_out",
        F.when(prediction < 0, 0.0).otherwise(prediction).alias("predicted_hours"),
    )
