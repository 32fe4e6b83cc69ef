"""Model-based queries for rule suggestion, imputation and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lower, to_date, trim, when

from quayside.functions.numbers import AMOUNT_TYPE
from quayside.functions.text import null_if_empty
from quayside.models.anomalies import AnomalyModel
from quayside.models.daily_volume import fit_volume, flag_unusual_days
from quayside.models.outliers import sigma_clipped_ranges
from quayside.models.text_labels import TextLabelModel
from quayside.quality.suggestions import to_rule_table, suggest_rules
from quayside.queries.common import (
    facts_with_customers,
    facts_with_products,
    landed_transactions,
    create_scratch_run,
)
from quayside.retail.model import (
    build_current_facts,
    get_current_rows,
    build_dimensions,
)
from quayside.retail.tables import Feeds, read_table
from quayside.sinks.parquet import write_parquet
from quayside.storage.files import Folder
from quayside.storage.scratch import materialize


def clipped_range_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the expected amount range per category using iterative sigma clipping."""
    ranges = sigma_clipped_ranges(
        facts_with_products(spark, folder), "transaction_amount", "category"
    )
    return ranges.withColumnsRenamed({"passes": "rounds", "mean": "mean_amount"})


def suggest_validation_rules(
    spark: SparkSession, folder: str, test_start: date = date(2024, 3, 1)
) -> DataFrame:
    """Infer rules from rows landed before ``test_start``, evaluate them on the rest, and save them as a suite."""
    transactions = landed_transactions(spark, folder)
    run = create_scratch_run(spark)
    is_training = col("landed_on") < test_start
    suggestions = suggest_rules(
        transactions.filter(is_training),
        transactions.filter(~is_training),
        ["transaction_amount", "quantity"],
    )
    suggestions = suggestions.withColumns(
        {bound: col(bound).cast(AMOUNT_TYPE) for bound in ("min_val", "max_val")}
    )
    suggestions = write_parquet(suggestions, run.path("reports", "suggested_rules"))
    write_parquet(
        to_rule_table(suggestions, "landed_transactions"),
        run.path("rules", "suggested"),
    )
    return suggestions


def impute_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict categories from names for unlabelled products and a 20% holdout of labelled products.

    The holdout accuracy is saved alongside the model.
    """
    path = create_scratch_run(spark).path("models", "product_category")
    products = get_current_rows(
        read_table(spark, folder, "landed_products"),
        "product_id",
        ["product_name", "category"],
    )
    label, split = col("label"), col("split")
    products = products.withColumn(
        "label", null_if_empty(lower(trim("category")))
    ).withColumn(
        "split",
        when(label.isNull(), "unlabelled")
        .when(col("product_id") % 5 == 0, "test")
        .otherwise("train"),
    )
    products = materialize(products, "products")
    model = TextLabelModel(spark, path)
    model.train(products.filter(split == "train"), "product_name", "label")
    predictions = model.predict(products.filter(split != "train"), "product_name")
    predictions = write_parquet(
        predictions.select("product_id", split, label, "predicted_label"),
        f"{path}/predictions",
    )
    is_correct = label.eqNullSafe(col("predicted_label")).cast("int")
    metrics = predictions.filter(split == "test").agg(
        count("*").alias("test_rows"), avg(is_correct).alias("accuracy")
    )
    Folder(spark, path).write_json("accuracy.json", metrics.first().asDict())
    return predictions


def daily_volume_model(
    spark: SparkSession,
    folder: str,
    training_period: tuple[date, date] = (date(2023, 12, 1), date(2024, 2, 29)),
    scoring_period: tuple[date, date] = (date(2024, 3, 1), date(2024, 3, 31)),
) -> DataFrame:
    """Fit and save a daily sales volume model per region, then flag anomalous days in the scoring period."""
    facts = facts_with_customers(spark, folder)
    counts = materialize(
        facts.groupBy("region", to_date("transaction_date").alias("date")).count(),
        "daily-counts",
    )
    path = create_scratch_run(spark).path("models", "daily_volume")
    coefficients = write_parquet(fit_volume(counts, "region", *training_period), path)
    return flag_unusual_days(counts, coefficients, "region", *scoring_period)


def transaction_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each current sale by its deviation from its product, customer and region baselines."""
    feeds = Feeds.in_folder(spark, folder)
    facts = build_current_facts(feeds.transactions, build_dimensions(feeds))
    sales = materialize(facts.drop("product_name", "customer_name"), "sales")
    model = AnomalyModel(spark, create_scratch_run(spark).path("models", "sale_norms"))
    model.train(sales)
    return model.score(sales)
