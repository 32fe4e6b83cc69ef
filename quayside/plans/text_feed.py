"""The cleansing job for sales that shops upload as untyped text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, struct, when

from quayside.operators.cleansing import cast_to_schema, fill_defaults
from quayside.operators.versions import keep_latest
from quayside.quality.rules import NotNull
from quayside.quality.screening import Screened, with_failed_rules, write_screened
from quayside.retail.model import AMOUNT_RANGE_RULE, ID_NOT_NULL_RULE
from quayside.retail.tables import SALE_SCHEMA, SALE_COLUMNS
from quayside.sinks.parquet import write_parquet
from quayside.storage.files import Folder

UPLOAD_RULES = (
    ID_NOT_NULL_RULE,
    NotNull("transaction_date"),
    NotNull("transaction_amount"),
    AMOUNT_RANGE_RULE,
)


def cleanse_uploads(uploads: DataFrame, path: str) -> DataFrame:
    """Cast to the schema, fill defaults, reject invalid rows and keep the latest version of each sale.

    Writes three outputs under ``path``: the ``clean`` rows (also returned), the ``screened`` rows
    (quarantined rows keep their original text), and ``report.json``, which reconciles the row counts.
    """
    typed = cast_to_schema(
        uploads.withColumn("original", struct(*SALE_COLUMNS)), SALE_SCHEMA
    )
    filled = fill_defaults(
        typed, {"quantity": 1, "updated_at": col("transaction_date")}
    )
    is_rejected = col("failed_rules") != ""
    flagged = with_failed_rules(filled, UPLOAD_RULES).withColumn(
        "original", when(is_rejected, col("original"))
    )
    screened = write_screened(flagged, f"{path}/screened")
    valid = Screened.of(screened).valid.select(*SALE_COLUMNS, "row_id")
    clean = write_parquet(
        keep_latest(valid, ["transaction_id"], ["updated_at", "row_id"]),
        f"{path}/clean",
    )
    read_count, rejected_count = screened.agg(count("*"), count_if(is_rejected)).first()
    clean_count = clean.count()
    report = {
        "read": read_count,
        "rejected": rejected_count,
        "superseded": read_count - rejected_count - clean_count,
        "kept": clean_count,
    }
    Folder(uploads.sparkSession, path).write_json("report.json", report)
    return clean
