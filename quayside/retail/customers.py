"""Customer data quality: standardization, deduplication and merged account resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    max_by,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from quayside.functions.text import extract_digits, null_if_empty, normalize_whitespace
from quayside.operators.graph import connected_components, resolve_roots
from quayside.operators.lookup import lookup
from quayside.operators.similarity import pairs_within_one_edit
from quayside.storage.scratch import materialize


def standardize(customers: DataFrame) -> DataFrame:
    """Normalize whitespace, uppercase regions, lowercase emails and strip non-digits from phone numbers."""
    standardized_columns = {
        "customer_name": normalize_whitespace(col("customer_name")),
        "region": upper(normalize_whitespace(col("region"))),
        "email": lower(normalize_whitespace(col("email"))),
        "phone": extract_digits(col("phone")),
    }
    return customers.withColumns(
        {name: null_if_empty(value) for name, value in standardized_columns.items()}
    )


def find_similar_names(customers: DataFrame, min_length: int = 6) -> DataFrame:
    """Return customer pairs whose names are within edit distance 1, ignoring case and spacing."""
    normalized_name = regexp_replace(lower("customer_name"), r"[ \t\xA0]+", "")
    names = customers.select("customer_id", normalized_name.alias("plain")).filter(
        length("plain") >= min_length
    )
    return pairs_within_one_edit(names, "customer_id", "plain").toDF(
        "customer_id_a", "customer_id_b", "distance"
    )


def find_duplicate_clusters(
    customers: DataFrame, max_accounts: int = 20, min_phone_digits: int = 7
) -> DataFrame:
    """Assign each customer to a cluster of accounts transitively linked by shared emails or phone numbers.

    A contact shared by more than ``max_accounts`` accounts is treated as a placeholder, such as a
    store's own number, and ignored. Accounts sharing a valid contact are linked to the lowest customer
    ID among them, which connects them without generating every pair.
    """
    email = lower(trim("email"))
    phone = extract_digits(col("phone"))
    # Emails contain "@" and phone numbers only digits, so they can share a column without collisions.
    valid_contacts = array(
        when(email.contains("@"), email), when(length(phone) >= min_phone_digits, phone)
    )
    accounts = materialize(
        customers.select(
            "customer_id", array_compact(valid_contacts).alias("contacts")
        ),
        "contacts",
    )
    contacts = accounts.select("customer_id", explode("contacts").alias("contact"))
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(count("*").alias("holders"), F.min("customer_id").alias("first_holder"))
        .filter(col("holders").between(2, max_accounts))
    )
    edges = lookup(contacts, shared_contacts, "contact", skewed_like=contacts).select(
        "customer_id", "first_holder"
    )
    components = connected_components(edges)
    components_with_size = lookup(
        components, components.groupBy("component").count(), "component"
    )
    return lookup(accounts, components_with_size, "customer_id", "node").select(
        "customer_id",
        coalesce("component", "customer_id").alias("cluster_id"),
        coalesce("count", lit(1)).alias("cluster_size"),
    )


def golden_records(customers: DataFrame) -> DataFrame:
    """Build one standardized golden record per cluster of duplicate accounts.

    Each attribute takes its most recently landed non-null value, with ties broken by the highest
    customer ID.
    """
    cluster_members = standardize(customers).join(
        find_duplicate_clusters(customers), "customer_id"
    )
    recency = struct("landed_on", "customer_id")
    latest_attributes = [
        max_by(name, when(col(name).isNotNull(), recency)).alias(name)
        for name in ("customer_name", "region", "email", "phone")
    ]
    return cluster_members.groupBy("cluster_id", "cluster_size").agg(*latest_attributes)


def surviving_accounts(customers: DataFrame) -> DataFrame:
    """Resolve ``merged_into`` chains to a surviving account and an outcome: active, merged, dangling or a cycle."""
    resolved = resolve_roots(customers, "customer_id", "merged_into")
    return resolved.replace(
        {"root": "active", "leads_to_root": "merged"}, subset="outcome"
    ).select(
        "customer_id",
        col("root").alias("surviving_id"),
        col("hops").cast("int").alias("hops"),
        "outcome",
    )
