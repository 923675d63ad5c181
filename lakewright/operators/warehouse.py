"""Retail star schema: three dimensions and the de-duplicated transaction fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.time import parse_compact_date
from lakewright.operators.dedupe import dedupe_by_key

CUSTOMER_COLUMNS = [
    "Customer_ID", "Name", "Email", "Phone", "Address",
    "City_ID", "Age", "Gender", "Income", "Customer_Segment",
]
CITY_COLUMNS = ["CityId", "City", "State", "Country"]
PRODUCT_COLUMNS = ["Product_Id", "Product_Name", "Product_Category", "Product_Brand", "Product_Type"]
TRANSACTION_COLUMNS = [
    "Transaction_ID", "Customer_ID", "Product_Id", "Date", "Time", "Quantity", "Price",
    "Feedback", "Shipping_Method", "Payment_Method", "Order_Status", "Ratings",
]


def dim_customer(raw_customer: DataFrame) -> DataFrame:
    """Customer dimension: the ten customer columns, every input row kept as is."""
    return raw_customer.select(*CUSTOMER_COLUMNS)


def dim_city(raw_city: DataFrame) -> DataFrame:
    """City dimension: id, city, state and country, every input row kept as is."""
    return raw_city.select(*CITY_COLUMNS)


def dim_product(raw_product: DataFrame) -> DataFrame:
    """Product dimension: id, name, category, brand and type, every input row kept as is."""
    return raw_product.select(*PRODUCT_COLUMNS)


def latest_transactions(raw_transaction: DataFrame) -> DataFrame:
    """One row per Transaction_ID: the least by the other eleven columns, NULL first."""
    return dedupe_by_key(raw_transaction.select(*TRANSACTION_COLUMNS), ["Transaction_ID"])


def fact_transaction(raw_transaction: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Transaction fact.

    De-duplicates first, then inner-joins both dimensions, so a survivor with a
    NULL or unknown key disappears even if a dropped twin would have matched,
    and a repeated dimension key multiplies the row.  ``Date`` is parsed from
    ``yyyymmdd``; an impossible date fails the job.

    The dimensions contribute only their keys.  Spark broadcasts a dimension
    when its measured size is under the broadcast threshold and otherwise
    shuffles both sides; skewed customer keys are split by adaptive execution.
    """
    survivors = latest_transactions(raw_transaction)
    cust_keys = customers.select(F.col("Customer_ID").alias("__cust"))
    prod_keys = products.select(F.col("Product_Id").alias("__prod"))
    joined = (
        survivors
        .join(cust_keys, survivors["Customer_ID"] == cust_keys["__cust"], "inner")
        .join(prod_keys, survivors["Product_Id"] == prod_keys["__prod"], "inner")
    )
    return joined.select(
        *[parse_compact_date(F.col("Date")).alias("Date") if c == "Date" else F.col(c) for c in TRANSACTION_COLUMNS]
    )


def fact_mismatches(raw_transaction: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every transaction that doesn't give exactly one fact row, and the revenue misstated by it.

    The fact has a row for each pair of a customer and a product row that match a transaction: none if either key is
    missing or unknown, several if a dimension repeats it.  ``misstated`` is negative for lost revenue.
    """
    survivors = latest_transactions(raw_transaction).select("Transaction_ID", "Customer_ID", "Product_Id", "Price")
    matched = survivors
    for dimension, key, name in ((customers, "Customer_ID", "customer_rows"), (products, "Product_Id", "product_rows")):
        matched = matched.join(dimension.groupBy(key).agg(F.count("*").alias(name)), key, "left").fillna(0, [name])
    wrong = matched.withColumn("fact_rows", F.col("customer_rows") * F.col("product_rows")).where("fact_rows <> 1")
    sent = raw_transaction.groupBy("Transaction_ID").agg(F.count("*").alias("raw_rows"))
    return wrong.join(sent, "Transaction_ID").select(
        "Transaction_ID", "Customer_ID", "Product_Id", "raw_rows", "customer_rows", "product_rows", "fact_rows",
        (F.col("Price") * (F.col("fact_rows") - 1)).cast("decimal(28,2)").alias("misstated"),
    )


def monthly_sales(fact: DataFrame, customers: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Transactions, units and revenue per month, country of the customer and product category.

    Each transaction counts once, however many fact rows a repeated dimension key gave it.  Of a repeated key's
    dimension rows the least counts, ordered by the other columns.
    """
    sold = fact.select(
        "Transaction_ID", "Customer_ID", "Product_Id", F.trunc("Date", "month").alias("month"), "Quantity", "Price"
    ).dropDuplicates(["Transaction_ID"])
    country = dedupe_by_key(cities, ["CityId"]).select(F.col("CityId").alias("City_ID"), F.col("Country").alias("country"))
    market = dedupe_by_key(customers, ["Customer_ID"]).select("Customer_ID", "City_ID").join(country, "City_ID", "left")
    category = dedupe_by_key(products, ["Product_Id"]).select("Product_Id", F.col("Product_Category").alias("category"))
    return (
        sold.join(market, "Customer_ID", "left")
        .join(category, "Product_Id", "left")
        .groupBy("month", "country", "category")
        .agg(F.count("*").alias("transactions"), F.sum("Quantity").alias("units"), F.sum("Price").alias("revenue"))
    )
