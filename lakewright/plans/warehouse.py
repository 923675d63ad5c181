"""Retail warehouse jobs over a folder of raw landed tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the raw tables
as ``<name>.parquet``, and returns a DataFrame.  Jobs that refresh catalog
tables write them below the shared root (``spark.checkpoint.dir``) and return
what the catalog then serves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators import relational, stats, warehouse
from lakewright.operators.dedupe import dedupe_by_key
from lakewright.sources.tables import parquet_append, read_table, replace_table
from lakewright.sources.text import csv_partitioned_read, csv_partitioned_write
from lakewright.workspace import run_folder

RAW_TABLES = [
    "raw_transaction", "raw_customer", "raw_master_product", "raw_master_city",
    "billing_export", "billing_api_pages", "pricing_changes", "broker_messages",
    "uploads", "detection_candidates", "task_events", "label_items",
]

# Country to sales region; anything else, NULL or differently written, is Unknown.
COUNTRY_REGIONS = {"Valdoria": "West", "Kestria": "West", "Oruma": "South"}


def _refresh(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return replace_table(df, name, run_folder(spark, f"tables/{name}"))


def dim_customer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``dim_customer`` in full from ``raw_customer``."""
    return _refresh(spark, warehouse.dim_customer(read_table(spark, data_dir, "raw_customer")), "dim_customer")


def dim_city_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``dim_city`` in full from the city master."""
    return _refresh(spark, warehouse.dim_city(read_table(spark, data_dir, "raw_master_city")), "dim_city")


def dim_product_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``dim_product`` in full from the product master."""
    return _refresh(spark, warehouse.dim_product(read_table(spark, data_dir, "raw_master_product")), "dim_product")


def fact_transaction_from_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``fact_transaction`` from raw transactions and the current dimension tables."""
    fact = warehouse.fact_transaction(
        read_table(spark, data_dir, "raw_transaction"),
        spark.table("dim_customer"),
        spark.table("dim_product"),
    )
    return _refresh(spark, fact, "fact_transaction")


def fact_transaction_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the customer and product dimensions, then replace the transaction fact."""
    dim_customer_build(spark, data_dir)
    dim_product_build(spark, data_dir)
    return fact_transaction_from_dimensions(spark, data_dir)


def star_schema_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run: three dimensions, then the fact; rows each table holds afterwards."""
    dim_customer_build(spark, data_dir)
    dim_city_build(spark, data_dir)
    dim_product_build(spark, data_dir)
    fact_transaction_from_dimensions(spark, data_dir)
    names = ["dim_customer", "dim_city", "dim_product", "fact_transaction"]
    counts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, counts)


def fact_transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that the fact loses or counts more than once, with the revenue misstated by each."""
    return warehouse.fact_mismatches(
        read_table(spark, data_dir, "raw_transaction"),
        read_table(spark, data_dir, "raw_customer"),
        read_table(spark, data_dir, "raw_master_product"),
    )


def sales_monthly_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the star schema and report its sales per month, country and product category."""
    star_schema_daily_refresh(spark, data_dir)
    return warehouse.monthly_sales(*map(spark.table, ("fact_transaction", "dim_customer", "dim_city", "dim_product")))


def customer_averages(raw_transaction: DataFrame) -> DataFrame:
    """Rows and mean quantity, price and rating per non-NULL customer."""
    txn = raw_transaction.filter(F.col("Customer_ID").isNotNull())
    return txn.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum("Quantity").cast("double") / F.count("Quantity")).alias("avg_quantity"),
        (F.sum("Price").cast("double") / F.count("Price")).alias("avg_price"),
        (F.sum("Ratings").cast("double") / F.count("Ratings")).alias("avg_rating"),
    )


def customer_average_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average quantity, price and rating per customer over raw transactions."""
    return customer_averages(read_table(spark, data_dir, "raw_transaction"))


def customer_with_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customers joined to their transaction averages, with country, region and a constant."""
    customers = read_table(spark, data_dir, "raw_customer")
    averages = customer_averages(read_table(spark, data_dir, "raw_transaction"))
    cities = dedupe_by_key(
        read_table(spark, data_dir, "raw_master_city").select("CityId", "City", "State", "Country"),
        ["CityId"],
        [F.col(c).asc_nulls_first() for c in ("City", "State", "Country")],
    ).select(F.col("CityId"), F.col("Country").alias("country"))
    joined = (
        customers.select("Customer_ID", "Name", "City_ID")
        .join(averages, "Customer_ID", "inner")
        .join(cities, F.col("City_ID") == F.col("CityId"), "left")
    )
    return joined.select(
        "Customer_ID", "Name", "City_ID", "country",
        relational.case_when(F.col("country"), COUNTRY_REGIONS, "Unknown").alias("region"),
        "avg_quantity", "avg_price", "avg_rating",
        F.lit("raw").alias("source"),
    )


def distinct_count_with_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct City_ID values among raw customers, NULL counting as one value."""
    return relational.distinct_count(read_table(spark, data_dir, "raw_customer"), "City_ID")


def customer_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customer dimension as CSV with headers, one folder per segment.

    Returns the rows found in each segment folder when read back.
    """
    dim = warehouse.dim_customer(read_table(spark, data_dir, "raw_customer"))
    out = run_folder(spark, "exports/customer_csv")
    csv_partitioned_write(dim, out, "Customer_Segment", ["Customer_ID"])
    schema = ", ".join(f"`{c}` string" for c in warehouse.CUSTOMER_COLUMNS)
    back = csv_partitioned_read(spark, out, schema, "Customer_Segment")
    return back.groupBy(F.col("Customer_Segment").alias("segment")).agg(F.count(F.lit(1)).alias("rows"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows in each raw table."""
    counts = [
        read_table(spark, data_dir, n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        for n in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products at positions 41 to 60 of a total order over all five columns."""
    products = read_table(spark, data_dir, "raw_master_product").select(*warehouse.PRODUCT_COLUMNS)
    order = [F.col(c).asc_nulls_first() for c in warehouse.PRODUCT_COLUMNS]
    return relational.page_rows(products, order, limit=20, offset=40)


def spend_lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration curve of customer spend, from the smallest spender."""
    spend = (
        read_table(spark, data_dir, "raw_transaction")
        .filter(F.col("Customer_ID").isNotNull())
        .groupBy("Customer_ID")
        .agg(F.sum("Price").alias("spend"))
        .filter(F.col("spend").isNotNull())
    )
    return stats.cumulative_share(spend, "spend", tie_break=["Customer_ID"])


def parquet_append_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the product master to a new Parquet folder twice and read the folder."""
    products = read_table(spark, data_dir, "raw_master_product").select(*warehouse.PRODUCT_COLUMNS)
    out = run_folder(spark, "lake/product_appends")
    parquet_append(products, out)
    parquet_append(products, out)
    return spark.read.parquet(out)


# DuckDB statements stating what each job returns, used to test the jobs.

DIM_CUSTOMER_SQL = """
SELECT Customer_ID, Name, Email, Phone, Address, City_ID, Age, Gender, Income, Customer_Segment
FROM raw_customer
"""

DIM_CITY_SQL = "SELECT CityId, City, State, Country FROM raw_master_city"

DIM_PRODUCT_SQL = """
SELECT Product_Id, Product_Name, Product_Category, Product_Brand, Product_Type FROM raw_master_product
"""

FACT_TRANSACTION_SQL = """
WITH survivors AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY Transaction_ID
      ORDER BY Customer_ID NULLS FIRST, Product_Id NULLS FIRST, Date NULLS FIRST, Time NULLS FIRST,
               Quantity NULLS FIRST, Price NULLS FIRST, Feedback NULLS FIRST, Shipping_Method NULLS FIRST,
               Payment_Method NULLS FIRST, Order_Status NULLS FIRST, Ratings NULLS FIRST) AS rn
    FROM raw_transaction) WHERE rn = 1)
SELECT s.Transaction_ID, s.Customer_ID, s.Product_Id,
       CAST(strptime(CAST(s.Date AS VARCHAR), '%Y%m%d') AS DATE) AS Date,
       s.Time, s.Quantity, s.Price, s.Feedback, s.Shipping_Method, s.Payment_Method, s.Order_Status, s.Ratings
FROM survivors s
JOIN raw_customer c ON s.Customer_ID = c.Customer_ID
JOIN raw_master_product p ON s.Product_Id = p.Product_Id
"""

FACT_AUDIT_SQL = """
WITH survivors AS (
  SELECT * FROM raw_transaction QUALIFY row_number() OVER (
    PARTITION BY Transaction_ID
    ORDER BY Customer_ID NULLS FIRST, Product_Id NULLS FIRST, Date NULLS FIRST, Time NULLS FIRST,
             Quantity NULLS FIRST, Price NULLS FIRST) = 1),
rows AS (
  SELECT Transaction_ID, Customer_ID, Product_Id,
         (SELECT count(*) FROM raw_transaction r WHERE r.Transaction_ID = s.Transaction_ID) AS raw_rows,
         (SELECT count(*) FROM raw_customer c WHERE c.Customer_ID = s.Customer_ID) AS customer_rows,
         (SELECT count(*) FROM raw_master_product p WHERE p.Product_Id = s.Product_Id) AS product_rows, Price
  FROM survivors s)
SELECT * EXCLUDE (Price), customer_rows * product_rows AS fact_rows,
       CAST(Price * (customer_rows * product_rows - 1) AS DECIMAL(28,2)) AS misstated
FROM rows WHERE customer_rows * product_rows <> 1
"""

MONTHLY_SALES_SQL = f"""
WITH fact AS (SELECT DISTINCT Transaction_ID, Customer_ID, Product_Id, Date, Quantity, Price FROM ({FACT_TRANSACTION_SQL})),
customer AS (
  SELECT Customer_ID, City_ID FROM raw_customer QUALIFY row_number() OVER (
    PARTITION BY Customer_ID
    ORDER BY Name NULLS FIRST, Email NULLS FIRST, Phone NULLS FIRST, Address NULLS FIRST, City_ID NULLS FIRST) = 1),
city AS (
  SELECT CityId, Country FROM raw_master_city QUALIFY row_number() OVER (
    PARTITION BY CityId ORDER BY City NULLS FIRST, State NULLS FIRST, Country NULLS FIRST) = 1),
product AS (
  SELECT Product_Id, Product_Category FROM raw_master_product QUALIFY row_number() OVER (
    PARTITION BY Product_Id ORDER BY Product_Name NULLS FIRST, Product_Category NULLS FIRST) = 1)
SELECT CAST(date_trunc('month', Date) AS DATE) AS month, Country AS country, Product_Category AS category,
       count(*) AS transactions, sum(Quantity) AS units, sum(Price) AS revenue
FROM fact JOIN customer USING (Customer_ID) JOIN product USING (Product_Id) LEFT JOIN city ON City_ID = CityId
GROUP BY ALL
"""

STAR_SCHEMA_COUNTS_SQL = f"""
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM raw_customer
UNION ALL SELECT 'dim_city', count(*) FROM raw_master_city
UNION ALL SELECT 'dim_product', count(*) FROM raw_master_product
UNION ALL SELECT 'fact_transaction', count(*) FROM ({FACT_TRANSACTION_SQL})
"""

CUSTOMER_AVERAGES_SQL = """
SELECT Customer_ID, count(*) AS rows,
       sum(Quantity)::DOUBLE / count(Quantity) AS avg_quantity,
       sum(Price)::DOUBLE / count(Price) AS avg_price,
       sum(Ratings)::DOUBLE / count(Ratings) AS avg_rating
FROM raw_transaction WHERE Customer_ID IS NOT NULL GROUP BY Customer_ID
"""

CUSTOMER_WITH_AVERAGES_SQL = f"""
WITH a AS ({CUSTOMER_AVERAGES_SQL}),
city AS (
  SELECT CityId, Country FROM (
    SELECT *, row_number() OVER (PARTITION BY CityId ORDER BY City NULLS FIRST, State NULLS FIRST,
                                 Country NULLS FIRST) AS rn
    FROM raw_master_city) WHERE rn = 1)
SELECT c.Customer_ID, c.Name, c.City_ID, city.Country AS country,
       CASE WHEN city.Country IN ('Valdoria', 'Kestria') THEN 'West'
            WHEN city.Country = 'Oruma' THEN 'South' ELSE 'Unknown' END AS region,
       a.avg_quantity, a.avg_price, a.avg_rating, 'raw' AS source
FROM raw_customer c JOIN a ON c.Customer_ID = a.Customer_ID
LEFT JOIN city ON c.City_ID = city.CityId
"""

DISTINCT_CITY_IDS_SQL = "SELECT count(*) AS distinct_values FROM (SELECT DISTINCT City_ID FROM raw_customer)"

CUSTOMER_SEGMENT_ROWS_SQL = "SELECT Customer_Segment AS segment, count(*) AS rows FROM raw_customer GROUP BY 1"

TABLE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in RAW_TABLES
)

PRODUCT_PAGE_SQL = """
SELECT * FROM (
  SELECT Product_Id, Product_Name, Product_Category, Product_Brand, Product_Type,
         row_number() OVER (ORDER BY Product_Id NULLS FIRST, Product_Name NULLS FIRST,
                            Product_Category NULLS FIRST, Product_Brand NULLS FIRST,
                            Product_Type NULLS FIRST) AS row_number
  FROM raw_master_product) WHERE row_number BETWEEN 41 AND 60
"""

SPEND_LORENZ_SQL = """
WITH s AS (SELECT Customer_ID, sum(Price) AS spend FROM raw_transaction
           WHERE Customer_ID IS NOT NULL GROUP BY 1 HAVING sum(Price) IS NOT NULL)
SELECT (row_number() OVER w - 1)::DOUBLE / count(*) OVER () AS share_of_customers,
       (sum(spend) OVER w)::DOUBLE / (sum(spend) OVER ())::DOUBLE AS cumulative_share
FROM s WINDOW w AS (ORDER BY spend, Customer_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PRODUCT_APPENDED_TWICE_SQL = f"({DIM_PRODUCT_SQL}) UNION ALL ({DIM_PRODUCT_SQL})"
