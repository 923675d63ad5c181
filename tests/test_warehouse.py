import pytest

from lakewright.plans import warehouse as W
from compare import assert_matches_sql, duck

CASES = [
    (W.dim_customer_build, W.DIM_CUSTOMER_SQL),
    (W.dim_city_build, W.DIM_CITY_SQL),
    (W.dim_product_build, W.DIM_PRODUCT_SQL),
    (W.fact_transaction_build, W.FACT_TRANSACTION_SQL),
    (W.star_schema_daily_refresh, W.STAR_SCHEMA_COUNTS_SQL),
    (W.customer_average_measures, W.CUSTOMER_AVERAGES_SQL),
    (W.customer_with_averages, W.CUSTOMER_WITH_AVERAGES_SQL),
    (W.distinct_count_with_null, W.DISTINCT_CITY_IDS_SQL),
    (W.customer_csv_export, W.CUSTOMER_SEGMENT_ROWS_SQL),
    (W.table_row_counts, W.TABLE_ROW_COUNTS_SQL),
    (W.page_rows, W.PRODUCT_PAGE_SQL),
    (W.spend_lorenz_curve, W.SPEND_LORENZ_SQL),
    (W.parquet_append_twice, W.PRODUCT_APPENDED_TWICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:4] + CASES[5:8], ids=[c[0].__name__ for c in CASES[:4] + CASES[5:8]])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_rerun_replaces_dimension(spark, sf0001):
    first = W.dim_customer_build(spark, sf0001).count()
    second = W.dim_customer_build(spark, sf0001).count()
    assert first == second == duck(sf0001, "SELECT count(*) FROM raw_customer")[1][0][0]


def test_fact_edge_cases(spark):
    from decimal import Decimal

    from lakewright.operators.warehouse import fact_transaction

    cols = "Transaction_ID bigint, Customer_ID bigint, Product_Id bigint, Date int, Time string, Quantity int, " \
           "Price decimal(18,2), Feedback string, Shipping_Method string, Payment_Method string, " \
           "Order_Status string, Ratings int"
    raw = spark.createDataFrame(
        [
            # survivor (NULL customer sorts first) is an orphan; its twin would match
            (1, None, 10, 20240229, "t", 1, Decimal("1.00"), None, None, None, "a", 1),
            (1, 5, 10, 20240229, "t", 1, Decimal("1.00"), None, None, None, "a", 1),
            # customer key 6 appears twice in the dimension
            (2, 6, 10, 20240101, "t", 1, Decimal("2.00"), None, None, None, "b", 1),
            (3, 6, 10, None, None, None, None, None, None, None, None, None),
        ],
        cols,
    )
    customers = spark.createDataFrame([(5,), (6,), (6,)], "Customer_ID bigint")
    products = spark.createDataFrame([(10,)], "Product_Id bigint")
    rows = fact_transaction(raw, customers, products).collect()
    assert sorted(r.Transaction_ID for r in rows) == [2, 2, 3, 3]
    assert {str(r.Date) for r in rows} == {"2024-01-01", "None"}


def test_impossible_date_fails(spark):
    from lakewright.functions.time import parse_compact_date
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(20230229,)], "d int")
    with pytest.raises(Exception):
        df.select(parse_compact_date(F.col("d"))).collect()
