"""Sales data that can leave the house: customers described only as coarsely as hides each in a group."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACES = ("region", "city", "town", "district")
TRAITS = (*PLACES, "gender", "birth_decade")
# Customer gender codes as the shop systems write them, in upper case.
FEMALE, MALE = ("K", "F", "FEMALE"), ("E", "M", "MALE")
# What a shared row says of the sale itself; age, names and addresses are left out.
SHARED_COLUMNS = ("amount", "unitprice", "totalprice", "itemid", "itemcode", "branch_id", "date_", "totalbasket", "year", "month")


def coarsened_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """Residence, gender and birth decade of each customer, as exact as at least ``k`` customers share them.

    Customers are counted by their six values first. District, town and city are
    then given up one after the other, each time only for the values whose
    customers are still too few. These steps see one row per combination of
    values, not one per customer.
    """
    code = F.upper("usergender")
    gender = F.when(code.isin(*FEMALE), "Female").when(code.isin(*MALE), "Male").otherwise("Other")
    decade = (F.floor(F.year("userbirthdate") / 10) * 10).cast("int")
    customers = sales.where("userid is not null").groupBy("userid").agg(
        F.max(F.struct(*PLACES, gender.alias("gender"), decade.alias("birth_decade"))).alias("own"))
    groups = customers.groupBy("own").agg(F.count("*").alias("n")).select("own", "own.*", "n", F.lit(None).cast("int").alias("detail"))
    for level in range(len(PLACES), 0, -1):
        left = F.when(F.col("detail").isNull(), F.col("n"))
        shared = F.sum(left).over(Window.partitionBy(*PLACES[:level], "gender", "birth_decade", F.col("detail").isNull()))
        groups = groups.withColumn("detail", F.when(F.col("detail").isNull() & (shared >= k), level).otherwise(F.col("detail")))
    detail = F.coalesce("detail", F.lit(0))
    shown = [F.when(detail >= (PLACES.index(c) + 1 if c in PLACES else 1), F.col(c)).alias(c) for c in TRAITS]
    return customers.join(groups.select("own", detail.alias("detail"), *shown), "own").select("userid", "detail", *TRAITS)


def shareable_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """All sales rows with the coarse customer values and with numbers that lead back to nobody.

    Customer, order and line numbers are hashed with a key that is drawn for each
    call and kept nowhere, so equal numbers stay equal within one copy only. Rows
    are ordered by these hashes, as their old order could tell the numbers.
    """
    key = secrets.token_hex(32)

    def veiled(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.sha2(F.concat_ws("|", F.lit(key), F.lit(column), column), 256)).alias(column)

    numbers = ("orderdetailid", "orderid", "userid")
    rows = sales.select(*numbers, *SHARED_COLUMNS).join(customers.drop("detail"), "userid", "left")
    return rows.select(*map(veiled, numbers), *SHARED_COLUMNS, *TRAITS).repartition("orderdetailid").sortWithinPartitions("orderdetailid")
