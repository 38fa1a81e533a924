"""Shop reports: listings and stock order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchbook.operators.joins import lookup_unique
from pitchbook.operators.ranking import consecutive_ids
from pitchbook.sources.tables import read_table


def stock_zero_last(spark: SparkSession, root: str) -> DataFrame:
    """Products numbered by stock: NULL first, then stock ascending, zero stock last; ties by id."""
    products = read_table(spark, root, "products").select("id", "stock")
    group = F.when(F.col("stock").isNull(), 0).when(F.col("stock") == 0, 2).otherwise(1)
    return consecutive_ids(products, [group, F.col("stock").asc(), F.col("id").asc()], name="position").select(
        "id", "stock", "position"
    )


STOCK_ZERO_LAST_SQL = """
SELECT id, stock, CAST(row_number() OVER (
  ORDER BY CASE WHEN stock IS NULL THEN 0 WHEN stock = 0 THEN 2 ELSE 1 END, stock, id) AS BIGINT) AS position
FROM products
"""


def product_catalog_view(spark: SparkSession, root: str) -> DataFrame:
    """Each product name with the name of its catalog (NULL when unknown)."""
    catalogs = read_table(spark, root, "catalogs").select(
        F.col("id").alias("catalog_id"), F.col("name").alias("catalog_name")
    )
    return (
        read_table(spark, root, "products")
        .select("id", F.col("name").alias("product_name"), "catalog_id")
        .join(catalogs, "catalog_id", "left")
        .select("id", "product_name", "catalog_name")
    )


PRODUCT_CATALOG_VIEW_SQL = """
SELECT p.id, p.name AS product_name, c.name AS catalog_name
FROM products p LEFT JOIN catalogs c ON c.id = p.catalog_id
"""


def product_listing(spark: SparkSession, root: str) -> DataFrame:
    """Products with their catalog name looked up by key; fails if a catalog id has several rows."""
    products = read_table(spark, root, "products").select("id", "catalog_id", "name", "description", "price")
    catalogs = read_table(spark, root, "catalogs")
    return lookup_unique(products, catalogs, "catalog_id", "id", "name", "catalog").select(
        "id", "catalog", "name", "description", "price"
    )


PRODUCT_LISTING_SQL = """
SELECT p.id, (SELECT c.name FROM catalogs c WHERE c.id = p.catalog_id) AS catalog, p.name, p.description, p.price
FROM products p
"""
