"""Access to the Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table.  Readers only name the
table; column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FACT_INTERNET = "fact_internet_sales"
FACT_RESELLER = "fact_reseller_sales"
DIM_CUSTOMER = "dim_customer"
DIM_PRODUCT = "dim_product"
DIM_SUBCATEGORY = "dim_product_subcategory"
DIM_CATEGORY = "dim_product_category"
DIM_DATE = "dim_date"
DIM_GEOGRAPHY = "dim_geography"
LANDED_FILES = "landed_files"

BRONZE_TABLES = (
    FACT_INTERNET,
    FACT_RESELLER,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SUBCATEGORY,
    DIM_CATEGORY,
    DIM_DATE,
    DIM_GEOGRAPHY,
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(source_dir, name))
