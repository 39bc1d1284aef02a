"""Legacy id lookup.

Facts written before a catalog migration carry legacy ids (``STORE_nnn``,
``PROD_nnnn``, ``SUP_nn``).  Each catalog row names its legacy id; an id with
no entry maps to itself.  The catalogs are fixed-size lookup tables (a few
thousand rows that do not grow with the facts), so the lookup is broadcast and
the facts are never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = {
    "store": ("dim_stores", "store_id", "legacy_store_id"),
    "product": ("dim_products", "product_id", "legacy_product_id"),
    "supplier": ("dim_suppliers", "supplier_id", "legacy_supplier_id"),
}


def legacy_map(dim_stores: DataFrame, dim_products: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    """One row per distinct legacy id: (legacy_id, readable_id, kind)."""
    dims = {"store": dim_stores, "product": dim_products, "supplier": dim_suppliers}
    parts = []
    for kind, (_, key, legacy) in KINDS.items():
        parts.append(
            dims[kind]
            .where(F.col(legacy).isNotNull())
            .select(F.col(legacy).alias("legacy_id"), F.col(key).alias("readable_id"), F.lit(kind).alias("kind"))
        )
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    # A legacy id names one catalog row; repeated catalog loads give identical rows.
    return union.groupBy("legacy_id").agg(F.min("readable_id").alias("readable_id"), F.min("kind").alias("kind"))


def kind_map(catalog: DataFrame, kind: str) -> DataFrame:
    """(legacy_id, readable_id) pairs of one catalog, one row per legacy id."""
    _, key, legacy = KINDS[kind]
    return (
        catalog.where(F.col(legacy).isNotNull())
        .groupBy(F.col(legacy).alias("legacy_id"))
        .agg(F.min(key).alias("readable_id"))
    )


def map_ids(df: DataFrame, catalogs: dict[str, DataFrame], columns: dict[str, str]) -> DataFrame:
    """Replace legacy ids in ``columns`` (column -> kind) by readable ids.

    ``catalogs`` maps kind -> its catalog DataFrame.  Column order and all other
    columns are kept; nulls and unknown ids pass unchanged.
    """
    out = df
    original = df.columns
    for col, kind in columns.items():
        lookup = kind_map(catalogs[kind], kind).select(
            F.col("legacy_id").alias(f"__legacy_{col}"), F.col("readable_id").alias(f"__readable_{col}")
        )
        out = out.join(F.broadcast(lookup), F.col(col) == F.col(f"__legacy_{col}"), "left")
        out = out.withColumn(col, F.coalesce(F.col(f"__readable_{col}"), F.col(col))).drop(
            f"__legacy_{col}", f"__readable_{col}"
        )
    return out.select(*original)


