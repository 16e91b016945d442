"""Catalog queries: flattened products, browsing, search, details, stock bands.

A product has at most one subtype row per kind (frame, sunglasses, contact
lens, lens), and after a type change it may keep the row of its old kind.
The kinds are pivoted into columns with one grouped aggregate per product,
so every lookup afterwards is a plain column read and the product table
(catalog-sized) joins it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optiledger.functions.exprs import contains_ci, money_text, product_type_name
from optiledger.operators.ordering import small_position
from optiledger.sources.tables import Tables, load_db

KINDS = ("FRAME", "SUNGLASSES", "CONTACTLENS", "LENS")
COLOUR_KINDS = ("FRAME", "SUNGLASSES", "CONTACTLENS")


def spec_by_kind(db: Tables) -> DataFrame:
    """One row per product with each kind's model, colour, size and lens type.

    Columns are named ``<field>_<kind>``; identical repeated spec rows
    collapse because (product, kind) holds a single value.
    """
    spec = db.product_spec
    aggs = []
    for kind in KINDS:
        is_kind = F.col("spec_kind") == kind
        for field in ("model_or_serial", "colour", "size", "lens_type"):
            aggs.append(F.max(F.when(is_kind, F.col(field))).alias(f"{field}_{kind.lower()}"))
    return spec.groupBy("product_id").agg(*aggs)


def _first(field: str, kinds) -> Column:
    return F.coalesce(*[F.col(f"{field}_{k.lower()}") for k in kinds])


def _with_specs(db: Tables) -> DataFrame:
    p = db.product.where(F.col("product_type_id").between(1, 4))
    return p.join(spec_by_kind(db), "product_id", "left")


def product_catalog(db: Tables) -> DataFrame:
    """Every product of a known type with its type, model or serial and colour.

    The model is the first one found in the order frame, sunglasses,
    contact lens, lens, whatever the product's own type ('Tanımsız' if none);
    the colour the first of frame, sunglasses, contact lens ('Standart').
    """
    return _with_specs(db).select(
        "product_id", "brand", product_type_name().alias("product_type"), "price",
        "stock_quantity",
        F.coalesce(_first("model_or_serial", KINDS), F.lit("Tanımsız")).alias("model_or_serial"),
        F.coalesce(_first("colour", COLOUR_KINDS), F.lit("Standart")).alias("color_info"),
    )


BROWSE_SORTS = {"brand": "brand", "price": "price", "stock": "stock_quantity",
                "type": "product_type"}


def browse_products(db: Tables, type_name: str | None = None, brand: str | None = None,
                    sort_by: str = "brand", order: str = "asc") -> DataFrame:
    """The catalog filtered by exact type and brand text, in a chosen order.

    The sort column comes from an allow-list (brand is the default, also for
    unknown names); the order is descending only for 'desc' in any case.
    NULL sorts lowest, ties go to the smaller product id.
    """
    c = product_catalog(db)
    if type_name:
        c = c.where(F.col("product_type") == type_name)
    if brand:
        c = c.where(contains_ci("brand", brand))
    key = F.col(BROWSE_SORTS.get((sort_by or "brand").lower(), "brand"))
    desc = (order or "").lower() == "desc"
    key = key.desc_nulls_last() if desc else key.asc_nulls_first()
    return small_position(c, [key, F.col("product_id")])


def search_products(db: Tables, category: str | None = None, color: str | None = None,
                    material: str | None = None, min_price=None, max_price=None) -> DataFrame:
    """Products matching every supplied filter, each at most once, no order.

    The material filter is a semi join to the links whose material name
    contains the text, so a product with many matching links appears once.
    """
    p = _with_specs(db).withColumn("product_type", product_type_name())
    if category:
        p = p.where(F.col("product_type") == category)
    if min_price is not None:
        p = p.where(F.col("price") >= F.lit(min_price).cast("decimal(18,2)"))
    if max_price is not None:
        p = p.where(F.col("price") <= F.lit(max_price).cast("decimal(18,2)"))
    if color:
        p = p.where(F.exists(
            F.array(*[F.col(f"colour_{k.lower()}") for k in COLOUR_KINDS]),
            lambda x: x.ilike(f"%{color}%"),
        ))
    if material:
        mats = db.materials.where(contains_ci("material_name", material)).select("material_id")
        links = db.product_materials.join(mats, "material_id", "left_semi").select("product_id")
        p = p.join(links, "product_id", "left_semi")
    own_model = F.coalesce(*[
        F.when(F.col("product_type_id") == i + 1, F.col(f"model_or_serial_{k.lower()}"))
        for i, k in enumerate(KINDS)
    ])
    return p.select(
        "product_id", "brand", "product_type", "stock_quantity", "price",
        own_model.alias("model_or_serial"),
        F.coalesce(_first("colour", COLOUR_KINDS), F.lit("N/A")).alias("color_info"),
    )


def product_details(db: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Products with subtype fields and their sorted list of materials.

    The material list is one ``collect_list`` per product over its links; a
    product's links are bounded by its components, so no list grows with the
    ledger.
    """
    p = _with_specs(db)
    if keys is not None:
        p = p.join(keys.select("product_id").distinct(), "product_id", "left_semi")
    links = db.product_materials.join(
        db.materials.select("material_id", "material_name"), "material_id"
    ).groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("material_id", "material_name", "component_part")),
                     lambda a, b: F.when(a["material_id"] < b["material_id"], -1)
                     .when(a["material_id"] > b["material_id"], 1)
                     .when(a["component_part"].isNull() & b["component_part"].isNull(), 0)
                     .when(a["component_part"].isNull(), -1)
                     .when(b["component_part"].isNull(), 1)
                     .when(a["component_part"] < b["component_part"], -1)
                     .when(a["component_part"] > b["component_part"], 1)
                     .otherwise(0)).alias("materials")
    )
    empty = F.array().cast("array<struct<material_id:bigint,material_name:string,"
                           "component_part:string>>")
    return p.join(links, "product_id", "left").select(
        "product_id", "brand", "stock_quantity", "price", "product_type_id",
        product_type_name().alias("product_type"),
        _first("model_or_serial", KINDS).alias("model_or_serial"),
        _first("colour", COLOUR_KINDS).alias("colour_code"),
        F.col("size_sunglasses").alias("size"),
        _first("lens_type", ("CONTACTLENS", "LENS")).alias("lens_type"),
        F.coalesce("materials", empty).alias("materials"),
    )


def sellable_products(db: Tables) -> DataFrame:
    """In-stock products of a known type with a 'brand - TYPE (price TL)' label."""
    p = db.product.where((F.col("stock_quantity") > 0) & F.col("product_type_id").between(1, 4))
    return p.select(
        "product_id", "product_type_id", product_type_name().alias("type_name"),
        F.concat(F.col("brand"), F.lit(" - "), product_type_name(), F.lit(" ("),
                 money_text("price"), F.lit(" TL)")).alias("product_info"),
        "price", "stock_quantity", "brand",
    ).orderBy("brand", "product_id").drop("brand")


def stock_status(db: Tables) -> DataFrame:
    """Catalog stock band: IN_STOCK above 5, LOW for 1-5, OUT otherwise."""
    q = F.col("stock_quantity")
    return db.product.select(
        "product_id", "stock_quantity",
        F.when(q > 5, F.lit("IN_STOCK")).when(q >= 1, F.lit("LOW")).otherwise(F.lit("OUT"))
        .alias("stock_band"),
    )


def product_catalog_job(spark, source: str) -> DataFrame:
    return product_catalog(load_db(spark, source))


def product_details_job(spark, source: str) -> DataFrame:
    return product_details(load_db(spark, source))


def sellable_products_job(spark, source: str) -> DataFrame:
    return sellable_products(load_db(spark, source))


def stock_status_job(spark, source: str) -> DataFrame:
    return stock_status(load_db(spark, source))
