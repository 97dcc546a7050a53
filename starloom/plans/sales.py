"""Retail data model: the denormalized sales record, five dimension tables and one fact table."""

from __future__ import annotations

from starloom.plans.model import Field, Table, TableColumn

# The columns of a sales CSV file, in their usual order.
CSV_FIELDS = tuple("""
    id
    customer_first_name customer_last_name customer_age customer_email customer_country
    customer_postal_code customer_pet_type customer_pet_name customer_pet_breed
    seller_first_name seller_last_name seller_email seller_country seller_postal_code
    product_name product_category product_price product_quantity
    sale_date sale_customer_id sale_seller_id sale_product_id sale_quantity sale_total_price
    store_name store_location store_city store_state store_country store_phone store_email
    pet_category
    product_weight product_color product_size product_brand product_material
    product_description product_rating product_reviews product_release_date product_expiry_date
    supplier_name supplier_contact supplier_email supplier_phone supplier_address
    supplier_city supplier_country
    """.split())

# The publisher adds this field, which numbers the records across all files.
RECORD_NUMBER_FIELD = "global_sale_id"
RECORD_FIELDS = (*CSV_FIELDS, RECORD_NUMBER_FIELD)

# Maps raw ID fields to their column names in the typed view and the star schema.
_ID_COLUMN_NAMES = {
    RECORD_NUMBER_FIELD: "sale_id",
    "sale_customer_id": "customer_id",
    "sale_seller_id": "seller_id",
    "sale_product_id": "product_id",
}

# Target data types of the non-string fields.
_FIELD_TYPES = {
    **dict.fromkeys(_ID_COLUMN_NAMES, "bigint"),
    "customer_age": "int",
    "product_price": "decimal(10,2)",
    "product_quantity": "int",
    "product_weight": "decimal(10,2)",
    "product_rating": "decimal(3,1)",
    "product_reviews": "int",
    "product_release_date": "date",
    "product_expiry_date": "date",
    "sale_date": "date",
    "sale_quantity": "int",
    "sale_total_price": "decimal(12,2)",
}

FIELDS = {
    name: Field(
        name,
        _ID_COLUMN_NAMES.get(name, name),
        _FIELD_TYPES.get(name, "string"),
        name == RECORD_NUMBER_FIELD,
    )
    for name in RECORD_FIELDS
}


def fields(*names: str) -> list[Field]:
    """Look up record fields by raw name."""
    return [FIELDS[name] for name in names]


# The typed view lists the IDs first, then the attributes grouped by entity. `id` and `pet_category`
# belong to no entity and are excluded.
TYPED_FIELDS = (
    *fields(*_ID_COLUMN_NAMES),
    *(
        field
        for prefix in (
            "customer_",
            "seller_",
            "product_",
            "supplier_",
            "store_",
            "sale_",
        )
        for name, field in FIELDS.items()
        if name.startswith(prefix) and name not in _ID_COLUMN_NAMES
    ),
)


def _define_table(
    name: str, keys: tuple[str, ...], max_lengths: dict[str, int | None]
) -> Table:
    """Define a table, matching columns to typed fields by name, with or without the entity prefix."""
    fields_by_name = {field.typed_name: field for field in TYPED_FIELDS}
    entity = name.removeprefix("dim_")
    columns = (
        TableColumn(
            column,
            fields_by_name.get(column) or fields_by_name[f"{entity}_{column}"],
            max_length,
        )
        for column, max_length in max_lengths.items()
    )
    return Table(name, keys, tuple(columns))


# Each table lists its columns in schema order, with the maximum string length where one applies.
DIM_CUSTOMER = _define_table(
    "dim_customer",
    ("customer_id",),
    {
        "customer_id": None,
        "first_name": 100,
        "last_name": 100,
        "age": None,
        "email": 200,
        "country": 100,
        "postal_code": 50,
        "pet_type": 50,
        "pet_name": 100,
        "pet_breed": 100,
    },
)

DIM_SELLER = _define_table(
    "dim_seller",
    ("seller_id",),
    {
        "seller_id": None,
        "first_name": 100,
        "last_name": 100,
        "email": 200,
        "country": 100,
        "postal_code": 50,
    },
)

DIM_PRODUCT = _define_table(
    "dim_product",
    ("product_id",),
    {
        "product_id": None,
        "name": 200,
        "category": 100,
        "price": None,
        "quantity": None,
        "weight": None,
        "color": 50,
        "size": 50,
        "brand": 100,
        "material": 100,
        "description": None,
        "rating": None,
        "reviews": None,
        "release_date": None,
        "expiry_date": None,
        "supplier_name": 200,
        "supplier_city": 100,
    },
)

DIM_STORE = _define_table(
    "dim_store",
    ("store_name", "store_city"),
    {
        "store_name": 200,
        "store_city": 100,
        "store_location": 200,
        "store_state": 100,
        "store_country": 100,
        "store_phone": 50,
        "store_email": 200,
    },
)

DIM_SUPPLIER = _define_table(
    "dim_supplier",
    ("supplier_name", "supplier_city"),
    {
        "supplier_name": 200,
        "supplier_city": 100,
        "supplier_contact": 200,
        "supplier_email": 200,
        "supplier_phone": 50,
        "supplier_address": 300,
        "supplier_country": 100,
    },
)

FACT_SALES = _define_table(
    "fact_sales",
    ("sale_id",),
    {
        "sale_id": None,
        "customer_id": None,
        "seller_id": None,
        "product_id": None,
        "store_name": 200,
        "store_city": 100,
        "sale_date": None,
        "sale_quantity": None,
        "sale_total_price": None,
    },
)

DIMENSIONS = (DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT, DIM_STORE, DIM_SUPPLIER)
STAR_TABLES = (*DIMENSIONS, FACT_SALES)


def get_referencing_table(dimension: Table) -> Table:
    """Return the table with a foreign key to the dimension. Only products reference suppliers."""
    return DIM_PRODUCT if dimension is DIM_SUPPLIER else FACT_SALES
