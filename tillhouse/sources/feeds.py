"""Schemas and parsing for the three raw sales feeds: receipts (JSON Lines), customers and products (CSV)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, map_filter, size, struct, transform, when
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.functions.casts import text_to_number
from tillhouse.functions.json_values import last_value
from tillhouse.sources.json_lines import parse_json

JSON_FILE_PATTERN = r"[.]json\z"
CSV_FILE_PATTERN = r"[.]csv\z"

CUSTOMER_COLUMNS = ("customer_id", "loyalty_score")
PRODUCT_COLUMNS = ("product_id", "product_description", "product_category")
ITEM_FIELDS = ("price", "product_id")
# Map column, keyed by exact field name, for source values that are not in the schema or do not match their type.
EXTRA_FIELDS_COLUMN = "further_fields"


def _build_receipt_schema(item_type: DataType) -> StructType:
    return (
        StructType()
        .add("customer_id", "string")
        .add("basket", ArrayType(item_type))
        .add("date_of_purchase", "string")
    )


def receipt_schema(extra_item_fields: Iterable[StructField] = ()) -> StructType:
    """Return the receipt schema. Prices are read as strings because POS terminals may or may not quote them."""
    return _build_receipt_schema(
        StructType(
            [
                *(StructField(name, StringType()) for name in ITEM_FIELDS),
                *extra_item_fields,
            ]
        )
    )


def _parse_as_type(text: Column, data_type: DataType) -> Column:
    return (
        text.try_cast(data_type)
        if isinstance(data_type, AtomicType)
        else from_json(text, data_type)
    )


def parse_receipts(lines: DataFrame, declared_fields: StructType) -> DataFrame:
    """Parse receipts like ``parse_json`` with ``receipt_schema(declared_fields)``, but preserve all basket fields.

    Fields that are undeclared or cannot be converted to their declared type are stored in ``EXTRA_FIELDS_COLUMN``.
    """

    def is_extra_field(name: Column, value: Column) -> Column:
        matches_schema = name.isin(*ITEM_FIELDS)
        for field in declared_fields:
            matches_schema |= (name == field.name) & _parse_as_type(
                value, field.dataType
            ).isNotNull()
        return value.isNotNull() & ~matches_schema

    def parse_item(item_map: Column) -> Column:
        extra_fields = map_filter(item_map, is_extra_field)
        values = [
            *(last_value(item_map, name).alias(name) for name in ITEM_FIELDS),
            *(
                _parse_as_type(last_value(item_map, field.name), field.dataType).alias(
                    field.name
                )
                for field in declared_fields
            ),
            when(size(extra_fields) > 0, extra_fields).alias(EXTRA_FIELDS_COLUMN),
        ]
        return when(item_map.isNotNull(), struct(*values))

    receipts = parse_json(
        lines, _build_receipt_schema(MapType(StringType(), StringType()))
    )
    return receipts.withColumn("basket", transform("basket", parse_item))


def with_numeric_prices(receipts: DataFrame) -> DataFrame:
    """Cast item prices from string to double without exploding the baskets."""
    basket = transform(
        "basket", lambda item: item.withField("price", text_to_number(item["price"]))
    )
    return receipts.withColumn("basket", basket)
