"""Checking that a source suits a stored table, and giving it the table's columns. No job runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructType,
)

# Within each list, a value fits any later type without loss.
_TYPE_WIDENING_CHAINS = (
    [ByteType(), ShortType(), IntegerType(), LongType()],
    [FloatType(), DoubleType()],
)


class MergeValidationError(ValueError):
    """The key or the columns of a source do not suit the table. Raised before anything is written."""


def validate_merge_keys(
    keys: str | Sequence[str] | None, *schemas: StructType
) -> list[str]:
    """The merge key as a list of names, each of which is a column in every schema."""
    names = [keys] if isinstance(keys, str) else list(keys or ())
    if not names:
        raise MergeValidationError("a merge needs at least one key column")
    for schema in schemas:
        present = {name.lower() for name in schema.names}
        for name in names:
            if name.lower() not in present:
                raise MergeValidationError(
                    f"the key {name!r} is not among the columns {schema.names}"
                )
    return names


def _check_type_compatibility(offered: DataType, stored: DataType, name: str) -> None:
    if isinstance(offered, StructType) and isinstance(stored, StructType):
        offered_types = {field.name.lower(): field.dataType for field in offered}
        if offered_types.keys() != {field.name.lower() for field in stored}:
            raise MergeValidationError(
                f"{name} has the fields {offered.names} in the source but {stored.names} in the table"
            )
        for field in stored:
            _check_type_compatibility(
                offered_types[field.name.lower()],
                field.dataType,
                f"{name}.{field.name}",
            )
    elif isinstance(offered, ArrayType) and isinstance(stored, ArrayType):
        _check_type_compatibility(offered.elementType, stored.elementType, f"{name}[]")
    elif isinstance(offered, MapType) and isinstance(stored, MapType):
        _check_type_compatibility(offered.keyType, stored.keyType, f"{name}.key")
        _check_type_compatibility(offered.valueType, stored.valueType, f"{name}.value")
    else:
        widens = any(
            offered in types and stored in types[types.index(offered) :]
            for types in _TYPE_WIDENING_CHAINS
        )
        if not (offered == stored or widens or isinstance(offered, NullType)):
            raise MergeValidationError(
                f"{name} is {offered.simpleString()} in the source but {stored.simpleString()} in the table"
            )


def align_columns(
    source: DataFrame, stored: StructType, allow_new_columns: bool = False
) -> DataFrame:
    """Give ``source`` the stored columns, matched by name at every depth, followed by any new ones.

    Columns that the source lacks are null. Conflicting types and differing nested fields are refused.
    """
    stored_types = {field.name.lower(): field.dataType for field in stored}
    new_fields = []
    for field in source.schema:
        if field.name.lower() in stored_types:
            _check_type_compatibility(
                field.dataType, stored_types[field.name.lower()], field.name
            )
        elif allow_new_columns:
            new_fields.append(field)
        else:
            raise MergeValidationError(
                f"the table has no column {field.name!r}; pass allow_new_columns to add it"
            )
    return source.to(StructType([*stored, *new_fields]).toNullable())
