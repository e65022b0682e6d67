"""Mapping from each column of the flat `order_lines` table to its path in a nested order document."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DataType, StructField

from slipway.sources.schemas import FLAT_MONEY, FORM, LINE_ITEM, OPTIONS, ORDER_LINES

JSON_LISTS = {"variant_options": OPTIONS, "customizations": FORM}


@dataclass(frozen=True)
class FlatColumn:
    """A flat column and its nested field path, relative to either the line item or the order."""

    name: str
    data_type: DataType
    on_line: bool
    path: tuple[str, ...]


def _resolve_flat_column(field: StructField) -> FlatColumn:
    if field.name == "line_item_id":
        path = ("id",)
    elif field.name.startswith("billing_"):
        path = ("billing_address", field.name.removeprefix("billing_"))
    elif field.dataType == FLAT_MONEY:
        path = (field.name, "value")
    else:
        path = (field.name,)
    return FlatColumn(field.name, field.dataType, path[0] in LINE_ITEM.names, path)


FLAT_COLUMNS = [_resolve_flat_column(field) for field in ORDER_LINES]
LINE_COLUMNS = [column for column in FLAT_COLUMNS if column.on_line]
ORDER_COLUMNS = [column for column in FLAT_COLUMNS if not column.on_line]
