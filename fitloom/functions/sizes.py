"""SQL expressions that estimate the in-memory size of values on the executors."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from fitloom.functions.sql_text import quoted

_SLOT_BYTES = "8L"


def estimate_row_bytes(schema: StructType, prefix: str = "") -> str:
    """Return SQL estimating a row's bytes: one slot per value, including nested ones, plus string and binary data."""
    return " + ".join(
        [
            _SLOT_BYTES,
            *(
                _estimate_value_bytes(prefix + quoted(field.name), field.dataType)
                for field in schema
            ),
        ]
    )


def _estimate_value_bytes(expr: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = f"octet_length({expr})"
        case StructType():
            payload_bytes = estimate_row_bytes(data_type, f"{expr}.")
        case ArrayType(elementType=element_type):
            element_bytes = _estimate_value_bytes("_element", element_type)
            total_bytes = (
                f"aggregate({expr}, 0L, (_total, _element) -> _total + {element_bytes})"
            )
            payload_bytes = (
                f"array_size({expr}) * {element_bytes}"
                if element_bytes == _SLOT_BYTES
                else total_bytes
            )
        case MapType(keyType=key_type, valueType=value_type):
            arrays = (f"map_keys({expr})", ArrayType(key_type)), (
                f"map_values({expr})",
                ArrayType(value_type),
            )
            payload_bytes = " + ".join(
                _estimate_value_bytes(*array) for array in arrays
            )
        case _:
            return _SLOT_BYTES
    return f"{_SLOT_BYTES} + coalesce({payload_bytes}, 0)"
