"""The five record kinds of the point-of-sale feed, declared once.

Every schema in the library derives from these declarations: the raw file
schema, the Avro key and value records written to the message log, and the
silver table layout.  Field order is both file column order and Avro field
order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

_SPARK_TYPES = {"int": IntegerType(), "string": StringType()}


@dataclass(frozen=True)
class Entity:
    """One record kind: its raw tables, topic, fields, message key and schema ids."""

    name: str
    topic: str
    fields: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    key_schema_id: int
    value_schema_id: int
    raw_tables: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f for f, _ in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(f, _SPARK_TYPES[t], True) for f, t in self.fields])

    @property
    def key_fields(self) -> tuple[tuple[str, str], ...]:
        types = dict(self.fields)
        return tuple((k, types[k]) for k in self.key)


# Record layouts and schema-registry ids of the message log.  Key ids are odd,
# value ids the next even number: stores 105/106, items 107/108, change types
# 109/110, transactions 101/102, snapshots 103/104.
STORES = Entity(
    name="stores",
    topic="prod.stores",
    fields=(("store_id", "int"), ("name", "string")),
    key=("store_id",),
    key_schema_id=105,
    value_schema_id=106,
    raw_tables=("stores",),
)

ITEMS = Entity(
    name="items",
    topic="prod.items",
    fields=(
        ("item_id", "int"),
        ("name", "string"),
        ("supplier_id", "int"),
        ("safety_stock_quantity", "int"),
    ),
    key=("item_id",),
    key_schema_id=107,
    value_schema_id=108,
    raw_tables=("products",),
)

CHANGE_TYPES = Entity(
    name="inventory_types",
    topic="prod.inventory.types",
    fields=(("change_type_id", "int"), ("change_type", "string")),
    key=("change_type_id",),
    key_schema_id=109,
    value_schema_id=110,
    raw_tables=("inventory_types",),
)

TRANSACTIONS = Entity(
    name="inventory_transactions",
    topic="prod.inventory.transactions",
    fields=(
        ("trans_id", "string"),
        ("item_id", "int"),
        ("store_id", "int"),
        ("date_time", "string"),
        ("quantity", "int"),
        ("change_type_id", "int"),
    ),
    key=("trans_id", "item_id", "store_id"),
    key_schema_id=101,
    value_schema_id=102,
    raw_tables=("instore_transactions", "online_transactions"),
)

SNAPSHOTS = Entity(
    name="inventory_snapshots",
    topic="prod.inventory.snapshots",
    fields=(
        ("item_id", "int"),
        ("employee_id", "int"),
        ("store_id", "int"),
        ("date_time", "string"),
        ("quantity", "int"),
    ),
    key=("item_id", "store_id", "date_time"),
    key_schema_id=103,
    value_schema_id=104,
    raw_tables=("inventory_snapshots",),
)

ALL = (STORES, ITEMS, CHANGE_TYPES, TRANSACTIONS, SNAPSHOTS)

# Layouts of the item value record by schema id.  The newer one has a category
# and can leave the safety stock out.
ITEM_VERSIONS = {
    ITEMS.value_schema_id: ITEMS.fields,
    111: (
        ("item_id", "int"),
        ("name", "string"),
        ("category", "string"),
        ("supplier_id", "int"),
        ("safety_stock_quantity", "int?"),
    ),
}

# The two data values the inventory rules compare against, exactly as stored:
# the web shop's store name and the buy-online-pick-up-in-store change type.
ONLINE_STORE = "online"
PICKUP_TYPE = "bopis"
