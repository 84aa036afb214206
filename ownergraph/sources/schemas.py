"""Schemas of the input and output tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Record id assigned by the source system. Neither bigint nor double can hold twenty digits exactly.
SOURCE_ID = DecimalType(20, 0)
ID = LongType()
TEXT = StringType()
TIME = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INPUTS = {
    "countries": _schema(
        country_id=ID, country_code=TEXT, country_code3=TEXT, country_name=TEXT
    ),
    "cities": _schema(city_id=ID, city_name=TEXT),
    "cities_alt_names": _schema(
        city_id=ID, alt_city_name=TEXT, country_code=TEXT, country_code3=TEXT
    ),
    "nodes": _schema(
        node_id=ID,
        source=TEXT,
        source_node_id=SOURCE_ID,
        node_type=TEXT,
        node_name=TEXT,
    ),
    "entity_jurisdictions": _schema(
        source_node_id=SOURCE_ID,
        feed=TEXT,
        sourceid=TEXT,
        jurisdiction=TEXT,
        jurisdiction_description=TEXT,
    ),
    "leak_addresses": _schema(
        node_id=SOURCE_ID, address=TEXT, country_codes=TEXT, sourceid=TEXT
    ),
    "leak_relationships": _schema(
        node_id_start=SOURCE_ID,
        node_id_end=SOURCE_ID,
        rel_type=TEXT,
        sourceid=TEXT,
        start_date=DateType(),
        end_date=DateType(),
        loaded_at=TIME,
    ),
    "ownership_addresses": _schema(
        address_id=ID, statementid=SOURCE_ID, address=TEXT, country=TEXT, loaded_at=TIME
    ),
    "ownership_relationships": _schema(
        subject_statement_id=SOURCE_ID,
        interest_statement_id=SOURCE_ID,
        share_pct=DoubleType(),
        stated_at=TIME,
        loaded_at=TIME,
    ),
    "register_addresses": _schema(
        address_seq_no=SOURCE_ID, territory=TEXT, street=TEXT, building=TEXT
    ),
    "register_organisations": _schema(
        registration_no=SOURCE_ID, address_seq_no=SOURCE_ID, registered_at=TIME
    ),
    "register_persons": _schema(
        registration_no=SOURCE_ID, person_id=SOURCE_ID, appointed_at=TIME
    ),
}

# Input tables used to build the address table.
ADDRESS_INPUTS = (
    "countries",
    "cities",
    "cities_alt_names",
    "leak_addresses",
    "ownership_addresses",
    "register_addresses",
)

# Input columns used only by merges, streams and reports. The warehouse build does not need them.
OPTIONAL_COLUMNS = frozenset(
    {
        "node_name",
        "start_date",
        "end_date",
        "share_pct",
        "stated_at",
        "loaded_at",
        "registered_at",
        "appointed_at",
    }
)

ADDRESSES = _schema(
    address_id=ID,
    address=TEXT,
    source=TEXT,
    source_address_id=SOURCE_ID,
    city_id=ID,
    city=TEXT,
    country_id=ID,
    country_code=TEXT,
    country_code3=TEXT,
    country_name=TEXT,
)

RELATIONS = _schema(
    rel_id=ID,
    rel_source_id=ID,
    rel_target_id=ID,
    rel_type=TEXT,
    source=TEXT,
    source_rel_source_id=SOURCE_ID,
    source_rel_target_id=SOURCE_ID,
    rel_source_type=TEXT,
    rel_target_type=TEXT,
)

# Maximum length, in code points, of each string column in the edge table.
RELATION_TEXT_LIMITS = {
    "rel_type": 50,
    "source": 60,
    "rel_source_type": 50,
    "rel_target_type": 50,
}
