"""Input table schemas and schema validation."""

from collections.abc import Mapping

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), INT, BIGINT]


class SchemaError(ValueError):
    """Raised when a file in `folder` is missing required columns or has incompatible types."""

    def __init__(self, folder: str, column_errors: Mapping[str, str]):
        super().__init__(folder, column_errors)
        self.folder = folder
        self.faults = column_errors

    def __str__(self) -> str:
        messages = (f"column {name} is {error}" for name, error in self.faults.items())
        return f"{self.folder}: {'; '.join(messages)}"


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


SCHEMAS = {
    "daily_trends": columns(
        fqdn=TEXT, rtype=INT, request_cnt=BIGINT, client_cnt=BIGINT, pdate=DATE
    ),
    "daily_access": columns(
        fqdn=TEXT, sld=TEXT, client_ip=TEXT, rtype=INT, request_cnt=BIGINT, pdate=DATE
    ),
    "interval_access": columns(
        fqdn=TEXT, client_ip=TEXT, rtype=INT, pdate=DATE, pnum=INT
    ),
    "dns_requests": columns(
        request_id=BIGINT,
        ts=TIMESTAMP,
        received_ts=TIMESTAMP,
        client_ip=TEXT,
        qname=TEXT,
        rtype=INT,
    ),
    "ranking_archive": columns(pdate=DATE, raw_line=TEXT),
    "peer_lists": columns(
        list_name=TEXT, pdate=DATE, list_rank=BIGINT, listed_name=TEXT
    ),
    "domain_categories": columns(
        listed_name=TEXT, with_subdomains=BOOLEAN, category=TEXT
    ),
    "client_reviews": columns(
        review_id=BIGINT, client_ip=TEXT, verdict=TEXT, reviewed_on=DATE
    ),
    "suffix_rules": columns(suffix_rule=TEXT),
    "ip_blocks": columns(ip_prefix=TEXT, area=TEXT, carrier=TEXT),
    "lineitem": columns(
        l_orderkey=BIGINT, l_partkey=BIGINT, l_quantity=DOUBLE, l_shipdate=TIMESTAMP
    ),
    "orders": columns(o_orderkey=BIGINT, o_custkey=BIGINT),
    "customer": columns(c_custkey=BIGINT, c_nationkey=BIGINT),
    "part": columns(p_partkey=BIGINT, p_brand=TEXT),
}

TRAFFIC_TABLES = ("daily_trends", "daily_access", "interval_access")


def validate_schema(
    folder: str, actual_schema: StructType, required_schema: StructType
) -> None:
    """Raise a `SchemaError` listing any missing or mistyped columns.

    Extra columns and integer types narrower than required are allowed.
    """
    types = {field.name: field.dataType for field in actual_schema}
    column_errors = {}
    for field in required_schema:
        if field.name not in types:
            column_errors[field.name] = "missing"
        elif not _is_compatible_type(types[field.name], field.dataType):
            actual = types[field.name].simpleString()
            expected = field.dataType.simpleString()
            column_errors[field.name] = f"{actual} instead of {expected}"
    if column_errors:
        raise SchemaError(folder, column_errors)


def _is_compatible_type(actual: DataType, required: DataType) -> bool:
    if actual in _INTEGERS_BY_WIDTH and required in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(actual) <= _INTEGERS_BY_WIDTH.index(required)
    return actual == required
