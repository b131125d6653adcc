"""Explicit schemas for all inputs. Schemas are never inferred from data."""

from collections.abc import Mapping

POLICY_SCHEMA = {
    "idpol": "bigint",
    "claimnb": "bigint",
    "exposure": "double",
    "vehpower": "int",
    "vehage": "int",
    "drivage": "int",
    "bonusmalus": "int",
    "vehbrand": "string",
    "vehgas": "string",
    "area": "string",
    "density": "double",
    "region": "string",
}
# Maps raw policy column names to the names used in cleaned data and quote requests.
POLICY_FIELD_NAMES = {
    "vehpower": "veh_power",
    "vehage": "veh_age",
    "vehbrand": "veh_brand",
    "vehgas": "veh_gas",
    "drivage": "driv_age",
    "bonusmalus": "bonus_malus",
}
CLAIM_SCHEMA = {"idpol": "bigint", "claimamount": "double"}
LINE_SCHEMA = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
RISK_SCHEMA = {
    "veh_power": "int",
    "veh_age": "int",
    "veh_brand": "string",
    "veh_gas": "string",
    "driv_age": "int",
    "bonus_malus": "int",
    "area": "string",
    "density": "double",
    "region": "string",
    "exposure": "double",
}
REQUEST_SCHEMA = {
    "request_id": "bigint",
    "batch_id": "bigint",
    "received_at": "timestamp",
    **RISK_SCHEMA,
}
CALL_SCHEMA = {
    "call_id": "bigint",
    "received_at": "timestamp",
    "endpoint": "string",
    "body": "string",
}
TERM_SCHEMA = {
    "model": "string",
    "feature": "string",
    "category": "string",
    "coefficient": "double",
}
LEVEL_SCHEMA = {
    "model": "string",
    "feature": "string",
    "category": "string",
    "code": "int",
}
TREE_SCHEMA = {
    "model": "string",
    "tree_no": "int",
    "nodes": "array<struct<feature string, threshold double, left_child int, right_child int,"
    " leaf_value double, cover bigint>>",
}

SOURCE_TABLES = {
    "policies": POLICY_SCHEMA,
    "claims": CLAIM_SCHEMA,
    "policy_lines": LINE_SCHEMA,
    "claim_lines": LINE_SCHEMA,
    "quote_requests": REQUEST_SCHEMA,
    "quote_calls": CALL_SCHEMA,
    "saved_terms": TERM_SCHEMA,
    "saved_levels": LEVEL_SCHEMA,
    "saved_trees": TREE_SCHEMA,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names and types to a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
