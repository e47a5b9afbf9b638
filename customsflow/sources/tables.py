"""Typed access to the broker's tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns each job needs from a table, with their expected Spark types.
EXPECTED_COLUMNS: dict[str, dict[str, str]] = {
    "shipments": {
        "reference": "string", "declaration": "string", "branch": "string", "client": "string",
        "business_unit": "string", "importer": "string", "operation": "string",
        "declaration_code": "string", "customs_office": "string", "licence": "string",
        "goods": "string", "entry_date": "string", "payment_date": "date",
        "partner_payment_date": "date", "declaration_payment_date": "string",
        "crossing_date": "string", "delivery_date": "string", "billing_receipt_date": "string",
        "stamp_date": "string", "invoice_date": "string", "invoice_series": "string",
        "invoice_folio": "string", "invoice_balance": "decimal(18,2)", "containers": "string",
        "packaging": "string", "duty": "decimal(18,2)", "surcharge": "decimal(18,2)",
        "processing_fee": "decimal(18,2)", "vat": "decimal(18,2)", "prevalidation": "decimal(18,2)",
        "prevalidation_vat": "decimal(18,2)", "rented_unit": "string", "express_unit": "string",
        "rented_plate": "string", "express_plate": "string", "delay_reason": "string",
        "delay_detail": "string", "loaded_at": "timestamp",
    },
    "entry_goods": {"reference": "string", "declaration": "string", "goods": "string"},
    "goods_catalog": {"description": "string", "class": "string"},
    "goods_rules": {"ruleset": "string", "priority": "int", "field": "string", "match": "string",
                    "pattern": "string", "label": "string"},
    "cost_payments": {"invoice_key": "string", "invoice_no": "string", "supplier": "string",
                      "concept": "string", "uuid": "string", "detail_date": "string",
                      "subtotal": "decimal(18,2)", "vat": "decimal(18,2)",
                      "withholding": "decimal(18,2)", "total": "decimal(18,2)"},
    "expense_invoices": {"invoice_id": "bigint", "number": "bigint", "prefix": "string",
                         "subtotal": "decimal(18,2)", "vat": "decimal(18,2)", "total": "decimal(18,2)"},
    "invoice_seals": {"invoice_id": "bigint", "uuid": "string"},
    "portal_costs": {"row_no": "bigint", "reference": "string", "goods": "string",
                     "invoice_no": "string", "supplier": "string", "amount": "string",
                     "payment_date": "string"},
    "receivables": {"invoice_no": "string", "status": "string", "invoice_date": "string",
                    "reference": "string", "goods": "string", "operation": "string",
                    "client": "string", "credit_days": "int", "balance": "decimal(18,2)"},
    "declaration_docs": {"path": "string", "archive": "string", "member_no": "int",
                         "text": "string", "error": "string"},
    "tracking_snapshots": {"file": "string", "sheet": "string", "file_rank": "int", "row_no": "bigint"},
    "run_ledger": {"period": "string", "status": "string", "updated_at": "timestamp"},
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(schema: T.StructType, expected: dict[str, str], table: str,
                 check_types: bool = True) -> None:
    """Raise if a required column is absent or has another type."""
    have = {f.name: f.dataType.simpleString() for f in schema.fields}
    missing = [c for c in expected if c not in have]
    if missing:
        raise ValueError(f"{table}: missing required columns {missing}")
    if check_types:
        wrong = {c: (have[c], t) for c, t in expected.items()
                 if have[c] != t and not (t == "timestamp" and have[c] == "timestamp_ntz")}
        if wrong:
            raise ValueError(f"{table}: unexpected column types {wrong} (found, expected)")


def require_columns(df: DataFrame, columns, table: str = "input") -> DataFrame:
    """Raise naming the columns a job needs that the frame lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing required columns {missing}")
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one table; its schema is checked from file metadata before any row is read."""
    path = table_path(tables_dir, name)
    df = spark.read.parquet(path)
    if validate and name in EXPECTED_COLUMNS:
        check_schema(df.schema, EXPECTED_COLUMNS[name], name)
    return df
