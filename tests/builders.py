"""Small hand-built input tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cohortlens import TableSet
from cohortlens.sources.schemas import INPUT_SCHEMAS

TENANT = 117


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def conversion(**values) -> dict:
    """A clean, approved install row of the default tenant; ``values`` override."""
    row = {
        "log_id": 1,
        "advertiser_id": TENANT,
        "site_id": 42,
        "package_name": "app.one",
        "log_created": ts("2026-04-10 12:00:00"),
        "log_type": "install",
        "log_status": "approved",
        "debug_mode": 0,
        "test_profile_id": 0,
        "campaign_id": 0,
        "site_event_id": 0,
        "install_id_unique1": 1000,
        "install_created": ts("2026-04-10 12:00:00"),
        "install_interval_day": 0,
        "install_publisher_id": 4,
        "install_ad_network_id": 1,
        "is_reengagement": 0,
        "installs": 0,
        "opens": 0,
        "events": 0,
        "revenues_usd": Decimal("0"),
        "costs": Decimal("0"),
        "device_type": "phone",
        "device_carrier": "carrier",
        "country_code": "US",
    }
    row.update(values)
    for k in ("revenues_usd", "costs"):
        if row.get(k) is not None and not isinstance(row[k], Decimal):
            row[k] = Decimal(str(row[k]))
    return row


def touch(**values) -> dict:
    row = {
        "log_id": 1,
        "advertiser_id": TENANT,
        "site_id": 42,
        "publisher_id": 4,
        "campaign_id": 1,
        "log_created": ts("2026-04-10 11:00:00"),
        "log_type": "click",
        "device_type": "phone",
        "clicks": 1,
        "costs": Decimal("0.5"),
        "debug_mode": 0,
        "test_profile_id": 0,
    }
    row.update(values)
    if row.get("costs") is not None and not isinstance(row["costs"], Decimal):
        row["costs"] = Decimal(str(row["costs"]))
    return row


def _frame(spark, name: str, rows: list[dict]):
    schema = INPUT_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def make_tables(spark, **tables) -> TableSet:
    """A table set of in-memory frames; tables not given are empty, except a
    small set of lookups naming app 42 and publishers 2 and 4."""
    defaults = {
        "sites": [{"id": 42, "name": "Puzzle", "advertiser_id": TENANT, "status": "active"}],
        "publishers": [
            {"id": 2, "name": "Net Two", "status": "active", "ad_network_id": 20},
            {"id": 4, "name": "Net Four", "status": "active", "ad_network_id": 40},
        ],
    }
    overrides = {}
    for name in INPUT_SCHEMAS:
        rows = tables.get(name, defaults.get(name, []))
        overrides[name] = _frame(spark, name, rows)
    return TableSet(spark, "/nonexistent-tables", overrides=overrides)
