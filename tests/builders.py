"""Builders for test input rows. All ids, addresses and keys are synthetic."""

import base64
import hmac
import json
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronlens.domain import EVENT_PROPERTIES, MODEL_FEATURES
from patronlens.functions.times import millis
from patronlens.operators.events import flatten
from patronlens.operators.feature_store import live_profiles
from patronlens.queries.inputs import SAMPLE_AS_OF, SAMPLE_SIGNING_KEY
from patronlens.sources import tables
from patronlens.sources.tables import Table

T = SAMPLE_AS_OF
MS = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(table.schema)))


def make_df(table: Table, rows: list[dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(table, rows), table.schema
    )


def make_events_df(rows: list[dict]) -> DataFrame:
    return flatten(make_df(tables.CUSTOMER_EVENTS, rows))


def make_profiles_df(rows: list[dict]) -> DataFrame:
    return live_profiles(make_df(tables.FEATURE_HASHES, rows), T)


def event(
    event_type="page_viewed",
    at=T,
    customer="c",
    account="a",
    event_id="e",
    arrived=T,
    **properties,
) -> dict:
    return {
        "event_id": event_id,
        "customer_id": customer,
        "account_id": account,
        "event_type": event_type,
        "event_ms": millis(at) if isinstance(at, datetime) else at,
        "properties": {**dict.fromkeys(EVENT_PROPERTIES), **properties},
        "arrived_at": arrived,
    }


def make_counter(name, value, at=T, customer="c", account="a") -> dict:
    profile_key = {"account_id": account, "customer_id": customer}
    return {
        **profile_key,
        "metric_name": name,
        "metric_value": float(value),
        "computed_at": at,
    }


def make_membership(segment, value=1, at=T, customer="c", account="a") -> dict:
    profile_key = {"account_id": account, "customer_id": customer}
    return {
        **profile_key,
        "segment_name": segment,
        "in_segment": value,
        "evaluated_at": at,
    }


def make_feature_hash(customer="c", account="a", expires=None, **fields) -> dict:
    string_fields = {
        name: None if value is None else str(value) for name, value in fields.items()
    }
    return {
        "feature_key": f"customer:{account}:{customer}",
        "expires_at": expires,
        **string_fields,
    }


def snapshot(*features: float) -> str:
    return json.dumps(dict(zip(MODEL_FEATURES, features)))


def make_decision(
    at=T, arm="sms_nudge", customer="c", account="a", features="{}"
) -> dict:
    profile_key = {"account_id": account, "customer_id": customer}
    return {
        **profile_key,
        "arm_chosen": arm,
        "feature_snapshot": features,
        "decided_at": at,
    }


def reward(value, at=T, arm="sms_nudge", customer="c", account="a", logged=T) -> dict:
    profile_key = {"account_id": account, "customer_id": customer}
    return {
        **profile_key,
        "arm_chosen": arm,
        "decided_at": at,
        "reward": float(value),
        "logged_at": logged,
    }


def campaign(
    campaign_id, goal="", status="planning", account="a", at=T, excluded=0
) -> dict:
    ids = {"campaign_id": campaign_id, "account_id": account}
    return {
        **ids,
        "goal": goal,
        "status": status,
        "excluded_count": excluded,
        "created_at": at,
    }


def action(campaign_id, arm="sms_nudge", at=T, customer="c", account="a") -> dict:
    return {
        "campaign_id": campaign_id,
        "account_id": account,
        "customer_id": customer,
        "arm": arm,
        "scheduled_at": at,
    }


def sign(body: str, key: str = SAMPLE_SIGNING_KEY) -> str:
    return base64.b64encode(hmac.digest(key.encode(), body.encode(), "sha256")).decode()


def make_delivery(
    delivery_id, body, topic="orders/create", at=T, shop="shop.example", signature=None
) -> dict:
    headers = {"topic": topic, "shop_domain": shop, "signature": signature}
    payload = body if isinstance(body, str) else json.dumps(body)
    return {"delivery_id": delivery_id, **headers, "received_at": at, "body": payload}


def checkout(delivery_id, token, at, **fields) -> dict:
    return make_delivery(
        delivery_id, {"token": token, **fields}, "checkouts/create", at
    )


def order(delivery_id, token, at, **fields) -> dict:
    return make_delivery(
        delivery_id,
        {"id": delivery_id, "checkout_token": token, **fields},
        "orders/create",
        at,
    )
