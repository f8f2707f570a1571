"""Builders for small landed tables written inside the tests."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

from lotpulse.schemas import LANDED_SCHEMA, MONEY, PRICE_FIELDS

LANDED_AT = datetime(2023, 6, 3, 12, 0, 0)


def money(v):
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


def landed_row(path: str, **fields) -> dict:
    """One landed listing record; omitted fields are null, prices become exact decimals."""
    row = {f.name: None for f in LANDED_SCHEMA.fields}
    row["source_path"] = path
    row["landed_at"] = fields.pop("landed_at", LANDED_AT)
    price = fields.pop("price", None)
    if isinstance(price, dict):
        price = {p: money(price.get(p)) for p in PRICE_FIELDS}
    row["price"] = price
    options = fields.pop("options", None)
    if options is not None:
        options = [
            {k: o.get(k) for k in ("optionCd", "marketingName", "marketingLongName", "optionType", "packageInd")}
            for o in options
        ]
    row["options"] = options
    cab = fields.pop("cab", None)
    if cab is not None:
        cab = {k: cab.get(k) for k in ("code", "title", "bulletlist")}
    row["cab"] = cab
    row.update(fields)
    return row


def landed_frame(spark, rows: list[dict]):
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def priced(path: str, vin, dealer, name, markup, msrp=40000):
    """A landed row with a given markup (None for an unpriced row)."""
    adv = None if markup is None else msrp + markup
    return landed_row(path, vin=vin, dealerCd=dealer, dealerMarketingName=name,
                      price={"advertizedPrice": adv, "totalMsrp": msrp})


def document(name, phones, sites, address=None):
    """A dealer locator document in the shape the dealer service returns (values made up)."""
    contact = {
        "telephoneCommunication": [
            {"channelCode": {"value": c}, "completeNumber": {"value": v}} for c, v in phones
        ],
        "uricommunication": [{"channelCode": {"value": c}, "uriid": {"value": v}} for c, v in sites],
    }
    if address is not None:
        contact["postalAddress"] = {k: {"value": v} for k, v in address.items()}
    org = {"companyName": {"value": name}, "primaryContact": [contact], "hours": ["9-5"]}
    return json.dumps({"showDealerLocatorDataArea": {"dealerLocator": [
        {"dealerLocatorDetail": [{"dealerParty": {"specifiedOrganization": org}}]}]}}, indent=2)


__all__ = ["MONEY", "document", "landed_frame", "landed_row", "money", "priced"]
