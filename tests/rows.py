"""Small hand-built landed transaction tables for unit tests."""

from __future__ import annotations

import datetime as dt

from ledgerlens.sources.schemas import WALLET_TXNS

PAYLOAD_FIELDS = [f.name for f in WALLET_TXNS["actionData"].dataType.fields]
STORED = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)


def txn(wallet, ts, type_, amount=None, price=None, _id=None, action=None, version=0, updated=None, created=None,
        **payload):
    data = {name: None for name in PAYLOAD_FIELDS}
    data.update({"type": type_, "amount": amount, "assetPriceUSD": price, **payload})
    return {
        "_id": _id,
        "userWallet": wallet,
        "network": "testnet",
        "protocol": "lending",
        "txHash": None,
        "logId": None,
        "timestamp": ts,
        "blockNumber": 1,
        "action": action if action is not None else (type_.lower() if type_ else None),
        "actionData": data,
        "__v": version,
        "createdAt": created or STORED,
        "updatedAt": updated or STORED,
    }


def frame(spark, rows):
    for i, r in enumerate(rows):
        if r["_id"] is None:
            r["_id"] = f"{i:024x}"
    return spark.createDataFrame(rows, WALLET_TXNS)


# The worked example: four wallets and a NULL-wallet row (values are made up
# for the test; amounts are token base units as text).
WORKED = [
    ("0xa", 1617235200, "Deposit", "1000", "2"),
    ("0xa", 1617321600, "Borrow", "500", "1"),
    ("0xa", 1618099200, "Repay", "500", "1"),
    ("0xa", 1618102800, "RedeemUnderlying", "400", "2"),
    ("0xb", 1617235200, "Deposit", "100", "1"),
    ("0xb", 1617321600, "Borrow", "80", "1"),
    ("0xb", 1617667200, "LiquidationCall", None, None),
    ("0xc", 1617235200, "Deposit", "10", "1"),
    ("0xd", 1617318000, "Deposit", "abc", "1"),
    ("0xd", 1617325200, "Deposit", "1000000000000000000000000", "1"),
    (None, 1617235200, "Deposit", "5", "1"),
]


def worked_example(spark):
    return frame(spark, [txn(w, t, k, a, p) for w, t, k, a, p in WORKED])
