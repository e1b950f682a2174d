"""Raw JSON transaction documents: read, normalise and score end to end."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from ledgerlens.operators import normalize as norm
from ledgerlens.plans.queries import score_transactions
from ledgerlens.sources.json_files import read_transactions_json
from tests.rows import WORKED


def documents():
    # made-up records in the nested shape of the raw export
    docs = []
    for i, (wallet, ts, kind, amount, price) in enumerate(WORKED):
        data = {"type": kind}
        if amount is not None:
            data["amount"] = amount
        if price is not None:
            data["assetPriceUSD"] = price
        doc = {
            "_id": {"$oid": f"{i:024x}"} if i % 2 else f"{i:024x}",
            "userWallet": wallet,
            "timestamp": ts,
            "action": kind.lower(),
            "actionData": data,
            "createdAt": {"$date": "2021-04-01T00:00:05.000Z"},
            "updatedAt": {"$date": "2021-04-01T00:00:05.000Z"},
        }
        docs.append(doc)
    return docs


@pytest.mark.parametrize("multiline", [True, False])
def test_json_documents_score_like_the_worked_example(spark, multiline):
    folder = tempfile.mkdtemp(prefix="json-docs-")
    path = os.path.join(folder, "transactions.json")
    with open(path, "w") as fh:
        if multiline:
            json.dump(documents(), fh, indent=1)
        else:
            fh.write("\n".join(json.dumps(d) for d in documents()))
    raw = read_transactions_json(spark, path, multiline=multiline)
    txns = norm.normalize_transactions(raw)
    assert set(txns.columns) >= {"id", "user", "type", "timestamp", "amountUSD"}
    ids = {r["id"] for r in txns.collect()}
    assert ids == {f"{i:024x}" for i in range(len(WORKED))}
    scores = {r["user"]: r["credit_score"] for r in score_transactions(txns.select("user", "type", "timestamp", "amountUSD")).collect()}
    assert scores == {"0xa": 1000, "0xb": 0, "0xc": 263, "0xd": 789}


def test_malformed_json_file_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="json-docs-")
    path = os.path.join(folder, "broken.json")
    with open(path, "w") as fh:
        fh.write('[{"userWallet": "0xa", "timestamp": 1, ')  # cut off on purpose
    with pytest.raises(Exception):
        read_transactions_json(spark, path).collect()
