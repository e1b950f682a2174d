"""Wallet tables that follow a feed: versions, redeliveries, stops, and what a batch opens."""

from __future__ import annotations

import json

import pytest

from ledgerlens.operators import dedup
from ledgerlens.operators import features as feat
from ledgerlens.plans import runs
from ledgerlens.sources.schemas import TXN_FEED
from ledgerlens.streaming.wallets import WalletTables
from tests.rows import frame, txn


def message(_id: str, wallet: str, seconds: int, kind: str, amount: str, day: int) -> str:
    """A feed message, made up for the test."""
    return json.dumps({
        "_id": {"$oid": _id}, "userWallet": wallet, "timestamp": seconds, "action": kind.lower(), "__v": 1,
        "actionData": {"type": kind, "amount": amount, "assetPriceUSD": "1"}, "updatedAt": f"2023-07-{day:02d}T00:00:00Z",
    })


def landed(spark):
    rows = [txn(f"0x{i:02d}", 1_600_000_000 + i * 86_400 * j, kind, str(10**j), "1", _id=f"r{i}-{j}")
            for i in range(1, 30) for j, kind in enumerate(["Deposit", "Borrow", "Repay", "LiquidationCall"][: i % 4 + 1])]
    return frame(spark, rows)


def feed(spark, *bodies: tuple[int, str]):
    return spark.createDataFrame([(offset, 0, None, body) for offset, body in bodies], TXN_FEED)


def scores(tables) -> dict:
    return {r["user"]: r["credit_score"] for r in tables.results().collect()}


def test_a_wallets_activity_moves_no_other_score(spark, tmp_path):
    live = runs.live_scores(spark, landed(spark), str(tmp_path))
    before = scores(live)
    stored = {r["user"]: r["credit_score"] for r in live.results().collect()}
    assert before == stored and min(before.values()) == 0 and max(before.values()) == 1000
    folders = dict(live.tables.folders["results"])

    new = message("n1", " 0X01 ", 1_700_000_000, "Deposit", "1e30", 2)
    live.process_batch(feed(spark, (1, new), (2, "cut {")), 0)
    after = scores(live)
    assert after["0x01"] > before["0x01"] and {k: v for k, v in after.items() if k != "0x01"} == {k: v for k, v in before.items() if k != "0x01"}
    assert sum(folders[b] != path for b, path in live.tables.folders["results"].items()) == 1
    assert [(r["feed_offset"], r["reason"]) for r in live.quarantine().collect()] == [(2, "not_json")]

    # The same messages again, also after a restart, change nothing.
    again = runs.live_scores(spark, landed(spark), str(tmp_path))
    again.process_batch(feed(spark, (1, new), (2, "cut {"), (9, new)), 0)
    assert scores(again) == after and again.quarantine().count() == 1


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0)])
def test_latest_versions_count_in_any_order(spark, tmp_path, order):
    totals = lambda activity: feat.wallet_totals(feat.finish_features(activity, None))
    tables = WalletTables(spark, str(tmp_path), totals, buckets=4)
    tables.start(dedup.landed_record_view(frame(spark, [txn("a", 100, "Deposit", "5", "1", _id="x"), txn("b", 50, "Deposit", "1", "1", _id="y")])))
    bodies = [
        (1, message("x", "b", 200, "Deposit", "7", 3)),  # moves x to another wallet
        (2, message("x", "b", 200, "Deposit", "8", 3)),  # the same version, delivered later
        (3, message("x", "a", 100, "Deposit", "9", 2)),  # an older version
        (4, message("z", "c", 300, "Repay", "3", 5)),
    ]
    for batch, i in enumerate(order):
        tables.process_batch(feed(spark, bodies[i]), batch)
    found = {r["user"]: (r["transaction_count"], r["total_volume_usd"]) for r in tables.results().collect()}
    assert found == {"b": (2, 8.0), "c": (1, 3.0)}


def test_a_stop_before_the_end_of_a_batch_leaves_the_earlier_state(spark, tmp_path, monkeypatch):
    live = runs.live_scores(spark, landed(spark), str(tmp_path))
    before, batch = scores(live), feed(spark, (1, message("n1", "0x05", 1_700_000_000, "Repay", "77", 2)))

    def stop(changes):
        raise KeyboardInterrupt

    monkeypatch.setattr(live.tables, "commit", stop)
    with pytest.raises(KeyboardInterrupt):
        live.process_batch(batch, 0)
    restarted = runs.live_scores(spark, landed(spark), str(tmp_path))
    assert scores(restarted) == before
    restarted.process_batch(batch, 0)
    assert scores(restarted)["0x05"] != before["0x05"]
