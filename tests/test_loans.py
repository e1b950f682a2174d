"""The loan book against a plain walk through the records, and its outcomes by earlier scores."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from ledgerlens.operators import loans
from ledgerlens.plans import queries as Q
from ledgerlens.sources.tables import asset_reserves, score_history
from tests.rows import frame, txn

UTC = dt.timezone.utc


def number(text: str | None) -> float:
    try:
        value = float(text) if text and "_" not in text and not text.isspace() else 0.0
    except ValueError:
        return 0.0
    return value if math.isfinite(value) and value > 0 else 0.0


def walk(records, decimals: dict[str, int]) -> list[tuple]:
    """Loans of each wallet and reserve, one record after another."""
    changes = defaultdict(list)
    for r in records:
        data = r["actionData"]
        if r["userWallet"] is None or r["timestamp"] is None or data is None or data["type"] not in ("Borrow", "Repay", "LiquidationCall"):
            continue
        seized = data["type"] == "LiquidationCall"
        pool = data["principalReserveId" if seized else "poolId"]
        if pool in decimals:
            tokens = number(data["principalAmount" if seized else "amount"]) / 10.0 ** decimals[pool]
            changes[r["userWallet"], pool].append((r["timestamp"], r["_id"], data["type"], tokens))
    found = []
    for key, own in changes.items():
        book, debt = [], 0.0
        for at, _, kind, tokens in sorted(own):
            if kind == "Borrow" and tokens:
                if not debt:
                    book.append([at, None, 0.0, "open"])
                debt += tokens
                book[-1][2] += tokens
            elif kind != "Borrow" and debt:
                debt = max(0.0, debt - tokens)
                if debt <= book[-1][2] * 1e-9:
                    debt, book[-1][1], book[-1][3] = 0.0, at, "repaid" if kind == "Repay" else "liquidated"
        found += [(*key, i + 1, *loan) for i, loan in enumerate(book)]
    return sorted(found)


def as_rows(book) -> list[tuple]:
    seconds = lambda t: None if t is None else int(t.replace(tzinfo=t.tzinfo or UTC).timestamp())
    return sorted((r["user"], r["pool_id"], r["nth"], seconds(r["opened_at"]), seconds(r["closed_at"]), r["borrowed"], r["outcome"]) for r in book.collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loans_equal_a_plain_walk(spark, request, folder):
    base = request.getfixturevalue(folder)
    reserves = asset_reserves(spark, base)
    records = Q.latest_records(spark, base)
    expected = walk(records.collect(), {r["pool_id"]: r["decimals"] for r in reserves.collect()})
    found = as_rows(loans.loan_book(records, reserves))
    assert len(expected) > 50 and [r[:5] + r[6:] for r in found] == [r[:5] + r[6:] for r in expected]
    assert [r[5] for r in found] == pytest.approx([r[5] for r in expected], rel=1e-9)


def test_a_loan_from_first_borrowing_to_its_end(spark):
    steps = [("Repay", "5"), ("Borrow", "10"), ("Borrow", "10"), ("Repay", "19.99999999"), ("Repay", "nan"), ("Borrow", "4"),
             ("LiquidationCall", "1"), ("LiquidationCall", "9"), ("Borrow", "-3"), ("Borrow", "2")]
    rows = [txn("a", i, kind, amount, poolId="p", principalAmount=amount, principalReserveId="p") for i, (kind, amount) in enumerate(steps)]
    reserves = spark.createDataFrame([("p", 0)], "pool_id string, decimals int")
    assert as_rows(loans.loan_book(frame(spark, rows), reserves)) == [
        ("a", "p", 1, 1, 3, 20.0, "repaid"), ("a", "p", 2, 5, 7, 4.0, "liquidated"), ("a", "p", 3, 9, None, 2.0, "open"),
    ]
    assert loans.loan_book(frame(spark, rows).limit(0), reserves).collect() == []


def test_only_scores_known_at_opening_count(spark, sf001):
    history = defaultdict(dict)
    for r in score_history(spark, sf001).collect():
        if r["credit_score"] is not None:
            history[r["wallet"]][r["scored_at"]] = r["credit_score"]
    expected = Counter()
    book = Q.loan_book(spark, sf001)
    for r in book.collect():
        known = [s for at, s in sorted(history[r["user"]].items()) if at <= r["opened_at"]]
        band = "Unscored" if not known else "High Risk" if known[-1] < 200 else "Medium Risk" if known[-1] < 800 else "Low Risk"
        month = r["opened_at"].date().replace(day=1)
        for name in ("loans", r["outcome"]):
            expected[month, band, name] += 1
    found = loans.outcomes_by_score(book, score_history(spark, sf001)).collect()
    assert {(r["opened_month"], r["band"], name): n for r in found for name, n in
            (("loans", r["loans"]), ("repaid", r["repaid"]), ("liquidated", r["liquidated"]), ("open", r["still_open"])) if n} == dict(expected)
