"""The command line lists the named queries and scores tables and JSON documents."""

from __future__ import annotations

import json

from ledgerlens.__main__ import main, query_names
from ledgerlens.plans.jobs import read_scores
from tests.rows import WORKED


def test_list_names_queries(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.split()
    assert "credit_scores" in out and "wallet_features" in out and out == query_names()
    assert "run_feed_pipeline" not in out and "landed_scoring" not in out


def test_score_reads_a_json_document_typed_by_action(spark, tmp_path):
    # the made-up worked example, without any type field
    rows = [
        {"userWallet": w, "timestamp": t, "action": kind.lower(), "actionData": {"amount": a, "assetPriceUSD": p}}
        for w, t, kind, a, p in WORKED
    ]
    (tmp_path / "transactions.json").write_text(json.dumps(rows))
    assert main(["score", "--json", str(tmp_path / "transactions.json"), "--output", str(tmp_path / "out")]) == 0
    scores = {r["user"]: r["credit_score"] for r in read_scores(spark, str(tmp_path / "out")).collect()}
    assert scores == {"0xa": 1000, "0xb": 0, "0xc": 263, "0xd": 789}
