"""The risk model on held-out invoices, and the shape of the physical plans."""

import contextlib
import io
import random

from pyspark.sql import functions as F

from ledgerlens.operators import audit as A
from ledgerlens.operators import risk
from ledgerlens.plans import jobs
from ledgerlens.schemas import SEGMENT_KEY
from ledgerlens.settings import DEFAULT_SETTINGS
from ledgerlens.sources.tables import scan_invoice_tables

S = DEFAULT_SETTINGS


def planted_pairs(spark, n=4000):
    """Made-up audit pairs where salesperson 077 and family 6 miscode far more often."""
    rnd = random.Random(3)
    rows = []
    for k in range(n):
        sp = rnd.choice(["077", "011", "012", "013"])
        fam = rnd.choice("256")
        p = 0.05 + (0.6 if sp == "077" else 0) + (0.25 if fam == "6" else 0)
        bad = rnd.random() < p
        rows.append(("01", "01", rnd.choice(["01", "02", "03"]), f"{k:07d}", 1, "T", 2, "I",
                     sp, f"{fam}01", rnd.choice("NU"),
                     "11111111" if bad else "22222222", "22222222"))
    ddl = ("company string, division string, branch string, invoice_no string, segment int, "
           "line_type string, seq int, status_code string, salesperson string, sale_cc string, "
           "unit_condition string, current_account string, expected_account string")
    return spark.createDataFrame(rows, ddl)


def auc(rows):
    pos = [r.risk for r in rows if r.label == 1]
    neg = [r.risk for r in rows if r.label == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_model_finds_planted_signal_on_held_out_invoices(spark):
    examples = risk.risk_features(planted_pairs(spark))
    train, test = risk.holdout_split(examples)
    model = risk.fit_risk_model(train)
    scored = risk.score(model, test).select("label", "risk").collect()
    assert auc(scored) > 0.8


def test_model_is_calibrated_on_the_extract(spark, small_dir):
    i = scan_invoice_tables(spark, small_dir)
    partners = A.audit_partners(i.lines, i.units, i.rules)
    pairs = A.trades_on(i.lines, A.headers_with_status(i.headers, ["I", "P", "R"])).join(partners, SEGMENT_KEY)
    train, test = risk.holdout_split(risk.risk_features(pairs))
    model = risk.fit_risk_model(train)
    got = risk.score(model, test).agg(F.avg("risk").alias("p"), F.avg("label").alias("y")).first()
    assert abs(got.p - got.y) < 0.1


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_audit_plan_is_native_pruned_and_broadcasts_rules(spark, small_dir):
    plan = plan_text(jobs._findings(scan_invoice_tables(spark, small_dir), S))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan
    assert "BroadcastHashJoin" in plan
    line_scans = [s for s in plan.split("(") if "ReadSchema" in s and "allowance_acct" in s]
    assert line_scans and all("description" not in s.split("ReadSchema")[1] for s in line_scans)
    assert "PushedFilters: [IsNotNull(line_type), EqualTo(line_type,T)" in plan or "EqualTo(line_type,T)" in plan


def test_digest_plans_use_no_python(spark, small_dir):
    plan = plan_text(jobs.auditor_digests(spark, small_dir))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_digest_pages_never_shuffle_pages_by_recipient(spark, small_dir):
    plan = plan_text(jobs.digest_pages(spark, small_dir))
    assert "EvalPython" not in plan and "SortMergeJoin" not in plan and "SinglePartition" not in plan
