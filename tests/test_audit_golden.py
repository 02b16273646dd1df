"""Golden cases of the audit, written from the rules by hand on made-up rows."""

import datetime as dt

import pytest

from ledgerlens.operators import audit as A
from ledgerlens.settings import DEFAULT_SETTINGS

from builders import HEADER, RULES_BY_KEY, SALE, TRADE, UNIT, account, allowance, inputs, line

S = DEFAULT_SETTINGS  # run date 2026-07-01, cutoff 20260601


def findings(spark, **kw):
    i = inputs(spark, **kw)
    return A.audit_accounts(i.lines, i.headers, i.units, i.rules, S).collect()


def test_base_case_one_pending_finding(spark):
    (f,) = findings(spark)
    assert f.trade_key == "01010100000011T2"
    assert f.status == "Pending"
    assert f.invoice_date is None
    assert f.current_account == "99999999"
    assert f.expected_account == account("201")
    assert (f.trade_in, f.sold_unit, f.sale_account, f.sold_type) == ("T1", "S1", "40120201", RULES_BY_KEY["2N"])
    assert f.salesperson == "010"


def test_correct_account_gives_no_finding(spark):
    assert findings(spark, lines=[SALE, line(TRADE, allowance_acct=allowance("201")[0], allowance_cc="201")]) == []


@pytest.mark.parametrize("cc,cond,expected", [
    ("201", "N", account("201")), ("501", "N", account("501")), ("601", "N", account("601")),
    ("201", "U", account("201", "U")), ("501", "U", account("501", "U")), ("601", "U", account("601", "U")),
])
def test_expected_account_from_family_and_condition(spark, cc, cond, expected):
    (f,) = findings(spark, lines=[line(SALE, sale_cc=cc), TRADE], units=[line(UNIT, unit_condition=cond)])
    assert f.expected_account == expected


@pytest.mark.parametrize("code,ymd,status", [
    ("R", 19990101, "Released"), ("I", 20260601, "Invoiced"), ("I", 20270101, "Invoiced"),
])
def test_in_scope_statuses(spark, code, ymd, status):
    (f,) = findings(spark, headers=[line(HEADER, status_code=code, invoice_ymd=ymd)])
    assert f.status == status


@pytest.mark.parametrize("code,ymd", [("I", 20260531), ("I", 0), ("I", None), ("X", 20260615), ("H", 0)])
def test_out_of_scope_headers(spark, code, ymd):
    assert findings(spark, headers=[line(HEADER, status_code=code, invoice_ymd=ymd)]) == []


def test_no_header(spark):
    assert findings(spark, headers=[line(HEADER, invoice_no="0000002")]) == []


@pytest.mark.parametrize("acct,cc", [("", "999"), ("     ", "999"), (None, "999"), ("99999", None)])
def test_blank_or_null_current_account(spark, acct, cc):
    assert findings(spark, lines=[SALE, line(TRADE, allowance_acct=acct, allowance_cc=cc)]) == []


def test_no_usable_sale_line(spark):
    assert findings(spark, lines=[TRADE]) == []
    assert findings(spark, lines=[line(SALE, segment=2), TRADE]) == []
    assert findings(spark, units=[line(UNIT, division="02")]) == []
    assert findings(spark, lines=[line(SALE, sale_cc="901"), TRADE]) == []
    assert findings(spark, units=[line(UNIT, unit_condition="n")]) == []


def test_impossible_date_is_null(spark):
    (f,) = findings(spark, headers=[line(HEADER, status_code="I", invoice_ymd=20260631)])
    assert f.status == "Invoiced" and f.invoice_date is None
    (g,) = findings(spark, headers=[line(HEADER, status_code="I", invoice_ymd=20260615)])
    assert g.invoice_date == dt.date(2026, 6, 15)


def test_keys_are_compared_as_columns(spark):
    # Invoice "1" segment 23 and invoice "12" segment 3 concatenate to the same text.
    sale = line(SALE, invoice_no="1", segment=23)
    trade = line(TRADE, invoice_no="12", segment=3)
    hdrs = [line(HEADER, invoice_no="1"), line(HEADER, invoice_no="12")]
    assert findings(spark, lines=[sale, trade], headers=hdrs) == []


def test_repeated_rows_count_once_and_two_partners_give_two_findings(spark):
    sale2 = line(SALE, seq=3, stock_no="S2")
    unit2 = line(UNIT, stock_no="S2")
    got = findings(spark, lines=[SALE, SALE, sale2, TRADE, TRADE], units=[UNIT, unit2])
    assert sorted(f.sold_unit for f in got) == ["S1", "S2"]


def test_non_stock_placeholder_on_hot_path(spark):
    # Every sale line uses one stock number, so it is routed through the hot-key broadcast.
    sales = [line(SALE, invoice_no=f"{n:07d}", stock_no="NONSTK") for n in range(40)]
    trades = [line(TRADE, invoice_no=f"{n:07d}") for n in range(40)]
    hdrs = [line(HEADER, invoice_no=f"{n:07d}") for n in range(40)]
    got = findings(spark, lines=sales + trades, headers=hdrs, units=[line(UNIT, stock_no="NONSTK")])
    assert len(got) == 40
