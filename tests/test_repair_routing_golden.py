"""Golden cases of repair, routing and digests on made-up rows."""

import json

import pytest

from ledgerlens.operators import audit as A
from ledgerlens.operators import digests, repair, routing
from ledgerlens.schemas import FINDINGS, LINE_KEY
from ledgerlens.settings import DEFAULT_SETTINGS

from builders import HEADER, RULES_BY_KEY, SALE, TRADE, UNIT, account, allowance, inputs, line

S = DEFAULT_SETTINGS


def repaired(spark, mode="hold", **kw):
    i = inputs(spark, **kw)
    partners = A.audit_partners(i.lines, i.units, i.rules)
    found = A.audit_accounts(i.lines, i.headers, i.units, i.rules, S, partners)
    values = repair.correction_values(found, A.segment_expectations(partners), mode)
    out = repair.apply_corrections(i.lines, values)
    return {tuple(r[c] for c in LINE_KEY): (r.allowance_acct, r.allowance_cc) for r in out.collect()}


TRADE_KEY = ("01", "01", "01", "0000001", 1, "T", 2)


def test_pending_line_is_repaired(spark):
    assert repaired(spark)[TRADE_KEY] == allowance("201")


def test_invoiced_line_is_not_repaired(spark):
    out = repaired(spark, headers=[line(HEADER, status_code="I", invoice_ymd=20260615)])
    assert out[TRADE_KEY] == ("99999", "999")


SALE2 = line(SALE, seq=3, stock_no="S2")
UNIT2 = line(UNIT, stock_no="S2")


def test_two_agreeing_sale_lines_repair_in_both_modes(spark):
    for mode in ("hold", "error"):
        out = repaired(spark, mode, lines=[SALE, SALE2, TRADE], units=[UNIT, UNIT2])
        assert out[TRADE_KEY] == allowance("201")


def test_disagreeing_sale_lines_hold_or_fail(spark):
    kw = dict(lines=[SALE, line(SALE2, sale_cc="501"), TRADE], units=[UNIT, UNIT2])
    assert repaired(spark, "hold", **kw)[TRADE_KEY] == ("99999", "999")
    with pytest.raises(Exception):
        repaired(spark, "error", **kw)


def test_disagreement_where_one_matches(spark):
    trade = line(TRADE, allowance_acct=allowance("201")[0], allowance_cc="201")
    kw = dict(lines=[SALE, line(SALE2, sale_cc="501"), trade], units=[UNIT, UNIT2])
    assert repaired(spark, "hold", **kw)[TRADE_KEY] == allowance("201")
    # The only finding is with the other sale line, so its account is taken.
    assert repaired(spark, "error", **kw)[TRADE_KEY] == allowance("501")


def test_repair_keeps_every_line_once(spark):
    out = repaired(spark, lines=[SALE, SALE, TRADE, line(TRADE, seq=9, line_type="O")])
    assert len(out) == 3


def routed(spark, **kw):
    i = inputs(spark, **kw)
    found = A.audit_accounts(i.lines, i.headers, i.units, i.rules, S)
    return routing.route_findings(found, i.routes, S.override_salespeople)


@pytest.mark.parametrize("sp,email", [("071", "b@example.com"), ("KB ", "c@example.com"),
                                      (None, "a@example.com"), ("010", "a@example.com")])
def test_route_by_override_or_branch(spark, sp, email):
    (r,) = routed(spark, units=[line(UNIT, salesperson=sp)]).collect()
    assert r.email == email


def test_unrouted_branch_is_kept(spark):
    kw = dict(lines=[line(SALE, branch="09"), line(TRADE, branch="09")], headers=[line(HEADER, branch="09")])
    (r,) = routed(spark, **kw).collect()
    assert r.email is None and r.name is None
    assert repaired(spark, **kw)[("01", "01", "09", "0000001", 1, "T", 2)] == allowance("201")


def finding_rows(spark, rows):
    """Routed findings from (status, invoice_no, email, name) tuples; other values fixed."""
    out = []
    for n, (status, inv, email, name) in enumerate(rows):
        out.append((f"k{n}", status, "01", inv, None, 1, "T1", "S1", "40120201", RULES_BY_KEY["2N"], "010",
                    "99999999", account("201"), "01", "01", "T", n, name, email))
    cols = FINDINGS.fieldNames() + ["name", "email"]
    types = [f.dataType.simpleString() for f in FINDINGS.fields] + ["string", "string"]
    ddl = ", ".join(f"{c} {t}" for c, t in zip(cols, types))
    return spark.createDataFrame(out, ddl)


def test_directory_cleans_addresses_and_picks_longest_name(spark):
    df = finding_rows(spark, [
        ("Pending", "1", "\tA@Example.com ", "Al"), ("Pending", "2", "a@example.com", "Alex"),
        ("Pending", "3", "b@example.com", " "), ("Pending", "4", "nobody.example.com", "X"),
        ("Pending", "5", None, "Y"), ("Pending", "6", "  ", "Z"),
    ])
    got = {r.email: r.name for r in routing.recipient_directory(df, "R", "All").collect()}
    assert got == {"a@example.com": "Alex", "b@example.com": "b@example.com"}
    counts = {r.email: r.total for r in routing.recipient_counts(df).collect()}
    assert counts == {"a@example.com": 2, "b@example.com": 1}


def test_digest_order_and_colours(spark):
    df = finding_rows(spark, [
        ("Pending", "9", "a@example.com", "A"), ("Invoiced", "1", "a@example.com", "A"),
        ("Released", "5", "a@example.com", "A"), ("Invoiced", "3", "a@example.com", "A"),
        ("Unknown", "8", "a@example.com", "A"),
    ])
    ranked = routing.prioritize_findings(df, S.status_priority).orderBy("position").collect()
    assert [r.invoice_no for r in ranked] == ["3", "1", "5", "9", "8"]
    assert [r.position for r in ranked] == [1, 2, 3, 4, 5]
    (d,) = digests.auditor_digests(df, S.status_priority, S.status_colors, S.generated_at).collect()
    body = d.html_body
    assert body.count("<tr") == 6 and d.total == 5 and d.auto_fixed == 2
    cells = [chunk.split("</td>")[0] for chunk in body.split("<tr")[2:]]
    assert [c.split("<td>")[1] for c in cells] == ["Invoiced", "Invoiced", "Released", "Pending", "Unknown"]
    assert body.split("<tr")[-1].startswith(">")  # unknown status: no colour


def test_cells_are_escaped(spark):
    df = finding_rows(spark, [("Pending", "<a&b>\"'", "a@example.com", "A")])
    (r,) = digests.render_rows(df, S.status_colors).collect()
    assert r.cells[2] == "&lt;a&amp;b&gt;&quot;&#x27;"
    assert r.cells[3] == ""  # NULL date
    assert r.html_row.count("<td>") == 12


def test_status_normalisation(spark):
    df = finding_rows(spark, [("on_hold", "1", "a@example.com", "A"), ("Pending", "2", "a@example.com", "A")])
    ranked = routing.prioritize_findings(df, ("On_Hold", "Pending")).orderBy("position").collect()
    assert [r.invoice_no for r in ranked] == ["1", "2"]


def test_outbox_cc_rules(spark):
    df = finding_rows(spark, [("Invoiced", "1", "a@example.com", "A")])
    aud = digests.auditor_digests(df, S.status_priority, S.status_colors, S.generated_at)
    rev = digests.reviewer_digest(df, "r@example.com", S.status_priority, S.status_colors, S.generated_at)
    box = {r.kind: r for r in digests.build_outbox(aud, rev, [" ", "\t"]).collect()}
    assert box["auditor"].cc is None and box["reviewer"].cc is None
    for r in box.values():
        payload = json.loads(r.payload_json)
        assert "ccRecipients" not in payload["message"] and payload["saveToSentItems"] is True
        assert payload["message"]["toRecipients"] == [{"emailAddress": {"address": r.recipient}}]
        assert payload["message"]["body"] == {"contentType": "HTML", "content": r.html_body}
    box2 = {r.kind: r for r in digests.build_outbox(aud, rev, [" cc@example.com "]).collect()}
    assert box2["auditor"].cc == ["cc@example.com"] and box2["reviewer"].cc is None
    assert json.loads(box2["auditor"].payload_json)["message"]["ccRecipients"] == [
        {"emailAddress": {"address": "cc@example.com"}}
    ]


def test_report_columns_skip_or_fail(spark):
    df = finding_rows(spark, [("Invoiced", "1", "a@example.com", "A")])
    assert routing.report_columns(df, ["status", "nope", "branch"]).columns == ["status", "branch"]
    with pytest.raises(Exception):
        routing.invoiced_findings(df, ["status", "nope"]).collect()


def test_no_invoiced_findings_no_reviewer_digest(spark):
    df = finding_rows(spark, [("Pending", "1", "a@example.com", "A")])
    assert digests.reviewer_digest(df, "r@example.com", S.status_priority, S.status_colors, S.generated_at).count() == 0
    assert routing.invoiced_count(df).count() == 0


def test_incomplete_recipients_get_no_digest(spark):
    # Made-up directory rows: one complete, others missing a field.
    d = spark.createDataFrame(
        [("a@example.com", "A", "Auditor", "All"), ("b@example.com", " ", "Auditor", "All"),
         ("c@example.com", "C", None, "All"), ("\t", "D", "Auditor", "All")],
        "email string, name string, role string, branch string",
    )
    assert [r.email for r in routing.complete_recipients(d).collect()] == ["a@example.com"]


def test_digest_pages_split_the_digest_exactly(spark):
    statuses = ["Pending", "Released", "Invoiced"]
    rows = [(statuses[n % 3], f"{n:04d}", "a@example.com", "A") for n in range(23)]
    rows += [(statuses[n % 3], f"{100 + n:04d}", " B@Example.com", "B") for n in range(7)]
    rows += [("Pending", "0999", "no-address", "C")]
    df = finding_rows(spark, rows).repartition(5)
    pages = digests.digest_pages(df, S.status_priority, S.status_colors, page_rows=4).collect()
    whole = {
        d.recipient: d.html_body.split("<tbody>")[1].split("</tbody>")[0]
        for d in digests.auditor_digests(df, S.status_priority, S.status_colors, S.generated_at).collect()
    }
    assert set(whole) == {"a@example.com", "b@example.com"}
    for recipient, body in whole.items():
        mine = sorted((p for p in pages if p.recipient == recipient), key=lambda p: p.page)
        assert [p.page for p in mine] == list(range(1, len(mine) + 1))
        assert {p.page_count for p in mine} == {len(mine)}
        assert all(1 <= p.rows <= 4 for p in mine)
        assert sum(p.rows for p in mine) == body.count("<tr")
        assert "".join(p.html_rows for p in mine) == body


def test_ambiguous_lines_include_those_without_a_cost_centre(spark):
    i = inputs(spark, lines=[SALE, line(SALE2, sale_cc="501"), line(TRADE, allowance_cc=None)], units=[UNIT, UNIT2])
    scoped = A.scoped_trades(i.lines, i.headers, 20260601, with_uncoded=True)
    partners = A.audit_partners(i.lines, i.units, i.rules)
    (r,) = repair.ambiguous_trade_lines(scoped, A.segment_expectations(partners)).collect()
    assert r.current_account is None and not r.matches_one
    assert r.expected_accounts == sorted([account("201"), account("501")])
