"""Run settings: the audit date, lookback, routing overrides and report layout.

Nothing in the library reads the clock. A scheduler passes the run date in ``as_of``; the
defaults below describe the snapshot the jobs were configured for (lines and units extracted on
2026-07-01) and the dealer's current routing and mail settings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from ledgerlens.schemas import REPORT_COLUMNS


@dataclass(frozen=True)
class AuditSettings:
    as_of: dt.date = dt.date(2026, 7, 1)
    lookback_days: int = 30
    # Salespeople whose findings go to a named auditor instead of the branch's.
    override_salespeople: tuple[str, ...] = ("071", "KB")
    reviewer: str = "reviewer@example.com"
    cc: tuple[str, ...] = ("audit-cc@example.com",)
    generated_at: dt.datetime = dt.datetime(2026, 7, 1, 16, 30, 0, tzinfo=dt.timezone.utc)
    # Repair policy when the sale lines of a segment imply different accounts:
    # "hold" leaves such lines alone, "error" stops the run.
    on_conflict: str = "hold"
    # Digest ordering: highest priority first.
    status_priority: tuple[str, ...] = ("Invoiced", "Released", "Pending")
    status_colors: tuple[tuple[str, str], ...] = (
        ("Invoiced", "#f8d7da"),
        ("Released", "#fff3cd"),
        ("Pending", "#d1e7dd"),
    )
    # Columns of the digests' tables, in display order.
    report_columns: tuple[str, ...] = tuple(REPORT_COLUMNS)
    recipient_role: str = "Settlement Auditor"
    recipient_branch: str = "All"
    # Stock numbers holding at least this share of the lines are joined on a separate path.
    hot_key_share: float = 0.01

    def with_(self, **changes) -> "AuditSettings":
        return replace(self, **changes)

    @property
    def cutoff_ymd(self) -> int:
        d = self.as_of - dt.timedelta(days=self.lookback_days)
        return d.year * 10000 + d.month * 100 + d.day


DEFAULT_SETTINGS = AuditSettings()

# A short report for auditors who only move accounts: released invoices first.
SHORT_REPORT = AuditSettings(
    report_columns=("invoice_no", "status", "trade_in", "retail", "current_account", "expected_account"),
    status_priority=(" RELEASED", "Invoiced"),
    status_colors=(("Invoiced", "#D0E0F0"), ("released ", "#F0E0D0")),
)


@dataclass(frozen=True)
class RuleProposal:
    # New account prefixes of existing rule keys, and rules (key, sold type, prefix) to add or replace.
    prefixes: tuple[tuple[str, str], ...] = (("2U", "441102"),)
    added: tuple[tuple[str, str, str], ...] = (("2R", "RENTAL AGRI", "441192"),)


DEFAULT_PROPOSAL = RuleProposal()


@dataclass(frozen=True)
class RunCalendar:
    """Runs on every weekday from ``first`` to ``last``, at a time in UTC."""

    first: dt.date
    last: dt.date
    at: dt.time = dt.time(16, 30)


HISTORY_RUNS = RunCalendar(dt.date(2026, 7, 1), dt.date(2026, 7, 31))
RESTATED_RUNS = RunCalendar(dt.date(2026, 7, 1), dt.date(2026, 7, 20))


@dataclass(frozen=True)
class JournalSettings:
    # Moment for point-in-time reconstruction of the lines.
    as_of_time: dt.datetime = dt.datetime(2026, 7, 8, 0, 0, 0, tzinfo=dt.timezone.utc)
    # Entries reaching the lake later than this are reported as late.
    late_after_seconds: int = 3600
    # Edits of one segment by different users within this time are conflicts.
    conflict_within_seconds: int = 1800
    # A longer pause between a user's edits starts a new session.
    session_gap_seconds: int = 1800


DEFAULT_JOURNAL = JournalSettings()


@dataclass(frozen=True)
class SampleSettings:
    per_recipient: int = 20
    seed: int = 17
    sweep_start: dt.date = dt.date(2026, 6, 1)
    sweep_end: dt.date = dt.date(2026, 7, 1)
    fixed_point_rounds: int = 6
    lookup_address: str = " West.Desk@EXAMPLE.com\t"
    extra: dict = field(default_factory=dict)


DEFAULT_SAMPLE = SampleSettings()
