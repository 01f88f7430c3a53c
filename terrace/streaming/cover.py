"""Whether a claim's policy was in force on the day of the incident, checked live."""

from __future__ import annotations

import datetime as dt
from collections import namedtuple
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

TERM = "issued date, seq bigint, term_start date, term_end date, sum_insured double, deductable int"
CLAIM = "claim_no string, policy_no string, claim_date date, seq bigint, incident_date date"
STATE = f"terms array<struct<{TERM}, until bigint>>, claims array<struct<{CLAIM}, until bigint>>"
CHECKED = (
    "claim_no string, policy_no string, claim_date date, change_seq bigint, incident_date date, cover string, "
    "term_start date, term_end date, sum_insured double, deductable int"
)
EARLIEST = dt.date.min
# ``until``: event time in milliseconds from which an entry may expire.
Term = namedtuple("Term", "issued seq term_start term_end sum_insured deductable until")
Claim = namedtuple("Claim", "claim_no policy_no claim_date seq incident_date until")


def cover_of(claim, terms: list) -> tuple:
    """(cover, the term that covers the claim or None)."""
    day, terms = claim.incident_date, terms if claim.policy_no is not None else []
    covering = [t for t in terms if day and t.term_start and t.term_end and t.term_start <= day <= t.term_end]
    if covering:
        return "covered", max(covering, key=lambda t: (t.term_start, t.issued))
    return "unknown policy" if not terms else "no date" if day is None else "not covered", None


class CoverCheck(StatefulProcessor):
    """Keeps a policy's terms and claims, and checks its claims again when either changes.

    With ``expires``, a timer drops each term once no claim for it is expected any more:
    when the event time, less the lateness that the stream allows, has passed its end and
    its arrival. Claims go when that time has passed their arrival.
    """

    def __init__(self, expires: bool):
        self.expires = expires

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.state = handle, handle.getValueState("policy", STATE)

    def handleInputRows(self, key, rows: Iterable[Row], timerValues) -> Iterator[Row]:
        stored = self.stored()
        terms, claims = {t.issued: t for t in stored[0]}, {c.claim_no: c for c in stored[1]}
        before, touched = dict(terms), set()
        for row in rows:
            if row.term is not None:
                term = Term(**row.term)
                if term.seq >= terms.get(term.issued, term).seq:
                    terms[term.issued] = term
            else:
                claim, order = Claim(**row.claim), lambda c: (c.claim_date or EARLIEST, c.seq)
                if order(claim) >= order(claims.get(claim.claim_no, claim)):
                    claims[claim.claim_no] = claim
                    touched.add(claim.claim_no)
        self.keep(list(terms.values()), list(claims.values()))
        for name in claims if terms != before else touched:
            claim = claims[name]
            cover, term = cover_of(claim, list(terms.values()))
            found = {name: getattr(term, name, None) for name in ("term_start", "term_end", "sum_insured", "deductable")}
            yield Row(
                claim_no=claim.claim_no, policy_no=claim.policy_no, claim_date=claim.claim_date, change_seq=claim.seq,
                incident_date=claim.incident_date, cover=cover, **found,
            )

    def stored(self) -> tuple[list[Term], list[Claim]]:
        terms, claims = self.state.get() if self.state.exists() else ((), ())
        return [Term(*t) for t in terms or ()], [Claim(*c) for c in claims or ()]

    def keep(self, terms: list, claims: list) -> None:
        """Store the state, or clear it if nothing is left, and wait for what expires next."""
        if terms or claims:
            self.state.update((list(map(tuple, terms)), list(map(tuple, claims))))
            if self.expires:
                self.handle.registerTimer(min(entry.until for entry in [*terms, *claims]) + 1)
        elif self.state.exists():
            self.state.clear()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs()
        self.keep(*([entry for entry in entries if entry.until >= now] for entries in self.stored()))
        return iter(())

    def close(self) -> None:
        pass


def checked_claims(claims: DataFrame, policies: DataFrame, lateness: str | None = None) -> DataFrame:
    """A stream of claims with their cover, again whenever it may have changed.

    ``claims`` and ``policies`` are streams of changes with the columns of their tables.
    Without ``lateness`` every change counts, however late, and state is kept for good.
    With one (such as '90 days') changes that arrive later than that are left out, and so
    are terms that ended longer ago: a claim that comes later still finds its policy
    'unknown' or the day 'not covered'.
    """
    term = F.struct(
        F.col("pol_issue_date").alias("issued"), F.col("change_seq").alias("seq"), F.col("pol_eff_date").alias("term_start"),
        F.col("pol_expiry_date").alias("term_end"), "sum_insured", "deductable", F.greatest(*(F.unix_millis(F.col(t).cast("timestamp")) for t in ("pol_expiry_date", "ingested_at"))).alias("until"),
    )
    claim = F.struct("claim_no", "policy_no", "claim_date", F.col("change_seq").alias("seq"), "incident_date", F.unix_millis(F.col("ingested_at").cast("timestamp")).alias("until"))
    arrived = F.col("ingested_at").cast("timestamp").alias("arrived")
    key = F.coalesce("policy_no", F.lit("")).alias("key")
    terms = policies.where("policy_no is not null and pol_issue_date is not null").select(key, arrived, term.alias("term"), F.lit(None).alias("claim"))
    both = terms.unionByName(claims.where("claim_no is not null").select(key, arrived, F.lit(None).alias("term"), claim.alias("claim")))
    if lateness:
        both = both.withWatermark("arrived", lateness)
    return both.groupBy("key").transformWithState(CoverCheck(bool(lateness)), CHECKED, "Update", "EventTime" if lateness else "None")
