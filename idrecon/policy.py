"""Review parameters.

Every threshold, marker and date that shapes a review lives here, so operators never look at the clock or
carry company-specific constants. Exclusion patterns are data (the ``exclusion_patterns`` table), not policy.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ReviewPolicy:
    """Parameters of one periodic access review.

    as_of: the review date; cut-offs and day counts are taken against it.
    person_key: column that tells people apart: their name, or a number that roster, role sheet and decisions carry.
    domain: corporate mail domain; only recovered emails ending in ``@domain`` are kept.
    admin_marker: text that marks an admin login; the owner's login is the admin login with it removed.
    stale_logon_days, stale_password_days: a timestamp strictly before midnight of ``as_of - N days`` is stale.
    include_unused_accounts: the logon and password reports also cover accounts that never logged on.
    group_delimiter: separator of group lists in ``member_of`` / ``ad_groups`` (split on every occurrence).
    rare_min_peers, rare_max_share: a title needs this many peer accounts before a group held by fewer than
    this share of them counts as rare.
    """

    as_of: dt.date = dt.date(2026, 7, 1)
    person_key: str = "name"
    domain: str = "staff.example"
    admin_marker: str = "a-"
    stale_logon_days: int = 45
    stale_password_days: int = 225
    include_unused_accounts: bool = False
    group_delimiter: str = ","
    rare_min_peers: int = 20
    rare_max_share: float = 0.05

    def cutoff(self, days: int) -> dt.date:
        """First day that is not stale for a limit of ``days``."""
        return self.as_of - dt.timedelta(days=days)

    @property
    def logon_cutoff(self) -> dt.date:
        return self.cutoff(self.stale_logon_days)

    @property
    def password_cutoff(self) -> dt.date:
        return self.cutoff(self.stale_password_days)


DEFAULT_POLICY = ReviewPolicy()
