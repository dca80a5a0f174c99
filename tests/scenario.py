"""A small review scenario with known answers: eight employees, twelve accounts.

Every name, mailbox and login here is made up for the tests. Policy: review date 2016-04-30, corporate domain
corp.example; login patterns svc, a-, test, sm, 00; admin name pattern svc. The cut-offs are 2016-03-16 for
logons and 2015-09-18 for passwords.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from idrecon.plans.reports import Review
from idrecon.policy import ReviewPolicy
from idrecon.sources.inputs import ReviewInputs
from idrecon.sources.schemas import RAW_SCHEMAS

POLICY = ReviewPolicy(as_of=dt.date(2016, 4, 30), domain="corp.example")

ROSTER = [
    # first, last, email, title
    ("Ann", "Lee", " Ann.Lee@Corp.example ", "Analyst"),
    ("Bo", "Chan", "bo@corp.example", "Data Lead"),
    ("Cy", "Diaz", "cy@corp.example", "Intern"),
    ("Di", "Eng", "di@old.example", "Director"),
    ("Ed", "Fox", "ed@corp.example", "Analyst"),
    ("Flo", "Gil", "flo@old.example", "Analyst"),
    ("Gus", "Ho", "gus@corp.example", "Manager"),
    ("Ivy", "Jo", None, "Analyst"),
]

DIRECTORY = [
    # sam, given, surname, email, title, member_of, last_logon, password_last_set, never_expires, not_required
    ("alee", "Ann", "Lee", "ann.lee@corp.example", "Analyst", "Staff, VPN", "2016-04-29 08:00:00",
     "2016-04-01 00:00:00", "False", "False"),
    ("bchan", "Bo", "Chan", "bo@corp.example", "Data Lead", "Staff,Finance", "3/15/2016 11:00:00 PM",
     "2015-09-17 12:00:00", "True", "False"),
    ("cdiaz", "Cy", "Diaz", "cy@corp.example", "Intern", "Staff", None, "2015-01-01 00:00:00", "True", "False"),
    ("deng", "Di", "Eng", "di@corp.example", "Director", "Staff,Payroll", "2016-01-01 00:00:00",
     "2016-04-01 00:00:00", "False", "False"),
    ("fgil", "Flo", "Gil", "F.Gil@corp.example", "Analyst", "Staff", "2016-01-01 00:00:00",
     "2016-04-01 00:00:00", "False", "False"),
    ("gho", "Gus", "Ho", "gus@corp.example", "Manager", "Staff", "3/16/2016 12:00:00 AM", "2015-09-18 00:00:00",
     "False", "TRUE"),
    ("a-alee", "Ann", "Lee", None, None, "Domain Admins", None, None, "False", "False"),
    ("zold", "Zed", "Old", "zed@corp.example", "Analyst", "Staff", None, None, "False", "False"),
    ("a-zold", "Zed", "Old", "zed@corp.example", None, "Domain Admins", None, None, "False", "False"),
    ("a-backup", "svc", "Backup", None, None, "Backup", None, None, "True", "True"),
    ("jsmith", "Jo", "Smith", "jo@corp.example", "Analyst", None, None, None, "False", "False"),
    ("vkay", "Vi", "Kay", "vi@vendor.example", "Contractor", "Vendors", None, None, "False", "False"),
]

ROLE_SHEET = [
    # name_concat, email, user_name, title, ad_groups
    ("Ann Lee", "ann.lee@corp.example", "alee", "Analyst", "staff,vpn"),
    ("Bo Chan", "bo@corp.example", "bchan", "Analyst", "Staff"),
    ("Di Eng", "di@corp.example", "deng", "Manager", "Staff"),
    ("Ed Fox", "ed@corp.example", "efox", "Analyst", "Staff"),
    ("Flo Gil", "flo@home.example", "fgil", "Analyst", "Staff"),
    ("Gus Ho", "gus@corp.example", "gho", "Analyst", "Staff,VPN"),
]

CONTRACTORS = [("Vi Kay", "VI@vendor.example", "Contractor"), ("Wu Li", "wu@vendor.example", "Contractor")]

DECISIONS = [("di eng", "deng"), ("ed fox", "efox"), ("flo gil", "fgil")]

PATTERNS = [("svc", "login"), ("a-", "login"), ("test", "login"), ("sm", "login"), ("00", "login"),
            ("svc", "admin_name")]


def _frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def raw_tables(spark: SparkSession) -> dict[str, DataFrame]:
    roster = [dict(first_name=f, last_name=l, email_address=e, title=t, department="Dept") for f, l, e, t in ROSTER]
    directory = [
        dict(sam_account_name=s, enabled="True", given_name=g, surname=n, email_address=e, title=t, member_of=m,
             last_logon_date=ll, password_last_set=ps, password_never_expires=ne, password_not_required=nr,
             distinguished_name=f"CN={s}")
        for s, g, n, e, t, m, ll, ps, ne, nr in DIRECTORY
    ]
    sheet = [dict(name_concat=n, email_address=e, user_name=u, title=t, ad_groups=g, role="Staff Standard")
             for n, e, u, t, g in ROLE_SHEET]
    return {
        "roster": _frame(spark, "roster", roster),
        "directory_accounts": _frame(spark, "directory_accounts", directory),
        "role_sheet": _frame(spark, "role_sheet", sheet),
        "contractors": _frame(spark, "contractors", [dict(name=n, email=e, title=t) for n, e, t in CONTRACTORS]),
        "review_decisions": _frame(spark, "review_decisions",
                                   [dict(name=n, sam_account_name=s) for n, s in DECISIONS]),
        "exclusion_patterns": _frame(spark, "exclusion_patterns",
                                     [dict(pattern=p, scope=s, note="test") for p, s in PATTERNS]),
    }


def review(spark: SparkSession) -> Review:
    return Review(ReviewInputs(raw=raw_tables(spark), policy=POLICY))
