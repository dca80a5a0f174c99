"""Identity reconciliation and periodic access reviews on Spark.

Start with :class:`idrecon.plans.reports.Review` for single reports, :mod:`idrecon.plans.review` for the two
restartable review phases, and :mod:`idrecon.streaming` for reports kept current while exports arrive.
"""
