"""almoner: non-profit operations analytics on Spark.

Reports, keyed metrics, write rules, integrity checks, loads and streams over
the operations tables of non-profit organisations (NGOs, staff, projects,
donors, donations, expenses, events, tasks, volunteers and sign-ups), written
as DataFrame plans so that Catalyst and adaptive execution do the physical
work on any cluster size.
"""

__version__ = "0.1.0"
