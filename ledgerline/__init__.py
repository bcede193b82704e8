"""ledgerline: a Spark-native sales analytics engine.

Decodes sale, salesman and product topic records, keeps dimension tables current
from their changelogs, enriches each sale with the versions in force, and
maintains per-salesman summaries and per-product price boards as batch tables,
changelogs and streaming jobs.
"""
