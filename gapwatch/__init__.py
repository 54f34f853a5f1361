"""gapwatch: a Spark-native daily data-completeness alert for a warehouse.

An upstream checker logs, table by table, whether yesterday's data arrived.
gapwatch reads that log and a registry of monitored tables, finds each
table's latest failing check per day, excuses the gaps that the table's cron
schedule says are normal, rolls the rest into a daily verdict and renders
ready-to-send plain-text or HTML alerts into an outbox table.

Everything is expressed as DataFrame transforms and native Column
expressions, so one day or years of history run as the same distributed plan.
"""

__version__ = "0.1.0"
