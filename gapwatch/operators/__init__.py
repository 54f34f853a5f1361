"""DataFrame -> DataFrame transforms of the daily check, its verdicts, alerts and reports."""
