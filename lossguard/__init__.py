"""lossguard: a Spark-native loss-limit monitor for gaming ledgers.

Check requests arrive as keyed JSON messages. For each person checked, the
job resolves their loss limit and look-back window, sums their game results
since a cutoff, and raises an alert when the net loss exceeds the limit.
Alerts are stored in an alert history (which moves later cutoffs) and
published as JSON messages. Every step is a DataFrame transformation, so the
same code runs as a batch job, a daily backfill or a Structured Streaming
query.
"""

from lossguard.config import LossPolicy

__all__ = ["LossPolicy"]
