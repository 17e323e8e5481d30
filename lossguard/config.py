"""Constants and the policy object that steers the loss decision."""

from __future__ import annotations

from dataclasses import dataclass

# Loss limit applied when a person has no usable personal loss limit.
DEFAULT_LOSS_LIMIT = 2000.0
# Look-back window, in hours, applied when a person has no personal window.
DEFAULT_WINDOW_HOURS = 12
# Wire format of check times and of the times in alert messages (UTC).
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Topics of the incoming check stream and the outgoing alert stream.
CHECK_TOPIC = "loss-check-events"
ALERT_TOPIC = "threshold-events"
# Length of one micro-batch of the check stream.
BATCH_INTERVAL_SECONDS = 10
# Delivery retries of the alert publisher.
PUBLISH_RETRIES = 5


@dataclass(frozen=True)
class LossPolicy:
    """How a loss check is decided.

    The defaults follow the established rule, including three behaviours
    that are easy to find surprising; each has a flag that changes it:

    * ``always_reset``: an earlier alert restarts the sum for every person.
      By default it only does so for persons with a personal window, so a
      person on the default window is alerted again on every check while
      still in breach.
    * ``exact_cutoff``: keep the cutoff at full precision. By default it is
      truncated to the whole second, so the last round of an alert that
      ended at a fractional second is counted again.
    * ``bound_at_check``: count only rounds that ended no later than the
      check time. By default there is no upper bound.
    """

    default_limit: float = DEFAULT_LOSS_LIMIT
    default_window_hours: int = DEFAULT_WINDOW_HOURS
    always_reset: bool = False
    exact_cutoff: bool = False
    bound_at_check: bool = False

    @classmethod
    def corrected(cls) -> "LossPolicy":
        """All three corrections switched on."""
        return cls(always_reset=True, exact_cutoff=True, bound_at_check=True)
