"""Parameters that define the published metrics, used as default function arguments."""

from calendar import MONDAY, THURSDAY
from datetime import date, timedelta

from quorumscope.functions.dates import WeeklySampling

# Percentage of the network that an attacker must hold. Exactly 33, not one third.
ATTACK_THRESHOLD = 33
# Percentages at which a coalition has a blocking minority, a majority and a supermajority.
CONSENSUS_THRESHOLDS = (33, 51, 67)
# Values of k for the reported top-k shares.
TOP_KS = (1, 5, 10)
# Lookback length: daily rows for a trailing mean, calendar days for a trailing window.
TRAILING_DAYS = 30

CONCENTRATION_SAMPLING = WeeklySampling(MONDAY, start=date(2020, 8, 24))
SECURITY_SAMPLING = WeeklySampling(THURSDAY, start=date(2020, 10, 1))

# A staged source snapshot is reloaded once it reaches this age.
SNAPSHOT_MAX_AGE = timedelta(hours=12)
