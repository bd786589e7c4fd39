"""Default settings for the monitoring programme. Every job accepts them as arguments."""

from datetime import date

# Laboratory request codes for air and PM10.
AIR_MATRIX = 8
PM10_PARAMETER = 308

# PM10 thresholds in ug/m^3: the regulatory limit, and the value above which a result is extreme.
PM10_LIMIT = 150.0
PM10_EXTREME = 400.0

# Expected number of samples per site per month.
SAMPLES_PER_MONTH = 3

# Historical downloads cover dates before the cutoff; polling covers the cutoff onward.
HISTORY_CUTOFF = date(2022, 11, 13)

# As-of date that the predefined plans use for the feeds.
AS_OF = date(2022, 11, 18)

# Sentinel value that a data logger writes when it has no signal.
NO_SIGNAL_MARKER = "---"

# Holdout fraction per class, seed for all random sampling, and number of trees per ensemble.
TEST_FRACTION = 0.3
SEED = 42
N_TREES = 100

# Max depth for forests saved and served without a hyperparameter search, to bound model size.
SERVING_MAX_DEPTH = 10

# The laboratory takes at least this many days to report a result.
LAB_DELAY_DAYS = 20
