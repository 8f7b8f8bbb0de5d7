"""Calendar and lookback constants of the prediction task.

Days are integers 1..30. A snapshot observes the 16 days before its anchor T and
labels the 7 days from T on. These values define the features, so they are
fixed here and passed as defaults everywhere.
"""

# Anchors: the first predicted day of the two training snapshots and the scoring one.
ANCHORS = (17, 24, 31)
# Observation window length in days, and label horizon in days.
WINDOW = 16
HORIZON = 7
# Last day for which the logs hold data; a horizon past it has no label.
LAST_DAY = 30

# Trailing lookbacks N (days T-N .. T-1) used by the three feature sets.
LOOKBACKS_V1 = (1, 3, 5, 7, 9, 11, 14)
LOOKBACKS_V2 = (1, 2, 3, 5, 7, 9, 11, 14, 16)
LOOKBACKS_STATS = (3, 5, 7, 9, 11, 14, 16)

# Tenure is capped at the window length when used as a rate divisor.
TENURE_CAP = 16
# Registration channel codes at or above this value are merged into it.
REGISTER_TYPE_CAP = 9

# Default decision threshold on P(active), and the share labelled active by rank.
THRESHOLD = 0.396
TOP_FRACTION = 0.577137
# Size of the selected user list.
TOP_K = 25000

# Score runs found in model_scores.
BASE_RUN = "gbt_main"
ALT_RUN = "gbt_alt"
FOREST_RUN = "forest"
BAG_RUNS = tuple(f"bag_s{seed}" for seed in range(2018, 2028))

# Seed of folds and models.
SEED = 2018
