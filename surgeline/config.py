"""Defaults of the trend engine.  Every job takes these as parameters."""

# Tumbling window length and the grace after a window's end during which
# late keyword rows are still counted.
WINDOW_MS = 300_000
GRACE_MS = 10_000

# A repeat of the same user and text within this period of the last accepted
# post is refused.
DEDUP_MS = 600_000

# Leaders kept per window.
TOP_N = 10

# Longest accepted post, in UTF-16 code units.
MAX_POST_UNITS = 280

# Intended inbox size per user.
INBOX_KEEP = 20

# Threshold applied to a trend whose keyword has no rule row.
DEFAULT_MIN_SURGE = 3.0
DEFAULT_MIN_COUNT = 100
