"""Machine learning jobs on the feeds: artist and song similarity, segmentation and prediction."""

from datetime import UTC, datetime

# Predictive models are trained on data before the cutoff and evaluated on the following week.
DEFAULT_CUTOFF = datetime(2025, 10, 20, tzinfo=UTC)
SEED = 7
