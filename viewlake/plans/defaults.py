"""Job defaults. Timestamps are fixed so that results are reproducible."""

from datetime import UTC, datetime

# The default current time, which is when the logs end.
CLOCK = datetime(2024, 2, 1, tzinfo=UTC)
# The cutoff for the stored history and the index snapshot, and the start of the logs.
HISTORY_END = datetime(2024, 1, 18, tzinfo=UTC)
# Models are trained on the history before this cutoff and evaluated on the remaining week.
TRAINING_END = datetime(2024, 1, 11, tzinfo=UTC)

# The consumer groups that write the history and the index.
HISTORY_CONSUMER_GROUP = "history-writer"
INDEX_CONSUMER_GROUP = "index-writer"
