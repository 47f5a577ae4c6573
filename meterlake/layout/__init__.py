"""Table file maintenance: statistics, compaction, clustering and measurement of their benefits."""
