"""Models fitted to valid trips: tariffs, durations, tips, demand and anomalies."""
