"""Sources of sensor readings: stored tables, text files, replays and live streams."""
