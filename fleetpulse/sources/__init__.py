"""Sources and sinks: sample feed, saved responses, history table and extract."""
