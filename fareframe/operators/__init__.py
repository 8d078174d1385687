"""Generic DataFrame operators: joins, checks, profiles, samples and summaries."""
