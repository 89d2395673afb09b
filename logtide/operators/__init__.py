"""DataFrame -> DataFrame operators: parsing and quarantine of the log formats, filters,
event-time windows, skew-safe ranking, pair averages, words, guards, counters, side files,
lateness, delivery checks, export and index documents."""
