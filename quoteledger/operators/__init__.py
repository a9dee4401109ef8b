"""Table-level operators: merges, replays, rankings and history reports."""
