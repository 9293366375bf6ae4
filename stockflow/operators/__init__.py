"""DataFrame-in, DataFrame-out operators: summaries, rule checks, duplicate
and spelling reports, timelines, reconciliations, request checks and
approximate aggregates."""
