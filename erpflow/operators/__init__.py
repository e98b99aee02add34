"""Generic DataFrame operators: merges, lookups, aggregates, ordering, rules, increments."""
