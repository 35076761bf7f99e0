"""DataFrame operators: reports, rankings, reads, validation, rules, changes and series."""
