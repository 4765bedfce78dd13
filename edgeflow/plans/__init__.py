"""Query plan building blocks for skew handling and fault tolerance: materialized tables, salted joins, ranking."""
