SELECT *, (SELECT bool_and(passed) FROM validate_outputs) AS run_passed
FROM table_sizes
