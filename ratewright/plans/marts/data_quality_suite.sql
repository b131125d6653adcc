-- Failures per data test.
SELECT * EXCLUDE n_rows FROM data_test_results
