SELECT * FROM retry_results
