SELECT * EXCLUDE (incomplete) REPLACE (if(incomplete, NULL, p_value) AS p_value) FROM signed_rank_tests
