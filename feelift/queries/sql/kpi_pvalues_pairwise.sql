SELECT * EXCLUDE (incomplete) FROM signed_rank_tests
