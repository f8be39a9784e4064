SELECT domain, row_count, distinct_keys, round_even(uniqueness_pct * 100, 0) / 100 AS score_uniqueness
FROM dq_uniqueness
