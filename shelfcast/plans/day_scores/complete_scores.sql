SELECT * FROM planner_day_scores
WHERE expected_orders IS NOT NULL AND len(day_scores) = 14 AND list_count(day_scores) = 14
