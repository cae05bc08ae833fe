WITH daily_trends AS {{trends_rollup}},
daily_access AS {{access_rollup}},
interval_access AS {{interval_slots}}
SELECT * FROM {{daily_full_ranking}} WHERE rank <= 1000000
