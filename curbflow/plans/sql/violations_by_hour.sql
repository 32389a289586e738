SELECT hour_ist, count(*) AS count FROM violations WHERE hour_ist IS NOT NULL GROUP BY hour_ist
