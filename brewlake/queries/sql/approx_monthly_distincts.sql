-- unstated: machines, pairs, drinks
SELECT month_start, lines FROM monthly_distincts
