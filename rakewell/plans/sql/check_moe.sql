SELECT wave_id, n, moe_95, ceil(round(deff * weighted * (1 - weighted) * pow(1.96 / 0.04, 2), 6))::BIGINT AS n_needed,
       if(round(moe_95, 4) <= 0.04e0, 'pass', 'warning') AS severity
FROM {{weight_stats_report}}
