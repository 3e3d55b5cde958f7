SELECT wave_id, var_name, category, gap, if(ok, 'info', 'warning') AS severity FROM {{calibration_table}}
