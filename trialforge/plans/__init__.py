"""Query plans: functions of (spark, tables_dir) and the jobs that write layers."""
