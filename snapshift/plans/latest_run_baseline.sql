-- Rows of the newest run of the typed change output.
SELECT * FROM change_log WHERE run_id = (SELECT max(run_id) FROM change_log)
