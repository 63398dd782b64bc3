-- Current rows after each daily run of the replay.
SELECT DISTINCT run_day AS as_of_day, id, prod, "desc", price FROM ({catalog_replay_rows})
WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59' AND op <> 'D'
