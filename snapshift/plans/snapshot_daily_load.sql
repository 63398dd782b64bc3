-- Change rows of the first snapshot day's load against the latest typed output.
SELECT id, prod, "desc", price, valid_from, valid_to, op FROM ({snapshot_replay_rows})
WHERE run_day = (SELECT min(snapshot_day) FROM catalog_snapshots)
