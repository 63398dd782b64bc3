-- Every change row of the typed-delivery replay, with its run day.
{snapshot_replay_rows}
