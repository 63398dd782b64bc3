-- Every change row of the catalogue replay, with its run day.
{catalog_replay_rows}
